"""Demographic breakdowns of a cohort and of the customer base.

Breakdowns leave out NULL keys (a missing band is not a band of its own) and bands with
no rows; distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.bands import label_position
from loyalflow.operators.performance import share_of_total
from loyalflow.operators.cohort import COHORT_PREFIX_SQL
from loyalflow.operators.spend import SPEND_SUMMARY_CTE


def age_profile(cohort_rows: DataFrame, labels=vocab.AGE_LABELS) -> DataFrame:
    """Per age band: distinct customers and completion weighted by deliveries."""
    out = (
        cohort_rows.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.avg(F.col("was_completed").cast("int").cast("double")).alias("completion_rate"),
        )
    )
    return out.select(
        "age_group",
        label_position(F.col("age_group"), labels).alias("band_order"),
        "customers",
        "completion_rate",
        (F.col("completion_rate") * F.lit(100.0)).alias("completion_pct"),
    )


def gender_profile(cohort_rows: DataFrame) -> DataFrame:
    """Distinct customers per gender, exactly as written."""
    return (
        cohort_rows.where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def gender_share(profile: DataFrame) -> DataFrame:
    """Each gender's share of the reached customers."""
    return share_of_total(profile.select("gender", "customers"), "customers")


def income_profile(cohort_rows: DataFrame, labels=vocab.INCOME_LABELS) -> DataFrame:
    """Distinct customers per income band, with the band's position in label order."""
    out = (
        cohort_rows.where(F.col("income_group").isNotNull())
        .groupBy("income_group")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    return out.select(
        "income_group",
        label_position(F.col("income_group"), labels).alias("band_order"),
        "customers",
    )


def income_spend_points(cohort_summaries: DataFrame) -> DataFrame:
    """Income against total spend per reached customer with income, spend and age known."""
    return cohort_summaries.dropna(subset=["income", "total_spend", "age"]).select(
        "customer_id", "income", "total_spend", "segment", "num_transactions", "age", "gender"
    )


def largest_age_cohort(customers: DataFrame, span: int = 2, labels=vocab.AGE_LABELS) -> DataFrame:
    """The run of ``span`` adjacent age bands with the most customers; ties go younger.

    Counts per band are aggregated first (seven rows), every band is present with 0 when
    empty, and the run sums come from a window over those seven rows.
    """
    if span < 1 or span > len(labels):
        raise ValueError(f"span must be between 1 and {len(labels)}")
    spark = customers.sparkSession
    all_bands = spark.createDataFrame(
        [(label, i) for i, label in enumerate(labels, start=1)], "age_group string, band_order int"
    )
    counts = (
        customers.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bands = all_bands.join(counts, "age_group", "left").select(
        "age_group", "band_order", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    ahead = Window.orderBy("band_order").rowsBetween(Window.currentRow, span - 1)
    runs = bands.select(
        F.col("age_group").alias("first_band"),
        "band_order",
        F.sum("n").over(ahead).alias("customers"),
        F.last("age_group").over(ahead).alias("last_band"),
        F.count(F.lit(1)).over(ahead).alias("width"),
    ).where(F.col("width") == span)
    return (
        runs.orderBy(F.col("customers").desc(), F.col("band_order").asc())
        .limit(1)
        .select("first_band", "last_band", F.col("customers").cast("long").alias("customers"))
    )


# Reference SQL (DuckDB) for the default selection (bogo offers to women on Email).

AGE_PROFILE_SQL = COHORT_PREFIX_SQL + """
    SELECT age_group,
           CASE age_group WHEN '18-24' THEN 1 WHEN '25-34' THEN 2 WHEN '35-44' THEN 3
               WHEN '45-54' THEN 4 WHEN '55-64' THEN 5 WHEN '65-74' THEN 6 WHEN '75+' THEN 7 END AS band_order,
           count(DISTINCT customer_id) AS customers,
           avg(CAST(was_completed AS INTEGER)) AS completion_rate,
           avg(CAST(was_completed AS INTEGER)) * 100 AS completion_pct
    FROM cohort WHERE age_group IS NOT NULL GROUP BY age_group"""
GENDER_PROFILE_SQL = COHORT_PREFIX_SQL + """
    SELECT gender, count(DISTINCT customer_id) AS customers
    FROM cohort WHERE gender IS NOT NULL GROUP BY gender"""
GENDER_SHARE_SQL = f"""
    SELECT gender, customers, CAST(customers AS DOUBLE) / sum(customers) OVER () * 100 AS share_pct
    FROM ({GENDER_PROFILE_SQL})"""
INCOME_PROFILE_SQL = COHORT_PREFIX_SQL + """
    SELECT income_group,
           CASE income_group WHEN '<40K' THEN 1 WHEN '40-60K' THEN 2 WHEN '60-80K' THEN 3
               WHEN '80-100K' THEN 4 WHEN '100-120K' THEN 5 WHEN '120K+' THEN 6 END AS band_order,
           count(DISTINCT customer_id) AS customers
    FROM cohort WHERE income_group IS NOT NULL GROUP BY income_group"""
INCOME_SPEND_POINTS_SQL = f"{COHORT_PREFIX_SQL}, {SPEND_SUMMARY_CTE}" + """
    SELECT customer_id, income, total_spend, segment, num_transactions, age, gender
    FROM summary
    WHERE customer_id IN (SELECT customer_id FROM cohort)
      AND income IS NOT NULL AND total_spend IS NOT NULL AND age IS NOT NULL"""
LARGEST_AGE_COHORT_SQL = COHORT_PREFIX_SQL + """,
    bands AS (
        SELECT b.label, b.pos, count(c.customer_id) AS n
        FROM (VALUES ('18-24', 1), ('25-34', 2), ('35-44', 3), ('45-54', 4), ('55-64', 5),
                     ('65-74', 6), ('75+', 7)) AS b(label, pos)
        LEFT JOIN customers c ON c.age_group = b.label
        GROUP BY b.label, b.pos
    )
    SELECT a.label AS first_band, b.label AS last_band, a.n + b.n AS customers
    FROM bands a JOIN bands b ON b.pos = a.pos + 1
    ORDER BY customers DESC, a.pos
    LIMIT 1"""


def segment_offer_response(journey: DataFrame, summary: DataFrame) -> DataFrame:
    """Completion per value segment and offer type: do high spenders answer other offers?

    Deliveries of clean customers with a known offer type are tagged with the customer's
    segment (a many-to-one lookup of one row per customer) and counted per cell.
    """
    segments = summary.select("customer_id", "segment")
    out = (
        journey.where(F.col("offer_type").isNotNull())
        .join(segments, "customer_id")
        .groupBy("segment", "offer_type")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("was_completed")).alias("completed"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return out.select(
        "segment",
        label_position(F.col("segment"), vocab.SEGMENTS).alias("segment_order"),
        "offer_type",
        "received",
        "completed",
        "customers",
        (F.try_divide(F.col("completed").cast("double"), F.col("received").cast("double")) * 100).alias(
            "completion_rate"
        ),
    )


def completion_by_tenure(journey: DataFrame, customers: DataFrame) -> DataFrame:
    """Deliveries, completions and completion rate per membership start year.

    Deliveries of customers without a valid join date are left out.
    """
    years = customers.where(F.col("member_since").isNotNull()).select("customer_id", "member_since")
    out = (
        journey.join(years, "customer_id")
        .groupBy("member_since")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("was_completed")).alias("completed"),
        )
    )
    return out.withColumn(
        "completion_rate",
        F.try_divide(F.col("completed").cast("double"), F.col("received").cast("double")) * 100,
    )


def completion_by_income_band(journey: DataFrame) -> DataFrame:
    """Deliveries, completions and completion rate per income band, each delivery weighing one."""
    out = (
        journey.where(F.col("income_group").isNotNull())
        .groupBy("income_group")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("was_completed")).alias("completed"),
        )
    )
    rate = F.col("completed") / F.col("received")
    order = label_position(F.col("income_group"), vocab.INCOME_LABELS).alias("band_order")
    return out.select(
        "income_group", order, "customers", "received", "completed", rate.alias("completion_rate"), (100 * rate).alias("completion_pct")
    )


SEGMENT_OFFER_RESPONSE_SQL = f"{COHORT_PREFIX_SQL}, {SPEND_SUMMARY_CTE}" + """
    SELECT s.segment,
           CASE s.segment WHEN 'Low Value' THEN 1 WHEN 'Mid Value' THEN 2 WHEN 'High Value' THEN 3 END AS segment_order,
           j.offer_type, count(*) AS received, count(*) FILTER (WHERE j.was_completed) AS completed,
           count(DISTINCT j.customer_id) AS customers,
           CAST(count(*) FILTER (WHERE j.was_completed) AS DOUBLE) / count(*) * 100 AS completion_rate
    FROM journey j JOIN summary s ON s.customer_id = j.customer_id
    WHERE j.offer_type IS NOT NULL
    GROUP BY s.segment, j.offer_type"""
COMPLETION_BY_TENURE_SQL = COHORT_PREFIX_SQL + """
    SELECT c.member_since, count(DISTINCT j.customer_id) AS customers, count(*) AS received,
           count(*) FILTER (WHERE j.was_completed) AS completed,
           CAST(count(*) FILTER (WHERE j.was_completed) AS DOUBLE) / count(*) * 100 AS completion_rate
    FROM journey j JOIN customers c ON c.customer_id = j.customer_id
    WHERE c.member_since IS NOT NULL
    GROUP BY c.member_since"""
COMPLETION_BY_INCOME_BAND_SQL = COHORT_PREFIX_SQL + """
    SELECT income_group, list_position(['<40K', '40-60K', '60-80K', '80-100K', '100-120K', '120K+'], income_group) AS band_order,
           count(DISTINCT customer_id) AS customers, count(*) AS received, count(*) FILTER (WHERE was_completed) AS completed,
           CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) AS completion_rate,
           100 * CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) AS completion_pct
    FROM journey WHERE income_group IS NOT NULL GROUP BY income_group"""
