"""Cohorts: the journey rows matching a dashboard selection, and what follows from them.

A selection tests up to four things: offer type, gender, age band and one channel flag.
``All`` (or None) switches a test off, and the predicate is simply not built, so Catalyst
pushes the remaining equality tests down to the scans that feed the journey.

Purchases carry no link to an offer: the cohort's revenue is all spend of the customers
the cohort reached, so it does not add up across offer types or channels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.rates import pct_or_zero
from loyalflow.operators.funnel import conversion_sql, funnel_sql, stack_stages
from loyalflow.operators.performance import DEFAULT_COHORT_CTE, JOURNEY_PREFIX_SQL
from loyalflow.operators.spend import SPEND_SUMMARY_CTE
from loyalflow.operators.spend import spend_totals


def _off(value: str | None) -> bool:
    return value is None or value == vocab.ALL


@dataclass(frozen=True)
class Cohort:
    """A dashboard selection. Each field is a value, or ``All``/None for no test."""

    offer_type: str | None = "bogo"
    gender: str | None = "F"
    age_group: str | None = None
    channel: str | None = "Email"

    def __post_init__(self) -> None:
        if not _off(self.channel) and self.channel not in vocab.CHANNEL_FLAG:
            raise ValueError(
                f"unknown channel {self.channel!r}; expected All or one of {vocab.CHANNELS}"
            )

    @classmethod
    def everyone(cls) -> "Cohort":
        return cls(None, None, None, None)

    def predicate(self):
        """The AND of the active tests, or None when every filter is All."""
        tests = []
        for column in ("offer_type", "gender", "age_group"):
            value = getattr(self, column)
            if not _off(value):
                tests.append(F.col(column) == F.lit(value))
        if not _off(self.channel):
            tests.append(F.col(vocab.CHANNEL_FLAG[self.channel]) == F.lit(True))
        if not tests:
            return None
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out


DEFAULT_COHORT = Cohort()


def filter_cohort(journey: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Journey rows of the selection; a NULL in a tested column fails the test."""
    predicate = cohort.predicate()
    return journey if predicate is None else journey.where(predicate)


def cohort_transactions(purchases: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Every purchase of a card the cohort reached, each once (a left semi join)."""
    return purchases.join(cohort_rows.select("customer_id"), "customer_id", "left_semi")


def cohort_customers(summary: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Spend summaries of reached customers; segments stay those of the whole base."""
    return summary.join(cohort_rows.select("customer_id"), "customer_id", "left_semi")


def cohort_per_card(cohort_rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per card the cohort reached: its cohort rows, views and completions, and
    its purchase totals (NULL when it bought nothing).

    Both sides are aggregated per card before the join, so the journey is read once and
    purchases are shuffled as card totals, not purchase rows.
    """
    outcomes = cohort_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("was_completed")).alias("completed"),
        F.count_if(F.col("was_viewed")).alias("viewed"),
    )
    return outcomes.join(spend_totals(purchases), "customer_id", "left")


def cohort_kpis(cohort_rows: DataFrame, purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: revenue, customers_reached, reach_pct, transactions, avg_transaction,
    completion_rate, view_rate. An empty cohort gives zeros and a NULL average.

    Revenue and transactions are all purchases of the reached cards: the same numbers as
    summing the semi-joined purchase rows.
    """
    totals = cohort_per_card(cohort_rows, purchases).agg(
        F.count(F.lit(1)).alias("customers_reached"),
        F.sum("rows").alias("rows"),
        F.sum("completed").alias("completed"),
        F.sum("viewed").alias("viewed"),
        F.sum("total_spend").alias("revenue"),
        F.sum("num_transactions").alias("amounts"),
        F.sum("purchase_rows").alias("transactions"),
    )
    base = customers.agg(F.count(F.lit(1)).alias("base"))
    return totals.crossJoin(base).select(
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.col("customers_reached").cast("long").alias("customers_reached"),
        pct_or_zero(F.col("customers_reached"), F.col("base")).alias("reach_pct"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.try_divide(F.col("revenue").cast("double"), F.col("amounts").cast("double")).alias(
            "avg_transaction"
        ),
        pct_or_zero(F.col("completed"), F.col("rows")).alias("completion_rate"),
        pct_or_zero(F.col("viewed"), F.col("rows")).alias("view_rate"),
    )


def cohort_funnel(cohort_rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """The four stages over the cohort's rows and the purchases of its reached cards."""
    counts = cohort_per_card(cohort_rows, purchases).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("c1"),
        F.coalesce(F.sum("viewed"), F.lit(0)).alias("c2"),
        F.coalesce(F.sum("completed"), F.lit(0)).alias("c3"),
        F.coalesce(F.sum("purchase_rows"), F.lit(0)).alias("c4"),
    )
    return stack_stages(counts)


def filter_domains(journey: DataFrame, customers: DataFrame) -> DataFrame:
    """Legal values of each filter as (dimension, value, position), All at position 0.

    offer_type comes from the journey and gender from the clean customers (distinct,
    non-NULL, ascending by code point); age bands and channels are the fixed lists.
    """
    spark = journey.sparkSession

    def observed(df: DataFrame, column: str) -> DataFrame:
        ranked = Window.orderBy(F.col("value"))
        values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
        return values.select(
            F.lit(column).alias("dimension"),
            "value",
            F.row_number().over(ranked).cast("int").alias("position"),
        )

    fixed = [("age_group", label, i) for i, label in enumerate(vocab.AGE_LABELS, start=1)]
    fixed += [("channel", name, i) for i, name in enumerate(vocab.CHANNELS, start=1)]
    fixed += [(dim, vocab.ALL, 0) for dim in ("offer_type", "gender", "age_group", "channel")]
    listed = spark.createDataFrame(fixed, "dimension string, value string, position int")
    return listed.unionByName(observed(journey, "offer_type")).unionByName(
        observed(customers, "gender")
    )


# Reference SQL (DuckDB) for the default selection: bogo offers to women on Email.

COHORT_PREFIX_SQL = f"{JOURNEY_PREFIX_SQL}, {DEFAULT_COHORT_CTE}"
FILTER_COHORT_SQL = COHORT_PREFIX_SQL + " SELECT * FROM cohort"
COHORT_TRANSACTIONS_SQL = COHORT_PREFIX_SQL + """
    SELECT * FROM purchases p
    WHERE p.customer_id IN (SELECT customer_id FROM cohort)"""
COHORT_CUSTOMERS_SQL = f"{COHORT_PREFIX_SQL}, {SPEND_SUMMARY_CTE}" + """
    SELECT * FROM summary WHERE customer_id IN (SELECT customer_id FROM cohort)"""
COHORT_KPIS_SQL = COHORT_PREFIX_SQL + """,
    sales AS (SELECT * FROM purchases WHERE customer_id IN (SELECT customer_id FROM cohort))
    SELECT coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM sales), 0.0) AS revenue,
           (SELECT count(DISTINCT customer_id) FROM cohort) AS customers_reached,
           CAST((SELECT count(DISTINCT customer_id) FROM cohort) AS DOUBLE)
               / (SELECT count(*) FROM customers) * 100 AS reach_pct,
           (SELECT count(*) FROM sales) AS transactions,
           (SELECT CAST(sum(amount) AS DOUBLE) / count(amount) FROM sales) AS avg_transaction,
           coalesce((SELECT CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) * 100
                     FROM cohort), 0.0) AS completion_rate,
           coalesce((SELECT CAST(count(*) FILTER (WHERE was_viewed) AS DOUBLE) / count(*) * 100
                     FROM cohort), 0.0) AS view_rate"""


_COHORT_SALES = "(SELECT * FROM purchases WHERE customer_id IN (SELECT customer_id FROM cohort))"
COHORT_FUNNEL_SQL = COHORT_PREFIX_SQL + funnel_sql("cohort", _COHORT_SALES)
COHORT_FUNNEL_CONVERSION_SQL = COHORT_PREFIX_SQL + conversion_sql(funnel_sql("cohort", _COHORT_SALES))
FILTER_DOMAINS_SQL = JOURNEY_PREFIX_SQL + """
    SELECT * FROM (VALUES ('offer_type', 'All', 0), ('gender', 'All', 0), ('age_group', 'All', 0),
        ('channel', 'All', 0), ('age_group', '18-24', 1), ('age_group', '25-34', 2),
        ('age_group', '35-44', 3), ('age_group', '45-54', 4), ('age_group', '55-64', 5),
        ('age_group', '65-74', 6), ('age_group', '75+', 7), ('channel', 'Email', 1),
        ('channel', 'Mobile', 2), ('channel', 'Web', 3), ('channel', 'Social', 4))
        AS t(dimension, value, position)
    UNION ALL
    SELECT 'offer_type', offer_type, CAST(row_number() OVER (ORDER BY offer_type) AS INTEGER)
    FROM (SELECT DISTINCT offer_type FROM journey WHERE offer_type IS NOT NULL)
    UNION ALL
    SELECT 'gender', gender, CAST(row_number() OVER (ORDER BY gender) AS INTEGER)
    FROM (SELECT DISTINCT gender FROM customers WHERE gender IS NOT NULL)"""
