"""Customer spend: totals per card, exact spend segments, active and dormant customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow import vocab
from loyalflow.functions.bands import label_position
from loyalflow.functions.quantiles import approx_quantiles, exact_quantiles
from loyalflow.operators.performance import JOURNEY_PREFIX_SQL

SUMMARY_COLUMNS = (
    "customer_id",
    "age",
    "gender",
    "income",
    "age_group",
    "income_group",
    "member_since",
    "total_spend",
    "num_transactions",
    "segment",
)

SPEND = T.DecimalType(22, 2)


def spend_totals(purchases: DataFrame) -> DataFrame:
    """Per card: sum and count of non-NULL amounts (refunds signed), and purchase rows.

    Aggregating before any join means a hot card is one partial row per task, not a
    skewed join key.
    """
    return purchases.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spend"),
        F.count("amount").alias("num_transactions"),
        F.count(F.lit(1)).alias("purchase_rows"),
    )


def customer_spend(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every clean customer with total_spend (0 when none) and num_transactions.

    Purchases of cards that are not clean customers drop out of the left join.
    """
    return attach_spend(customers, spend_totals(purchases))


def attach_spend(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """``customers`` with the totals of their cards."""
    totals = totals.select("customer_id", "total_spend", "num_transactions")
    return customers.join(totals, "customer_id", "left").select(
        *customers.columns,
        F.coalesce(F.col("total_spend"), F.lit(0).cast(SPEND)).cast(SPEND).alias("total_spend"),
        F.coalesce(F.col("num_transactions"), F.lit(0)).cast("long").alias("num_transactions"),
    )


def spend_cutpoints(spend: DataFrame, probs=vocab.SEGMENT_PROBS) -> DataFrame:
    """Exact quantiles of total_spend over all customers, zeros included: q33, q66."""
    return exact_quantiles(spend, "total_spend", probs, ["q33", "q66"])


def approx_spend_cutpoints(spend: DataFrame, probs=vocab.SEGMENT_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Approximate q33 and q66 (values that occur; rank error at most n / accuracy)."""
    return approx_quantiles(spend, "total_spend", probs, ["q33", "q66"], accuracy)


def segment_expr(value, q_low, q_high):
    """Right-closed bins: Low up to q_low, Mid up to q_high, then High. Open outer bounds."""
    low, mid, high = vocab.SEGMENTS
    return (
        F.when(value <= q_low, F.lit(low))
        .when(value <= q_high, F.lit(mid))
        .when(value.isNotNull(), F.lit(high))
    )


def spend_segments(spend: DataFrame, cutpoints: DataFrame) -> DataFrame:
    """Add ``segment`` from a one-row cut-point frame (q33, q66)."""
    return spend.crossJoin(F.broadcast(cutpoints)).withColumn(
        "segment", segment_expr(F.col("total_spend"), F.col("q33"), F.col("q66"))
    ).drop("q33", "q66")


def customer_spend_summary(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per clean customer: spend, purchase count and a Low/Mid/High Value segment."""
    spend = customer_spend(customers, purchases)
    return spend_segments(spend, spend_cutpoints(spend)).select(*SUMMARY_COLUMNS)


def active_customers(summary: DataFrame) -> DataFrame:
    """Customers whose total spend is above zero (refunds that cancel out are not active)."""
    return summary.where(F.col("total_spend") > 0)


def dormant_customers(summary: DataFrame) -> DataFrame:
    """The re-engagement audience: total spend not above zero, including no purchases."""
    return summary.where(~(F.col("total_spend") > 0)).select(
        "customer_id", "total_spend", "num_transactions", "age_group", "gender"
    )


def dormant_count(summary: DataFrame) -> DataFrame:
    """customers, active (spend above 0) and dormant = customers - active."""
    out = summary.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_spend") > 0).alias("active"),
    )
    return out.withColumn("dormant", F.col("customers") - F.col("active"))


def segment_revenue(summary: DataFrame) -> DataFrame:
    """Customers and total spend per segment present, with the segment's order 1..3."""
    return (
        summary.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_spend").alias("total_spend"))
        .select(
            "segment",
            label_position(F.col("segment"), vocab.SEGMENTS).alias("segment_order"),
            "customers",
            "total_spend",
        )
    )


def weekly_revenue_by_segment(purchases: DataFrame, summary: DataFrame) -> DataFrame:
    """Revenue of each spend segment per week, and its share of the week.

    Purchases are summed per card and week before they meet the segments.
    """
    per_card = purchases.groupBy("customer_id", "week").agg(F.sum("amount").alias("revenue"))
    weekly = (
        per_card.join(summary.select("customer_id", "segment"), "customer_id")
        .groupBy("week", "segment")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(SPEND).alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("week"))
    return weekly.select(
        "week",
        "segment",
        label_position(F.col("segment"), vocab.SEGMENTS).alias("segment_order"),
        "revenue",
        (100 * F.try_divide(F.col("revenue").cast("double"), total.cast("double"))).alias("share_pct"),
    )


# Reference SQL (DuckDB), built on the clean customer table.

SPEND_SUMMARY_CTE = """
card_totals AS (
    SELECT customer_id, sum(amount) AS total_spend, count(amount) AS num_transactions,
           count(*) AS purchase_rows
    FROM purchases GROUP BY customer_id
),
customer_spend AS (
    SELECT c.*, CAST(coalesce(t.total_spend, 0) AS DECIMAL(22, 2)) AS total_spend,
           CAST(coalesce(t.num_transactions, 0) AS BIGINT) AS num_transactions
    FROM customers c LEFT JOIN card_totals t ON t.customer_id = c.customer_id
),
spend_cuts AS (
    SELECT quantile_cont(CAST(total_spend AS DOUBLE), 0.33) AS q33,
           quantile_cont(CAST(total_spend AS DOUBLE), 0.66) AS q66
    FROM customer_spend
),
summary AS (
    SELECT customer_id, age, gender, income, age_group, income_group, member_since,
           total_spend, num_transactions,
           CASE WHEN CAST(total_spend AS DOUBLE) <= q33 THEN 'Low Value'
                WHEN CAST(total_spend AS DOUBLE) <= q66 THEN 'Mid Value'
                ELSE 'High Value' END AS segment
    FROM customer_spend, spend_cuts
)"""


SPEND_PREFIX_SQL = f"{JOURNEY_PREFIX_SQL}, {SPEND_SUMMARY_CTE}"
CUSTOMER_SPEND_SUMMARY_SQL = SPEND_PREFIX_SQL + " SELECT * FROM summary"
SPEND_CUTPOINTS_SQL = SPEND_PREFIX_SQL + " SELECT q33, q66 FROM spend_cuts"
ACTIVE_CUSTOMERS_SQL = SPEND_PREFIX_SQL + " SELECT * FROM summary WHERE total_spend > 0"
DORMANT_CUSTOMERS_SQL = SPEND_PREFIX_SQL + """
    SELECT customer_id, total_spend, num_transactions, age_group, gender
    FROM summary WHERE NOT (total_spend > 0)"""
DORMANT_COUNT_SQL = SPEND_PREFIX_SQL + """
    SELECT count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (WHERE total_spend > 0) AS active,
           count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE total_spend > 0) AS dormant
    FROM summary"""
SEGMENT_REVENUE_SQL = SPEND_PREFIX_SQL + """
    SELECT segment,
           CASE segment WHEN 'Low Value' THEN 1 WHEN 'Mid Value' THEN 2 WHEN 'High Value' THEN 3 END AS segment_order,
           count(*) AS customers, sum(total_spend) AS total_spend
    FROM summary GROUP BY segment"""
WEEKLY_REVENUE_BY_SEGMENT_SQL = SPEND_PREFIX_SQL + """,
    weekly AS (
        SELECT p.week, s.segment, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(22, 2)) AS revenue
        FROM purchases p JOIN summary s ON s.customer_id = p.customer_id GROUP BY p.week, s.segment
    )
    SELECT week, segment, list_position(['Low Value', 'Mid Value', 'High Value'], segment) AS segment_order, revenue,
           100 * CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY week) AS DOUBLE), 0) AS share_pct
    FROM weekly"""
