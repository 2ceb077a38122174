"""Headline KPI records over the whole data (no cohort filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.functions.rates import pct_or_zero
from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE, CLEAN_OFFERS_CTE
from loyalflow.operators.events import PARSED_EVENTS_CTE
from loyalflow.operators.journey import EVENT_JOURNEY_CTE
from loyalflow.operators.spend import SPEND_PREFIX_SQL

KPI_COLUMNS = (
    "total_revenue",
    "total_customers",
    "total_transactions",
    "completion_rate",
    "view_rate",
    "avg_transaction",
    "active_customers",
)


def _kpi_row(
    customers: DataFrame,
    journey: DataFrame,
    sales: DataFrame,
    amount: str,
    active: DataFrame,
) -> DataFrame:
    base = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    outcomes = journey.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("was_completed")).alias("completed"),
        F.count_if(F.col("was_viewed")).alias("viewed"),
    )
    money = sales.agg(
        F.sum(amount).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count(amount).alias("amounts"),
    )
    buyers = active.agg(F.count(F.lit(1)).alias("active_customers"))
    return kpi_record(base.crossJoin(outcomes).crossJoin(money).crossJoin(buyers))


def kpi_record(row: DataFrame) -> DataFrame:
    """The KPI record from one row of counts and sums."""
    return row.select(
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.col("total_customers").cast("long"),
        F.col("total_transactions").cast("long"),
        pct_or_zero(F.col("completed"), F.col("rows")).alias("completion_rate"),
        pct_or_zero(F.col("viewed"), F.col("rows")).alias("view_rate"),
        F.try_divide(F.col("total_revenue"), F.col("amounts").cast("double")).alias("avg_transaction"),
        F.col("active_customers").cast("long"),
    )


def global_kpis(
    customers: DataFrame, journey: DataFrame, purchases: DataFrame, spend: DataFrame
) -> DataFrame:
    """Revenue and transactions over every purchase row (any card), customers from the
    clean table, rates over the journey, active = customers with spend above 0.

    ``spend`` is one row per clean customer with ``total_spend`` (the spend summary or
    the plain per-customer spend; segments are not needed).
    """
    active = spend.where(F.col("total_spend") > 0).select("customer_id").distinct()
    return _kpi_row(customers, journey, purchases, "amount", active)


def view_completion_gap(kpis: DataFrame) -> DataFrame:
    """View rate minus completion rate, in percentage points; can be negative."""
    return kpis.select(
        "view_rate",
        "completion_rate",
        (F.col("view_rate") - F.col("completion_rate")).alias("gap"),
    )


def kpis_from_events(customers: DataFrame, events: DataFrame, journey: DataFrame) -> DataFrame:
    """The KPI record of the documented route: clean profiles, parsed events and the
    journey built from receipts. Transactions are events of kind transaction; events of
    unknown or placeholder cards count in revenue but never as customers.
    """
    sales = events.where(F.col("kind") == "transaction")
    per_card = sales.groupBy("customer_id").agg(F.sum("amount").alias("spend"))
    active = (
        per_card.where(F.col("spend") > 0)
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id")
    )
    return _kpi_row(customers, journey, sales, "amount", active)


# Reference SQL (DuckDB) for the KPI records.

GLOBAL_KPIS_SQL = SPEND_PREFIX_SQL + """
    SELECT coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM purchases), 0.0) AS total_revenue,
           (SELECT count(*) FROM customers) AS total_customers,
           (SELECT count(*) FROM purchases) AS total_transactions,
           coalesce((SELECT CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) * 100
                     FROM journey), 0.0) AS completion_rate,
           coalesce((SELECT CAST(count(*) FILTER (WHERE was_viewed) AS DOUBLE) / count(*) * 100
                     FROM journey), 0.0) AS view_rate,
           (SELECT CAST(sum(amount) AS DOUBLE) / count(amount) FROM purchases) AS avg_transaction,
           (SELECT count(DISTINCT customer_id) FROM summary WHERE total_spend > 0) AS active_customers"""
VIEW_COMPLETION_GAP_SQL = f"""
    SELECT view_rate, completion_rate, view_rate - completion_rate AS gap
    FROM ({GLOBAL_KPIS_SQL})"""
RAW_TO_KPIS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_OFFERS_CTE}, {PARSED_EVENTS_CTE}, {EVENT_JOURNEY_CTE}," + """
    sales AS (SELECT * FROM events WHERE kind = 'transaction')
    SELECT coalesce((SELECT sum(amount) FROM sales), 0.0) AS total_revenue,
           (SELECT count(*) FROM customers) AS total_customers,
           (SELECT count(*) FROM sales) AS total_transactions,
           coalesce((SELECT CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) * 100
                     FROM event_journey), 0.0) AS completion_rate,
           coalesce((SELECT CAST(count(*) FILTER (WHERE was_viewed) AS DOUBLE) / count(*) * 100
                     FROM event_journey), 0.0) AS view_rate,
           (SELECT sum(amount) / count(amount) FROM sales) AS avg_transaction,
           (SELECT count(*) FROM (SELECT customer_id FROM sales GROUP BY customer_id
                                  HAVING sum(amount) > 0) s
            WHERE s.customer_id IN (SELECT customer_id FROM customers)) AS active_customers"""
