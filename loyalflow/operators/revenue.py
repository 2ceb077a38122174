"""Revenue over campaign weeks and its trailing moving average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.operators.events import CAMPAIGN_WEEKS_CTE, PARSED_EVENTS_CTE


def weekly_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue per week with at least one purchase row, ascending (refunds signed).

    Weeks without rows are absent; a week whose amounts are all NULL has 0.00.
    """
    out = purchases.groupBy("week").agg(F.sum("amount").alias("revenue"))
    return out.select(
        "week", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)")).alias("revenue")
    ).orderBy("week")


def weekly_revenue_from_events(weeks: DataFrame) -> DataFrame:
    """Revenue and transaction count per non-NULL campaign week of transaction events."""
    out = (
        weeks.where(F.col("week").isNotNull())
        .groupBy("week")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )
    return out.select(
        "week", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"), "transactions"
    ).orderBy("week")


def revenue_trend(weekly: DataFrame, periods: int = 3) -> DataFrame:
    """Trailing mean of revenue over this row and up to ``periods - 1`` rows before it.

    The frame counts rows, so a week with no sales is stepped over, not treated as 0. The
    input is one row per week (a few dozen rows), so the window has no partition key.
    """
    frame = Window.orderBy("week").rowsBetween(-(periods - 1), Window.currentRow)
    return weekly.select(
        "week", "revenue", F.avg(F.col("revenue").cast("double")).over(frame).alias("trend")
    ).orderBy("week")


# Reference SQL (DuckDB) for the revenue series.

WEEKLY_REVENUE_SQL = """
    SELECT week, coalesce(sum(amount), CAST(0 AS DECIMAL(22, 2))) AS revenue
    FROM purchases GROUP BY week"""
REVENUE_TREND_SQL = f"""
    SELECT week, revenue,
           avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trend
    FROM ({WEEKLY_REVENUE_SQL})"""
WEEKLY_REVENUE_FROM_EVENTS_SQL = f"WITH {PARSED_EVENTS_CTE}, {CAMPAIGN_WEEKS_CTE}" + """
    SELECT week, coalesce(sum(amount), 0.0) AS revenue, count(*) AS transactions
    FROM event_weeks WHERE week IS NOT NULL GROUP BY week"""
ROLLING_REVENUE_FROM_EVENTS_SQL = f"""
    SELECT week, revenue,
           avg(revenue) OVER (ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trend
    FROM ({WEEKLY_REVENUE_FROM_EVENTS_SQL})"""
