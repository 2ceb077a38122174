"""The four-stage conversion funnel: received, viewed, completed, transaction made.

Each count is a one-row global aggregate (partial counts per task, one merge), the two
one-row frames are joined and the row is reshaped into four stages, so a stage with no
rows still appears with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.rates import pct
from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE, CLEAN_OFFERS_CTE
from loyalflow.operators.events import PARSED_EVENTS_CTE
from loyalflow.operators.journey import EVENT_JOURNEY_CTE
from loyalflow.operators.performance import JOURNEY_PREFIX_SQL


def stack_stages(counts: DataFrame) -> DataFrame:
    """Reshape a one-row frame of counts c1..c4 into the four stage rows."""
    args = ", ".join(
        f"'{stage}', {i}, c{i}" for i, stage in enumerate(vocab.FUNNEL_STAGES, start=1)
    )
    return counts.selectExpr(f"stack(4, {args}) as (stage, stage_order, count)").select(
        "stage", F.col("stage_order").cast("int").alias("stage_order"), F.col("count").cast("long").alias("count")
    )


def funnel_counts(received: DataFrame, transactions: DataFrame) -> DataFrame:
    """Funnel over journey rows (``was_viewed``/``was_completed`` flags) and purchase rows."""
    offers = received.agg(
        F.count(F.lit(1)).alias("c1"),
        F.count_if(F.col("was_viewed")).alias("c2"),
        F.count_if(F.col("was_completed")).alias("c3"),
    )
    sales = transactions.agg(F.count(F.lit(1)).alias("c4"))
    return stack_stages(offers.crossJoin(sales))


def funnel(journey: DataFrame, purchases: DataFrame) -> DataFrame:
    """The global funnel; the last stage counts every purchase row and can exceed the first."""
    return funnel_counts(journey, purchases)


def funnel_conversion(funnel_df: DataFrame) -> DataFrame:
    """Each stage as a percentage of the Offer Received count (NULL when that is 0)."""
    first = funnel_df.where(F.col("stage_order") == 1).select(F.col("count").alias("base"))
    return funnel_df.crossJoin(F.broadcast(first)).select(
        "stage", "stage_order", "count", pct(F.col("count"), F.col("base")).alias("conversion_pct")
    )


def stage_counts_by_kind(events: DataFrame) -> DataFrame:
    """Four stages from parsed events: distinct event_ids of each kind."""
    counts = events.agg(
        *[
            F.count_distinct(F.when(F.col("kind") == kind, F.col("event_id"))).alias(f"c{i}")
            for i, kind in enumerate(("received", "viewed", "completed", "transaction"), start=1)
        ]
    )
    return stack_stages(counts)



# Reference SQL (DuckDB) for the funnel reports.

def funnel_sql(rows: str, sales: str) -> str:
    """The four stages over journey-like ``rows`` and purchase-like ``sales``."""
    return f"""
    SELECT * FROM (VALUES
        ('Offer Received', 1, (SELECT count(*) FROM {rows})),
        ('Offer Viewed', 2, (SELECT count(*) FROM {rows} WHERE was_viewed)),
        ('Offer Completed', 3, (SELECT count(*) FROM {rows} WHERE was_completed)),
        ('Transaction Made', 4, (SELECT count(*) FROM {sales}))
    ) AS t(stage, stage_order, count)"""


def conversion_sql(funnel: str) -> str:
    return f"""
    SELECT stage, stage_order, count,
           CASE WHEN first_value(count) OVER (ORDER BY stage_order) > 0
                THEN CAST(count AS DOUBLE) / first_value(count) OVER (ORDER BY stage_order) * 100
           END AS conversion_pct
    FROM ({funnel})"""


FUNNEL_SQL = JOURNEY_PREFIX_SQL + funnel_sql("journey", "purchases")
FUNNEL_CONVERSION_SQL = JOURNEY_PREFIX_SQL + conversion_sql(funnel_sql("journey", "purchases"))
FUNNEL_FROM_EVENTS_SQL = (
    f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_OFFERS_CTE}, {PARSED_EVENTS_CTE}, {EVENT_JOURNEY_CTE}"
    + funnel_sql("event_journey", "(SELECT * FROM events WHERE kind = 'transaction')")
)
