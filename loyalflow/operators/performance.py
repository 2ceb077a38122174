"""Offer, offer-type and channel performance over a journey (whole or a cohort).

Rates are percentages whose denominator is always the offers received, never the offers
viewed: ``viewed / received * 100``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.rates import pct, round_exact_half_even, round_scaled_half_even
from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE, CLEAN_OFFERS_CTE
from loyalflow.operators.journey import EVENT_JOURNEY_PREFIX_SQL, JOURNEY_CTE


def _outcome_counts() -> list:
    return [
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("was_viewed")).alias("viewed"),
        F.count_if(F.col("was_completed")).alias("completed"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add both rates to counts of offers received, viewed and completed."""
    return df.withColumn("view_rate", pct(F.col("viewed"), F.col("received"))).withColumn(
        "completion_rate", pct(F.col("completed"), F.col("received"))
    )


def offer_type_performance(journey: DataFrame) -> DataFrame:
    """Per non-NULL offer_type: received, viewed, completed and unrounded rates."""
    out = journey.where(F.col("offer_type").isNotNull()).groupBy("offer_type").agg(*_outcome_counts())
    return with_rates(out).select(
        "offer_type", "received", "viewed", "completed", "view_rate", "completion_rate"
    )


def offer_performance(journey: DataFrame) -> DataFrame:
    """Per offer_id in the journey, including ids missing from the catalog (NULL type).

    offer_type is a function of offer_id (one catalog lookup), so grouping by both keeps
    one row per offer.
    """
    out = journey.groupBy("offer_id", "offer_type").agg(*_outcome_counts())
    return with_rates(out).select(
        "offer_id", "offer_type", "received", "viewed", "completed", "view_rate", "completion_rate"
    )


def offer_type_report(journey: DataFrame) -> DataFrame:
    """``offer_type_performance`` with rates rounded for display (``rint(x * 10) / 10``)."""
    perf = offer_type_performance(journey)
    return perf.select(
        "offer_type",
        "received",
        "viewed",
        "completed",
        round_scaled_half_even(F.col("view_rate")).alias("view_rate"),
        round_scaled_half_even(F.col("completion_rate")).alias("completion_rate"),
    )


def channel_performance(journey: DataFrame, channels=vocab.CHANNELS) -> DataFrame:
    """Four rows, one per channel, even for an unused one.

    One pass computes two conditional counts per channel into a single row, which is then
    reshaped with ``stack``; filtering rows per channel first would lose an unused channel.
    A delivery counts in every channel its offer uses; NULL flags count nowhere.
    """
    aggs = []
    for name in channels:
        flag = F.col(vocab.CHANNEL_FLAG[name])
        aggs.append(F.count_if(F.coalesce(flag, F.lit(False))).alias(f"sent_{name}"))
        aggs.append(
            F.count_if(F.coalesce(flag, F.lit(False)) & F.col("was_completed")).alias(f"done_{name}")
        )
    one_row = journey.agg(*aggs)
    stack_args = ", ".join(f"'{name}', sent_{name}, done_{name}" for name in channels)
    stacked = one_row.selectExpr(
        f"stack({len(channels)}, {stack_args}) as (channel, offers_sent, completions)"
    )
    return with_channel_rate(stacked)


def with_channel_rate(df: DataFrame) -> DataFrame:
    """Add the rounded completion rate to counts of sends and completions."""
    rate = F.coalesce(
        round_exact_half_even(pct(F.col("completions"), F.col("offers_sent"))), F.lit(0.0)
    )
    return df.select("channel", "offers_sent", "completions", rate.alias("completion_rate"))


def share_of_total(df: DataFrame, measure: str, name: str = "share_pct") -> DataFrame:
    """Add ``measure / sum(measure) * 100`` over all rows (NULL when the sum is 0).

    Used only on small aggregated frames (a few offer types, genders or channels), where
    a window without a partition key is a single tiny task.
    """
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return df.withColumn(name, pct(F.col(measure), total))


def offer_mix_share(type_perf: DataFrame) -> DataFrame:
    """Share of offers received per offer type."""
    return share_of_total(type_perf.select("offer_type", "received"), "received")


def channel_mix_share(channel_perf: DataFrame) -> DataFrame:
    """Share of channel sends per channel; overlapping sends are divided by their own sum."""
    return share_of_total(channel_perf.select("channel", "offers_sent"), "offers_sent")


def low_income_completion(journey: DataFrame, threshold: float = 60_000) -> DataFrame:
    """Completion of deliveries below the income threshold against at or above it."""
    side = F.when(F.col("income") < F.lit(threshold), F.lit("below")).otherwise(F.lit("at_or_above"))
    out = (
        journey.where(F.col("income").isNotNull())
        .groupBy(side.alias("side"))
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("was_completed")).alias("completed"),
        )
    )
    return out.withColumn("completion_rate", pct(F.col("completed"), F.col("received")))


# Reference SQL (DuckDB) over the raw tables registered as views under their names.

JOURNEY_PREFIX_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_OFFERS_CTE}, {JOURNEY_CTE}"
DEFAULT_COHORT_CTE = (
    "cohort AS (SELECT * FROM journey WHERE offer_type = 'bogo' AND gender = 'F' AND channel_email)"
)


def outcome_sql(source: str, key: str, where: str = "TRUE") -> str:
    """Received, viewed, completed and unrounded rates per ``key`` of ``source``."""
    return f"""
    SELECT {key}, count(*) AS received,
           count(*) FILTER (WHERE was_viewed) AS viewed,
           count(*) FILTER (WHERE was_completed) AS completed,
           CAST(count(*) FILTER (WHERE was_viewed) AS DOUBLE) / count(*) * 100 AS view_rate,
           CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) * 100 AS completion_rate
    FROM {source} WHERE {where} GROUP BY {key}"""


def channel_sql(source: str) -> str:
    parts = [
        f"""SELECT '{name}' AS channel,
               count(*) FILTER (WHERE coalesce({flag}, false)) AS offers_sent,
               count(*) FILTER (WHERE coalesce({flag}, false) AND was_completed) AS completions
           FROM {source}"""
        for name, flag in vocab.CHANNEL_FLAG.items()
    ]
    return f"""
    SELECT channel, offers_sent, completions,
           CASE WHEN offers_sent = 0 THEN 0.0
                ELSE CAST(printf('%.1f', CAST(completions AS DOUBLE) / offers_sent * 100) AS DOUBLE)
           END AS completion_rate
    FROM ({' UNION ALL '.join(parts)})"""


OFFER_TYPE_PERFORMANCE_SQL = JOURNEY_PREFIX_SQL + outcome_sql("journey", "offer_type", "offer_type IS NOT NULL")
OFFER_PERFORMANCE_SQL = JOURNEY_PREFIX_SQL + outcome_sql("journey", "offer_id, offer_type")
CHANNEL_PERFORMANCE_SQL = JOURNEY_PREFIX_SQL + channel_sql("journey")
OFFER_MIX_SHARE_SQL = JOURNEY_PREFIX_SQL + f""", perf AS ({outcome_sql("journey", "offer_type", "offer_type IS NOT NULL")})
    SELECT offer_type, received, CAST(received AS DOUBLE) / sum(received) OVER () * 100 AS share_pct FROM perf"""
CHANNEL_MIX_SHARE_SQL = JOURNEY_PREFIX_SQL + f""", perf AS ({channel_sql("journey")})
    SELECT channel, offers_sent,
           CASE WHEN sum(offers_sent) OVER () > 0
                THEN CAST(offers_sent AS DOUBLE) / sum(offers_sent) OVER () * 100 END AS share_pct
    FROM perf"""
LOW_INCOME_COMPLETION_SQL = JOURNEY_PREFIX_SQL + """
    SELECT CASE WHEN income < 60000 THEN 'below' ELSE 'at_or_above' END AS side,
           count(*) AS received, count(*) FILTER (WHERE was_completed) AS completed,
           CAST(count(*) FILTER (WHERE was_completed) AS DOUBLE) / count(*) * 100 AS completion_rate
    FROM journey WHERE income IS NOT NULL GROUP BY 1"""
COHORT_OFFER_TYPE_PERFORMANCE_SQL = (
    JOURNEY_PREFIX_SQL + f", {DEFAULT_COHORT_CTE}" + outcome_sql("cohort", "offer_type", "offer_type IS NOT NULL")
)
OFFER_TYPE_REPORT_SQL = JOURNEY_PREFIX_SQL + f", {DEFAULT_COHORT_CTE}, perf AS (" + outcome_sql(
    "cohort", "offer_type", "offer_type IS NOT NULL"
) + """)
    SELECT offer_type, received, viewed, completed,
           round_even(view_rate * 10, 0) / 10 AS view_rate,
           round_even(completion_rate * 10, 0) / 10 AS completion_rate
    FROM perf"""
COHORT_OFFER_MIX_SQL = JOURNEY_PREFIX_SQL + f", {DEFAULT_COHORT_CTE}" + """
    SELECT offer_type, count(*) AS received,
           CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS share_pct
    FROM cohort WHERE offer_type IS NOT NULL GROUP BY offer_type"""
OFFER_TYPE_PERFORMANCE_FROM_EVENTS_SQL = EVENT_JOURNEY_PREFIX_SQL + outcome_sql(
    "event_journey", "offer_type", "offer_type IS NOT NULL"
)
CHANNEL_PERFORMANCE_FROM_EVENTS_SQL = EVENT_JOURNEY_PREFIX_SQL + channel_sql("event_journey")
