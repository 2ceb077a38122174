"""Top-1 findings over unfiltered results and the two reports built from them.

Every input here is already aggregated (a few offer types, four channels, three
segments), so the sorts are top-1 scans of a handful of rows. Ties are broken explicitly:
alphabetically first name, or the lower segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.operators.kpis import VIEW_COMPLETION_GAP_SQL
from loyalflow.operators.performance import CHANNEL_PERFORMANCE_SQL, OFFER_TYPE_PERFORMANCE_SQL
from loyalflow.operators.spend import DORMANT_COUNT_SQL, SEGMENT_REVENUE_SQL


def best_offer_type(type_perf: DataFrame) -> DataFrame:
    return (
        type_perf.orderBy(F.col("completion_rate").desc(), F.col("offer_type").asc())
        .limit(1)
        .select("offer_type", "completion_rate")
    )


def worst_offer_type(type_perf: DataFrame) -> DataFrame:
    return (
        type_perf.orderBy(F.col("completion_rate").asc(), F.col("offer_type").asc())
        .limit(1)
        .select("offer_type", "completion_rate")
    )


def best_channel(channel_perf: DataFrame) -> DataFrame:
    """Highest rounded completion rate; ties (also those rounding creates) go alphabetically."""
    return (
        channel_perf.orderBy(F.col("completion_rate").desc(), F.col("channel").asc())
        .limit(1)
        .select("channel", "completion_rate")
    )


def top_segment(seg_revenue: DataFrame) -> DataFrame:
    return (
        seg_revenue.orderBy(F.col("total_spend").desc(), F.col("segment_order").asc())
        .limit(1)
        .select("segment", "total_spend")
    )


def _finding(position: int, name: str, source: DataFrame, subject, value) -> DataFrame:
    """A one-row finding from a source of zero or one rows.

    A global aggregate always yields one row, so a source without rows still gives its
    finding, with NULL subject and value.
    """
    picked = source.agg(
        F.first(subject).cast("string").alias("subject"),
        F.first(value).cast("double").alias("value"),
    )
    return picked.select(
        F.lit(position).cast("int").alias("position"), F.lit(name).alias("insight"), "subject", "value"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def insights(
    type_perf: DataFrame,
    channel_perf: DataFrame,
    seg_revenue: DataFrame,
    gap: DataFrame,
    dormant: DataFrame,
) -> DataFrame:
    """Six findings in fixed positions: (position, insight, subject, value)."""
    none = F.lit(None).cast("string")
    return _union(
        [
            _finding(1, "top_offer_type", best_offer_type(type_perf), F.col("offer_type"), F.col("completion_rate")),
            _finding(2, "best_channel", best_channel(channel_perf), F.col("channel"), F.col("completion_rate")),
            _finding(3, "top_segment", top_segment(seg_revenue), F.col("segment"), F.col("total_spend")),
            _finding(4, "view_completion_gap", gap, none, F.col("gap")),
            _finding(5, "dormant_customers", dormant, none, F.col("dormant")),
            _finding(6, "weakest_offer_type", worst_offer_type(type_perf), F.col("offer_type"), F.col("completion_rate")),
        ]
    )


# Wording of each action; the message adds the subject and its figure.
ACTION_TEXT = {
    "scale_best_offer_type": "Scale the best converting offer type",
    "reengage_dormant": "Win back customers who never transacted",
    "invest_best_channel": "Put more sends through the best completing channel",
    "ease_low_income_offers": "Ease offer difficulty for lower-income customers",
    "reward_top_segment": "Reward the segment that spends the most",
    "target_largest_age_cohort": "Aim age-targeted offers at the largest age run",
}


def recommendations(
    type_perf: DataFrame,
    channel_perf: DataFrame,
    seg_revenue: DataFrame,
    dormant: DataFrame,
    low_income: DataFrame,
    age_run: DataFrame,
) -> DataFrame:
    """Six prioritised actions: (priority, action, subject, value, message)."""
    none = F.lit(None).cast("string")
    run = F.concat_ws("-", F.col("first_band"), F.col("last_band"))
    below = low_income.where(F.col("side") == "below")
    rows = _union(
        [
            _finding(1, "scale_best_offer_type", best_offer_type(type_perf), F.col("offer_type"), F.col("completion_rate")),
            _finding(2, "reengage_dormant", dormant, none, F.col("dormant")),
            _finding(3, "invest_best_channel", best_channel(channel_perf), F.col("channel"), F.col("completion_rate")),
            _finding(4, "ease_low_income_offers", below, F.col("side"), F.col("completion_rate")),
            _finding(5, "reward_top_segment", top_segment(seg_revenue), F.col("segment"), F.col("total_spend")),
            _finding(6, "target_largest_age_cohort", age_run, run, F.col("customers")),
        ]
    ).withColumnsRenamed({"position": "priority", "insight": "action"})
    text = F.create_map(*[x for k, v in ACTION_TEXT.items() for x in (F.lit(k), F.lit(v))])
    message = F.concat_ws(
        ": ",
        text[F.col("action")],
        F.concat_ws(" ", F.col("subject"), F.format_number(F.col("value"), 1)),
    )
    return rows.withColumn("message", message)


# Reference SQL (DuckDB) for the findings.

BEST_OFFER_TYPE_SQL = f"""
    SELECT offer_type, completion_rate FROM ({OFFER_TYPE_PERFORMANCE_SQL})
    ORDER BY completion_rate DESC, offer_type LIMIT 1"""
WORST_OFFER_TYPE_SQL = f"""
    SELECT offer_type, completion_rate FROM ({OFFER_TYPE_PERFORMANCE_SQL})
    ORDER BY completion_rate, offer_type LIMIT 1"""
BEST_CHANNEL_SQL = f"""
    SELECT channel, completion_rate FROM ({CHANNEL_PERFORMANCE_SQL})
    ORDER BY completion_rate DESC, channel LIMIT 1"""
TOP_SEGMENT_SQL = f"""
    SELECT segment, total_spend FROM ({SEGMENT_REVENUE_SQL})
    ORDER BY total_spend DESC, segment_order LIMIT 1"""
INSIGHTS_SQL = f"""
    SELECT 1 AS position, 'top_offer_type' AS insight, offer_type AS subject, completion_rate AS value
    FROM ({BEST_OFFER_TYPE_SQL})
    UNION ALL SELECT 2, 'best_channel', channel, completion_rate FROM ({BEST_CHANNEL_SQL})
    UNION ALL SELECT 3, 'top_segment', segment, CAST(total_spend AS DOUBLE) FROM ({TOP_SEGMENT_SQL})
    UNION ALL SELECT 4, 'view_completion_gap', NULL, gap FROM ({VIEW_COMPLETION_GAP_SQL})
    UNION ALL SELECT 5, 'dormant_customers', NULL, CAST(dormant AS DOUBLE) FROM ({DORMANT_COUNT_SQL})
    UNION ALL SELECT 6, 'weakest_offer_type', offer_type, completion_rate FROM ({WORST_OFFER_TYPE_SQL})"""
