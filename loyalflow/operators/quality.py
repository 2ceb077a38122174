"""Data-quality reports: one-row counts that describe a table without changing it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.dates import as_date_literal, parse_yyyymmdd
from loyalflow.functions.payloads import parse_payload
from loyalflow.operators.events import event_kind
from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE, CLEAN_OFFERS_CTE
from loyalflow.operators.events import PARSED_EVENTS_CTE


def raw_profile_quality_report(
    members: DataFrame,
    placeholder: int = vocab.PLACEHOLDER_AGE,
    age_edges=vocab.AGE_EDGES,
    income_edges=vocab.INCOME_EDGES,
) -> DataFrame:
    """Repeats, placeholder ages, missing values, impossible dates, values beyond band edges.

    ``repeated_rows`` is rows minus distinct rows; the other counts are distinct
    customer_ids (an exact copy of a profile counts once).
    """
    age = F.col("age")
    income = F.col("income")
    joined = F.col("joined_yyyymmdd")
    tests = {
        "placeholder_age": age == placeholder,
        "missing_income": income.isNull(),
        "missing_gender": F.col("gender").isNull(),
        "missing_age": age.isNull(),
        "missing_join_date": joined.isNull(),
        "invalid_join_date": joined.isNotNull() & parse_yyyymmdd(joined).isNull(),
        "unbanded_age": (age != placeholder) & ((age < age_edges[0]) | (age >= age_edges[-1])),
        "unbanded_income": (income < income_edges[0]) | (income >= income_edges[-1]),
    }
    # One shuffle by card: first equal rows collapse, then the rows of a card.
    distinct_rows = members.groupBy(*members.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_card = distinct_rows.groupBy("customer_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *(F.bool_or(test).alias(name) for name, test in tests.items()),
    )
    return per_card.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("rows") - F.sum("distinct_rows"), F.lit(0)).alias("repeated_rows"),
        *(F.count_if(name).alias(name) for name in tests),
    )


def event_log_quality_report(
    activity: DataFrame, origin: str | dt.date = "2025-03-03", late_after_hours: int = 24
) -> DataFrame:
    """Repeated deliveries, malformed payloads, unknown types, missing or pre-campaign
    times and late arrivals. Counts after ``rows``/``repeated_rows`` are over distinct
    event_ids; malformed rows are counted, never dropped."""
    # Copies of an event are identical, so any one of them stands for it. Each row is parsed
    # before the shuffle, which then carries no payload text.
    one_per_event = (
        activity.select(
            "event_id", "event", "ts", "ingested_at", parse_payload(F.col("value")).is_malformed.alias("is_malformed")
        )
        .groupBy("event_id", "event")
        .agg(F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("ts", "ingested_at", "is_malformed")))
        .withColumn("kind", event_kind(F.col("event")))
    )
    origin_ts = as_date_literal(origin).cast("timestamp_ntz")
    late = F.col("ingested_at") > F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    flags = one_per_event.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_malformed")).alias("malformed"),
        F.count_if(F.col("kind").isNull()).alias("unknown_kind"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("ts") < origin_ts).alias("before_origin"),
        F.count_if(late).alias("late"),
    )
    return flags.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("rows") - F.col("events"), F.lit(0)).cast("long").alias("repeated_rows"),
        "malformed",
        "unknown_kind",
        "null_ts",
        "before_origin",
        "late",
    )


def malformed_events(activity: DataFrame) -> DataFrame:
    """The raw rows (one per event_id) whose payload is NULL or not a complete dict
    literal, with every original column, for inspection."""
    # Copies of an event are identical, so filtering before deduplicating gives the same
    # rows and shuffles only the malformed ones.
    malformed = activity.where(parse_payload(F.col("value")).is_malformed)
    return malformed.dropDuplicates(["event_id"])


def journey_orphan_report(deliveries: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Unknown cards, unknown offers and completions without a view; nothing is dropped."""
    known_cards = customers.select("customer_id", F.lit(True).alias("_known_card"))
    known_offers = offers.select("offer_id", F.lit(True).alias("_known_offer"))
    tagged = deliveries.join(known_cards, "customer_id", "left").join(known_offers, "offer_id", "left")
    return tagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_known_card").isNull()).alias("unknown_customer"),
        F.count_if(F.col("_known_offer").isNull()).alias("unknown_offer"),
        F.count_if(F.col("was_completed") & ~F.col("was_viewed")).alias("completed_without_view"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


# Reference SQL (DuckDB) for the quality reports.

RAW_PROFILE_QUALITY_REPORT_SQL = """
    SELECT count(*) AS rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS repeated_rows,
           count(DISTINCT customer_id) FILTER (WHERE age = 118) AS placeholder_age,
           count(DISTINCT customer_id) FILTER (WHERE income IS NULL) AS missing_income,
           count(DISTINCT customer_id) FILTER (WHERE gender IS NULL) AS missing_gender,
           count(DISTINCT customer_id) FILTER (WHERE age IS NULL) AS missing_age,
           count(DISTINCT customer_id) FILTER (WHERE joined_yyyymmdd IS NULL) AS missing_join_date,
           count(DISTINCT customer_id) FILTER (
               WHERE joined_yyyymmdd IS NOT NULL
                 AND NOT (joined_yyyymmdd BETWEEN 10000101 AND 99991231
                          AND try_strptime(CAST(joined_yyyymmdd AS VARCHAR), '%Y%m%d') IS NOT NULL)
           ) AS invalid_join_date,
           count(DISTINCT customer_id) FILTER (WHERE age <> 118 AND (age < 18 OR age >= 100)) AS unbanded_age,
           count(DISTINCT customer_id) FILTER (WHERE income < 0 OR income >= 200000) AS unbanded_income
    FROM members"""
EVENT_LOG_QUALITY_REPORT_SQL = f"WITH {PARSED_EVENTS_CTE}" + """,
    arrivals AS (SELECT DISTINCT ON (event_id) event_id, ingested_at FROM activity ORDER BY event_id)
    SELECT (SELECT count(*) FROM activity) AS rows,
           (SELECT count(*) - count(DISTINCT event_id) FROM activity) AS repeated_rows,
           count(*) FILTER (WHERE is_malformed) AS malformed,
           count(*) FILTER (WHERE kind IS NULL) AS unknown_kind,
           count(*) FILTER (WHERE ts IS NULL) AS null_ts,
           count(*) FILTER (WHERE ts < TIMESTAMP '2025-03-03 00:00:00') AS before_origin,
           count(*) FILTER (WHERE a.ingested_at > e.ts + INTERVAL 24 HOUR) AS late
    FROM events e JOIN arrivals a USING (event_id)"""
JOURNEY_ORPHAN_REPORT_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_OFFERS_CTE}" + """
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS unknown_customer,
           count(*) FILTER (WHERE offer_id NOT IN (SELECT offer_id FROM offers)) AS unknown_offer,
           count(*) FILTER (WHERE was_completed AND NOT was_viewed) AS completed_without_view,
           count(DISTINCT customer_id) AS distinct_customers
    FROM deliveries"""
