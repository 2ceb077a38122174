"""The raw event log: payload parsing, deduplication, splitting by kind, campaign weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.dates import campaign_week
from loyalflow.functions.payloads import parse_payload

EVENT_COLUMNS = (
    "event_id",
    "customer_id",
    "event",
    "ts",
    "offer_id",
    "amount",
    "reward",
    "is_malformed",
    "kind",
)

KINDS = tuple(vocab.EVENT_KINDS.values())


def event_kind(event: Column) -> Column:
    """received, viewed, completed or transaction for the four exact event names, else NULL."""
    expr = None
    for name, kind in vocab.EVENT_KINDS.items():
        test = event == F.lit(name)
        expr = F.when(test, F.lit(kind)) if expr is None else expr.when(test, F.lit(kind))
    return expr


def parse_events(activity: DataFrame) -> DataFrame:
    """Parse payloads, row by row (no deduplication)."""
    payload = parse_payload(F.col("value"))
    return activity.select(
        "event_id",
        "customer_id",
        "event",
        "ts",
        payload.alias("_p"),
    ).select(
        "event_id",
        "customer_id",
        "event",
        "ts",
        F.col("_p.offer_id").alias("offer_id"),
        F.col("_p.amount").alias("amount"),
        F.col("_p.reward").alias("reward"),
        F.col("_p.is_malformed").alias("is_malformed"),
    )


def split_event_log(activity: DataFrame) -> DataFrame:
    """One row per event_id with parsed payload fields, ``is_malformed`` and ``kind``.

    Rows sharing an event_id are repeated deliveries of one event (exact copies), so any
    one of them stands for the event. Payloads are parsed first: their text stays out of the
    shuffle, and only fixed-width fields are left to aggregate, which Spark does by hashing
    with a map-side step. Copies also agree in ``event``, so a filter on it reaches the scan.
    """
    parsed = parse_events(activity).dropDuplicates(["event_id", "event"])
    return parsed.withColumn("kind", event_kind(F.col("event"))).select(*EVENT_COLUMNS)


def events_of_kind(events: DataFrame, kind: str) -> DataFrame:
    if kind not in KINDS:
        raise ValueError(f"unknown event kind {kind!r}; expected one of {KINDS}")
    name = next(name for name, known in vocab.EVENT_KINDS.items() if known == kind)
    return events.where(F.col("event") == name)


def campaign_weeks(transactions: DataFrame, origin: str | dt.date = "2025-03-03") -> DataFrame:
    """Transaction events with their campaign week (NULL ts gives NULL week)."""
    return transactions.select(
        "event_id", "ts", "amount", campaign_week(F.col("ts"), origin).alias("week")
    )


# Reference SQL (DuckDB) for the parsed log. The payloads carry no double quotes, so
# turning single quotes into double quotes yields JSON for DuckDB's JSON functions.

PARSED_EVENTS_CTE = r"""
one_per_event AS (
    SELECT DISTINCT ON (event_id) * FROM activity ORDER BY event_id
),
payloads AS (
    SELECT *,
           regexp_replace(regexp_replace(regexp_replace(replace(value, '''', '"'),
               '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') AS j
    FROM one_per_event
),
valid AS (
    SELECT *, CASE WHEN json_valid(j) THEN j END AS json_value FROM payloads
),
checked AS (
    SELECT *,
           coalesce(json_value IS NULL OR json_type(json_value) <> 'OBJECT'
                    OR NOT regexp_matches(value, '^\s*\{[\s\S]*\}\s*$'), true) AS is_malformed
    FROM valid
),
events AS (
    SELECT event_id, customer_id, event, ts,
           CASE WHEN NOT is_malformed THEN TRY_CAST(json_extract_string(json_value, '$.offer_id') AS BIGINT) END AS offer_id,
           CASE WHEN NOT is_malformed THEN TRY_CAST(json_extract_string(json_value, '$.amount') AS DOUBLE) END AS amount,
           CASE WHEN NOT is_malformed THEN TRY_CAST(json_extract_string(json_value, '$.reward') AS INTEGER) END AS reward,
           is_malformed,
           CASE event WHEN 'offer received' THEN 'received' WHEN 'offer viewed' THEN 'viewed'
                      WHEN 'offer completed' THEN 'completed' WHEN 'transaction' THEN 'transaction' END AS kind
    FROM checked
)"""

CAMPAIGN_WEEKS_CTE = """
event_weeks AS (
    SELECT event_id, ts, amount,
           CAST(floor(date_diff('day', DATE '2025-03-03', CAST(ts AS DATE)) / 7) + 1 AS INTEGER) AS week
    FROM events WHERE kind = 'transaction'
)"""

SPLIT_EVENT_LOG_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT * FROM events"
CAMPAIGN_WEEKS_SQL = f"WITH {PARSED_EVENTS_CTE}, {CAMPAIGN_WEEKS_CTE} SELECT * FROM event_weeks"
