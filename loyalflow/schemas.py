"""Declared schemas of the five raw tables. Types are never inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

MEMBERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("joined_yyyymmdd", T.IntegerType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("difficulty", T.IntegerType()),
        T.StructField("reward", T.IntegerType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("channels", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("offer_id", T.LongType()),
        T.StructField("was_viewed", T.BooleanType()),
        T.StructField("was_completed", T.BooleanType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("week", T.IntegerType()),
    ]
)

ACTIVITY = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

BASE_TABLES = {
    "members": MEMBERS,
    "promotions": PROMOTIONS,
    "deliveries": DELIVERIES,
    "purchases": PURCHASES,
    "activity": ACTIVITY,
}

# Parsed event log, one row per event_id (the output of split_event_log).
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("offer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("reward", T.IntegerType()),
        T.StructField("is_malformed", T.BooleanType()),
        T.StructField("kind", T.StringType()),
    ]
)
