"""Assembling offer journeys: deliveries (or receipts from the event log) with the
customer's demographics and the offer's attributes attached.

Both lookups are many-to-one left joins, so the row count of the facts is kept and an
unknown card or offer leaves NULL attributes. Neither side carries a broadcast hint: the
customer table grows with the member base, and Spark (with AQE's run-time statistics)
broadcasts whichever side proves small. A hot card (a store guest card) is a skewed key of
the sort-merge join; AQE's skew-join handling splits its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE, CLEAN_OFFERS_CTE
from loyalflow.operators.events import PARSED_EVENTS_CTE, events_of_kind

JOURNEY_COLUMNS = (
    "customer_id",
    "offer_id",
    "offer_type",
    "gender",
    "age",
    "age_group",
    "income",
    "income_group",
    "was_viewed",
    "was_completed",
    "channel_email",
    "channel_mobile",
    "channel_web",
    "channel_social",
)

DEMOGRAPHICS = ("customer_id", "gender", "age", "age_group", "income", "income_group")
OFFER_ATTRIBUTES = (
    "offer_id",
    "offer_type",
    "channel_email",
    "channel_mobile",
    "channel_web",
    "channel_social",
)


def attach_demographics(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join gender, age, income and both bands by customer_id."""
    return facts.join(customers.select(*DEMOGRAPHICS), "customer_id", "left")


def attach_offers(facts: DataFrame, offers: DataFrame) -> DataFrame:
    """Left-join offer type and channel flags by offer_id."""
    return facts.join(offers.select(*OFFER_ATTRIBUTES), "offer_id", "left")


def build_journey(deliveries: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per delivery, repeated deliveries included, with attributes attached."""
    return attach_offers(attach_demographics(deliveries, customers), offers).select(
        *JOURNEY_COLUMNS
    )


def offer_journey(facts: DataFrame, offers: DataFrame) -> DataFrame:
    """The journey without demographics, for reports that read only offer attributes and
    outcomes. The customer lookup is a many-to-one left join that keeps every row, so
    leaving it out changes none of those reports and spares the customer table."""
    return attach_offers(facts, offers)


def exposures_from_events(events: DataFrame) -> DataFrame:
    """One row per received event, flagged if the pair was ever viewed or completed.

    ``events`` is the parsed, deduplicated log. The flag of a receipt is true when any
    viewed (completed) event has the same customer and the same non-NULL offer, at any
    time; repeat receipts of a pair share their flags. Views and completions are reduced
    to one row per pair first, so many views of a pair never multiply receipts.
    """
    receipts = events_of_kind(events, "received").select(
        "event_id", "customer_id", "offer_id", F.col("ts").alias("received_at")
    )
    # Both flags of a pair come from one aggregate over its views and completions.
    outcomes = (
        events.where(F.col("event").isin("offer viewed", "offer completed") & F.col("offer_id").isNotNull())
        .groupBy("customer_id", "offer_id")
        .agg(
            F.bool_or(F.col("kind") == "viewed").alias("was_viewed"),
            F.bool_or(F.col("kind") == "completed").alias("was_completed"),
        )
    )
    out = receipts.join(outcomes, ["customer_id", "offer_id"], "left")
    return out.select(
        "event_id",
        "customer_id",
        "offer_id",
        "received_at",
        F.coalesce("was_viewed", F.lit(False)).alias("was_viewed"),
        F.coalesce("was_completed", F.lit(False)).alias("was_completed"),
    )


def build_journey_from_events(
    events: DataFrame, customers: DataFrame, offers: DataFrame
) -> DataFrame:
    """The journey built from the event log: one row per receipt, keyed by event_id."""
    out = attach_offers(attach_demographics(exposures_from_events(events), customers), offers)
    return out.select("event_id", *JOURNEY_COLUMNS, "received_at")


# Reference SQL (DuckDB): the journey from deliveries, built on the clean dimensions.

def _journey_select(facts: str, extra: str = "") -> str:
    return f"""
    SELECT {extra} f.customer_id, f.offer_id, o.offer_type, c.gender, c.age, c.age_group,
           c.income, c.income_group, f.was_viewed, f.was_completed, o.channel_email,
           o.channel_mobile, o.channel_web, o.channel_social
    FROM {facts} f
    LEFT JOIN customers c ON c.customer_id = f.customer_id
    LEFT JOIN offers o ON o.offer_id = f.offer_id"""


JOURNEY_CTE = f"journey AS ({_journey_select('deliveries')})"

EVENT_JOURNEY_CTE = """
receipts AS (
    SELECT r.event_id, r.customer_id, r.offer_id, r.ts AS received_at,
           EXISTS (SELECT 1 FROM events v WHERE v.kind = 'viewed' AND v.customer_id = r.customer_id
                   AND v.offer_id = r.offer_id) AS was_viewed,
           EXISTS (SELECT 1 FROM events v WHERE v.kind = 'completed' AND v.customer_id = r.customer_id
                   AND v.offer_id = r.offer_id) AS was_completed
    FROM events r WHERE r.kind = 'received'
),
event_journey AS (""" + _journey_select("receipts", "f.event_id, f.received_at,") + ")"


BUILD_JOURNEY_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_OFFERS_CTE}, {JOURNEY_CTE} SELECT * FROM journey"
EVENT_JOURNEY_PREFIX_SQL = (
    f"WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_OFFERS_CTE}, {PARSED_EVENTS_CTE}, {EVENT_JOURNEY_CTE}"
)
BUILD_JOURNEY_FROM_EVENTS_SQL = EVENT_JOURNEY_PREFIX_SQL + """
    SELECT event_id, customer_id, offer_id, offer_type, gender, age, age_group, income, income_group,
           was_viewed, was_completed, channel_email, channel_mobile, channel_web, channel_social,
           received_at
    FROM event_journey"""
