"""What a customer had done before each offer receipt, for models that must not see later events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.functions.timeline import running_totals
from loyalflow.operators.attribution import hours_between
from loyalflow.operators.uplift import MONEY

KINDS = {"prior_received": "received", "prior_viewed": "viewed", "prior_completed": "completed", "prior_transactions": "transaction"}
SPEND_DAYS = 30


def receipt_features(journeys: DataFrame, events: DataFrame) -> DataFrame:
    """One row per receipt with counts, recent spend and hours since the last transaction.

    Only events of the same customer strictly before the receipt count. Receipts without a time
    stay, with null features. Running totals are read at the receipt and 30 days before it, so the
    work grows with the events, not with receipts times events.
    """
    known = events.where("ts is not null and customer_id is not null")
    past = known.select("customer_id", "offer_id", "ts", "kind", F.col("amount").try_cast(MONEY).alias("amount"), F.lit(True).alias("is_event"))
    timed = journeys.where("received_at is not null").select("customer_id", "event_id", "offer_id", "received_at", F.lit(False).alias("is_event"))
    now = timed.withColumnRenamed("received_at", "ts").withColumn("is_now", F.lit(True))
    earlier = now.withColumns({"ts": F.col("ts") - F.make_dt_interval(days=F.lit(SPEND_DAYS)), "is_now": F.lit(False)})

    # At equal times receipts come first, so that they see nothing of that moment. No other order matters.
    ties = [F.col("is_event")]
    sale = F.col("kind") == "transaction"
    counts = {name: F.when(F.col("kind") == kind, 1) for name, kind in KINDS.items()}
    rows = past.unionByName(now.unionByName(earlier), allowMissingColumns=True)
    sums = {**counts, "spend": F.when(sale, F.col("amount"))}
    rows = running_totals(rows, ["customer_id"], "ts", ties, sums, {"last_sale": F.when(sale, F.col("ts"))}).where("not is_event")
    at_receipt = [F.max(F.when(F.col("is_now"), F.col(name))).alias(name) for name in (*KINDS, "last_sale")]
    spend = F.sum(F.when(F.col("is_now"), F.col("spend")).otherwise(-F.col("spend"))).cast("double")
    features = rows.groupBy("event_id").agg(*at_receipt, spend.alias("spend_30_days"))

    offers = past.where("kind = 'received' and offer_id is not null").unionByName(now.where("offer_id is not null"), allowMissingColumns=True)
    same = running_totals(offers, ["customer_id", "offer_id"], "ts", ties, {"prior_same_offer": F.when(F.col("is_event"), 1)})
    features = features.join(same.where("not is_event").select("event_id", "prior_same_offer"), "event_id", "left")
    features = features.withColumn("prior_same_offer", F.coalesce("prior_same_offer", F.lit(0)))
    return journeys.join(features, "event_id", "left").select(
        "event_id",
        "customer_id",
        "offer_id",
        "received_at",
        *KINDS,
        "prior_same_offer",
        "spend_30_days",
        hours_between("last_sale", "received_at").alias("hours_since_transaction"),
        "completed_in_time",
    )
