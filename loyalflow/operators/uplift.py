"""Whether customers spend more while an offer is open than just before.

The spend of a stretch of time is the customer's running total at its end less that at its start.
Receipts therefore never meet the transactions of their card one by one, however busy it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.functions.timeline import running_totals
from loyalflow.operators.events import events_of_kind

#: Amounts are summed as decimals, so that equal totals cancel out to exactly 0.
MONEY = "decimal(18, 6)"


def spend_around_receipts(journeys: DataFrame, events: DataFrame, customers: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Each receipt with the spend while it was open and in an equally long stretch before.

    An open stretch begins at the receipt and ends just before it expires. Receipts with a stretch
    that reaches outside the campaign's days, or without times, are left out.
    """
    known = customers.select("customer_id")
    starts, ends = F.lit(str(first_day)).cast("timestamp_ntz"), F.date_add(F.lit(str(last_day)).cast("date"), 1).cast("timestamp_ntz")
    opening = F.col("received_at") - (F.col("expires_at") - F.col("received_at"))
    receipts = journeys.withColumn("opening", opening).where((F.col("opening") >= starts) & (F.col("expires_at") <= ends))
    # Weights by which the three running totals of a receipt add up to its two sums.
    marks = (("opening", -1, 0), ("received_at", 1, -1), ("expires_at", 0, 1))
    mark = F.explode(F.array(*(F.struct(F.col(at).alias("ts"), F.lit(b).alias("before"), F.lit(a).alias("after")) for at, b, a in marks)))
    marked = receipts.join(known, "customer_id", "left_semi").select("customer_id", "event_id", "offer_id", mark.alias("mark"))
    marked = marked.select("customer_id", "event_id", "offer_id", "mark.*", F.lit(False).alias("is_sale"))
    sales = events_of_kind(events, "transaction").where("ts is not null").join(known, "customer_id", "left_semi")
    sales = sales.select("customer_id", "event_id", "ts", F.col("amount").try_cast(MONEY).alias("amount"), F.lit(True).alias("is_sale"))
    both = sales.unionByName(marked, allowMissingColumns=True)
    # At equal times marks come first: a sale at the very moment belongs to what begins there.
    totals = running_totals(both, ["customer_id"], "ts", [F.col("is_sale"), F.col("event_id")], {"total": F.col("amount")}).where("not is_sale")
    sums = {name: F.sum(F.col("total") * F.col(name)).cast("double").alias(f"spend_{name}") for name in ("before", "after")}
    return totals.groupBy("event_id", "customer_id", "offer_id").agg(*sums.values())


def offer_spend_uplift(spend: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per catalogue offer the mean spend before and during its receipts, and their difference.

    ``standard_error`` is that of the mean difference, null below two receipts.
    """
    change = F.col("spend_after") - F.col("spend_before")
    offers = spend.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("spend_before").alias("mean_before"),
        F.avg("spend_after").alias("mean_after"),
        (F.stddev_samp(change) / F.sqrt(F.count(F.lit(1)))).alias("standard_error"),
    )
    return promotions.select("offer_id", "offer_type").join(offers, "offer_id", "left").select(
        "offer_id",
        "offer_type",
        F.coalesce("receipts", F.lit(0)).alias("receipts"),
        "mean_before",
        "mean_after",
        (F.col("mean_after") - F.col("mean_before")).alias("uplift"),
        "standard_error",
    )
