"""How far the audiences of offers, offer types and channels overlap.

The distinct customers of each offer are kept in a theta sketch, a mergeable summary of bounded
size. Sketches of several offers join to that of an offer type or a channel, and any two of them
give the size of their union and intersection. Deliveries are read once, however many pairs of
audiences are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab

#: A summary holds up to 2^14 hashes (128 KB). Counts below that are exact; beyond it the
#: standard error is 0.8 % of the customers that either audience reached.
LOG_ENTRIES = 14


def summarise_audiences(deliveries: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per catalogue offer with the sketch of its customers (null for none)."""
    reached = deliveries.groupBy("offer_id").agg(F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("customers"))
    flags = [vocab.CHANNEL_FLAG[name] for name in vocab.CHANNELS]
    return offers.select("offer_id", "offer_type", *flags).join(reached, "offer_id", "left")


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Every pair of audiences with the customers of each, of both and of either.

    Audiences are the offers (named by id), the offer types and the channels. All numbers come
    from the stored summaries, which are as few as the catalogue's offers.
    """
    channels = F.array(*(F.when(F.col(vocab.CHANNEL_FLAG[name]), F.lit(name)) for name in vocab.CHANNELS))
    named = F.concat(F.array(F.col("offer_id").cast("string"), F.col("offer_type")), channels)
    parts = summaries.select(F.explode(F.array_compact(named)).alias("audience"), "customers")
    unused = summaries.sparkSession.createDataFrame([(name,) for name in vocab.CHANNELS], "audience string")
    parts = parts.unionByName(unused, allowMissingColumns=True)
    whole = parts.groupBy("audience").agg(F.theta_union_agg("customers", LOG_ENTRIES).alias("sketch"))
    a, b = (whole.select(F.col("audience").alias(f"audience_{x}"), F.col("sketch").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("audience_a") < F.col("audience_b"))
    both = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.theta_intersection("a", "b"))
    either = F.when(F.col("a").isNull(), F.col("b")).when(F.col("b").isNull(), F.col("a")).otherwise(F.theta_union("a", "b", F.lit(LOG_ENTRIES)))
    sizes = {"customers_a": F.col("a"), "customers_b": F.col("b"), "in_both": both, "in_either": either}
    out = pairs.select("audience_a", "audience_b", *(_size(sketch).alias(name) for name, sketch in sizes.items()))
    return out.withColumn("overlap_pct", F.when(F.col("in_either") > 0, 100.0 * F.col("in_both") / F.col("in_either")))
