"""Approximate aggregates for bases where exact distinct counts or quantiles are costly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_reach_by_offer_type(journey: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-NULL offer_type: exact deliveries and a HyperLogLog++ estimate of the
    distinct customers reached (relative standard deviation ``rsd``).

    Each task keeps a fixed-size sketch per offer type, so the shuffle carries sketches,
    not customer ids; unknown cards count as customers.
    """
    return (
        journey.where(F.col("offer_type").isNotNull())
        .groupBy("offer_type")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )
