"""Groups of customers who resemble each other in profile, spending and offer use.

Starting centres come from many trials on a bounded sample. They are then moved to the means of
their customers, over all customers, until hardly anyone changes group. Measures are compared as
whole numbers on a fine grid, whose sums don't depend on the order of rows, so a rerun over the
same customers finds the same groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("age", "income", "total_spend", "num_transactions", "deliveries", "completions")
GROUPS = 5
#: Customers in the sample, those with the smallest hashes of their ids, and trials on it.
SAMPLE = 10_000
TRIALS = 30
ROUNDS = 60
#: Steps of the grid in one standard deviation.
GRID = 1 << 12


def customer_measures(summary: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The six measures of every customer of the spend summary."""
    offers = deliveries.groupBy("customer_id").agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("was_completed").alias("completions"))
    joined = summary.join(offers, "customer_id", "left").fillna(0, ["deliveries", "completions"])
    return joined.select("customer_id", *(F.col(name).cast("double").alias(name) for name in MEASURES))


def _on_grid(measures: DataFrame) -> DataFrame:
    """Each measure in standard deviations from its mean, on the grid; unknown is the mean."""
    stats = measures.agg(*(f(name).alias(f"{name}_{k}") for name in MEASURES for k, f in enumerate((F.avg, F.stddev_pop)))).first()

    def scaled(name: str) -> Column:
        # An unknown value counts as the mean, which makes the deviation over all customers smaller.
        known = measures.agg(F.count(name), F.count(F.lit(1))).first() if name == "age" else (1, 1)
        deviation = (stats[f"{name}_1"] or 0.0) * (known[0] / max(1, known[1])) ** 0.5
        if deviation <= 1e-9 * abs(stats[f"{name}_0"] or 0.0):
            return F.lit(0).cast("long")
        return F.coalesce(F.round((F.col(name) - stats[f"{name}_0"]) / deviation * GRID), F.lit(0)).cast("long")

    return measures.select("customer_id", *(scaled(name).alias(name) for name in MEASURES))


def _trial(points: np.ndarray, numbers: np.random.Generator) -> tuple[float, np.ndarray]:
    """Centres from one random start, spread out in proportion to distance, and their cost."""
    centres = points[[numbers.integers(len(points))]]
    for _ in range(GROUPS - 1):
        far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        chances = far / far.sum() if far.sum() else None
        centres = np.concatenate([centres, points[[numbers.choice(len(points), p=chances)]]])
    for _ in range(ROUNDS):
        far = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        after = np.array([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(GROUPS)])
        if np.allclose(after, centres):
            break
        centres = after
    return far.min(axis=1).sum(), centres


def group_customers(measures: DataFrame) -> DataFrame:
    """(customer_id, customer_group) for every row of ``measures``; group 1 spends most.

    Distances are Euclidean over the scaled measures. With fewer different customers than groups
    some group numbers have no one; no customers give no rows.
    """
    grid = _on_grid(measures)
    sample = grid.orderBy(F.xxhash64("customer_id"), "customer_id").limit(SAMPLE).select(*MEASURES).collect()
    if not sample:
        return measures.select("customer_id", F.lit(1).alias("customer_group"))
    points, numbers = np.array(sample, np.float64), np.random.default_rng(0)
    centres = min((_trial(points, numbers) for _ in range(TRIALS)), key=lambda trial: trial[0])[1].round().astype(int).tolist()

    def nearest(centres: list[list[int]]) -> Column:
        far = lambda centre: sum(((F.col(name) - F.lit(x)) * (F.col(name) - F.lit(x)) for name, x in zip(MEASURES, centre)), F.lit(0).cast("long"))
        return F.array_min(F.array(*(F.struct(far(centre).alias("far"), F.lit(k).alias("k")) for k, centre in enumerate(centres))))["k"]

    for _ in range(ROUNDS):
        sums = grid.groupBy(nearest(centres).alias("k")).agg(F.count(F.lit(1)), *(F.sum(name) for name in MEASURES)).collect()
        after = list(centres)
        for row in sums:
            after[row[0]] = [round(total / row[1]) for total in row[2:]]
        if max(abs(x - y) for one, other in zip(after, centres) for x, y in zip(one, other)) <= GRID // 1000:
            break
        centres = after
    spending = MEASURES.index("total_spend")
    centres = sorted(centres, key=lambda centre: (-centre[spending], centre))
    return grid.select("customer_id", (nearest(centres) + 1).alias("customer_group"))


def group_profiles(measures: DataFrame, groups: DataFrame) -> DataFrame:
    """The size of each group and the mean of each measure."""
    joined = measures.join(groups, "customer_id")
    return joined.groupBy("customer_group").agg(F.count(F.lit(1)).alias("customers"), *(F.avg(name).alias(name) for name in MEASURES))
