"""Exact and approximate quantiles as distributed DataFrame plans.

``exact_quantiles`` returns the linearly interpolated quantile at position ``p * (n - 1)``
of the ascending values (counted from 0), the definition used by pandas and DuckDB's
``quantile_cont``. Spark's own ``percentile`` aggregate is exact too, but its final merge
holds every distinct value in a single task; at a billion customers that task is the job.

The plan here keeps all work distributed and exact:

1. The column is reduced to (value, count) rows, so a value repeated a billion times is one
   row. All later steps work on these rows only.
2. A few hundred approximate cut values (``percentile_approx``, a bounded sketch per task)
   split the value range into buckets.
3. Every value is tagged with its bucket; an exact count per bucket (at most a few hundred
   rows after map-side aggregation, gathered into one array) gives each bucket's rank span.
4. The ranks ``floor(p(n-1))`` and ``ceil(p(n-1))`` fall in known buckets. Only the values
   of those buckets are ranked, with a window partitioned by bucket.
5. The two neighbouring values are interpolated.

Correctness never depends on the quality of the approximate cuts: they only decide how
much lands in the buckets that get ranked. The cut frame is one small broadcast, reused
by every branch of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    grid: int = 256,
    accuracy: int = 20_000,
) -> DataFrame:
    """One row with one DOUBLE column per probability (NULL when there are no values).

    NULL values are ignored. ``names`` defaults to ``q{round(100 p)}``.
    """
    names = _names(probs, names)
    keyed = df.select(F.lit(0).alias("_key"), F.col(column).alias("_value"))
    per_key = exact_quantiles_by(keyed, "_key", "_value", probs, names, grid, accuracy)
    # A global aggregate always yields one row, also when there were no values at all.
    return per_key.agg(*[F.max(name).alias(name) for name in names])


def exact_quantiles_by(
    df: DataFrame,
    key: str,
    column: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    grid: int = 256,
    accuracy: int = 20_000,
) -> DataFrame:
    """Exact quantiles of ``column`` per value of ``key``: one row per key with values.

    Meant for a handful of keys (several measures stacked into one column, say): the cut
    values of every key travel in one broadcast of ``keys x grid`` doubles, and all keys
    share each pass over the data.
    """
    names = _names(probs, names)
    values = (
        df.select(F.col(key).alias("k"), F.col(column).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("k", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )

    grid_probs = [i / grid for i in range(1, grid)]
    stats = (
        values.groupBy("k")
        .agg(
            F.sum("c").alias("n"),
            F.percentile_approx("v", grid_probs, accuracy).alias("cuts"),
        )
        .select("k", "n", F.array_sort(F.array_distinct("cuts")).alias("cuts"))
    )

    # Bucket b holds the values in (cuts[b-1], cuts[b]]: a value's bucket is the number of
    # cut values below it. The bounds are a small broadcast table (keys x grid rows), and
    # the range test against it runs in generated code.
    bounds = (
        stats.select("k", F.posexplode(F.concat("cuts", F.array(F.lit(None).cast("double")))).alias("bucket", "hi"), "cuts")
        .select(
            F.col("k").alias("bk"),
            "bucket",
            F.when(F.col("bucket") > 0, F.col("cuts")[F.col("bucket") - 1]).alias("lo"),
            "hi",
        )
    )
    bucketed = values.join(
        F.broadcast(bounds),
        (F.col("k") == F.col("bk"))
        & (F.col("lo").isNull() | (F.col("v") > F.col("lo")))
        & (F.col("hi").isNull() | (F.col("v") <= F.col("hi"))),
    ).select("k", "v", "c", "bucket")

    # Exact count per bucket, gathered per key into one sorted array (a few hundred
    # entries) with the running end rank of each bucket.
    hist = (
        bucketed.groupBy("k", "bucket")
        .agg(F.sum("c").alias("c"))
        .groupBy("k")
        .agg(F.array_sort(F.collect_list(F.struct("bucket", "c"))).alias("hist"))
        .select(
            "k",
            "hist",
            F.transform(
                "hist",
                lambda _, i: F.aggregate(
                    F.slice("hist", 1, i + 1), F.lit(0).cast("long"), lambda acc, h: acc + h["c"]
                ),
            ).alias("ends"),
        )
    )

    # Each wanted rank: the bucket holding it and its offset inside that bucket.
    wanted = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]
    )
    targets = (
        stats.select("k", "n", F.explode(wanted).alias("t"))
        .select("k", F.col("t.i").alias("i"), (F.col("t.p") * (F.col("n") - 1)).alias("pos"))
        .select("k", "i", "pos", F.floor("pos").alias("lo"), F.ceil("pos").alias("hi"))
        .select(
            "k",
            "i",
            (F.col("pos") - F.col("lo")).alias("frac"),
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("side"), F.col("lo").alias("rank")),
                    F.struct(F.lit(1).alias("side"), F.col("hi").alias("rank")),
                )
            ).alias("r"),
        )
        .select("k", "i", "frac", "r.side", "r.rank")
    )
    slot = F.size(F.filter("ends", lambda e: e <= F.col("rank")))
    located = (
        targets.join(hist, "k")
        .select("k", "i", "frac", "side", "rank", "hist", "ends", slot.alias("slot"))
        .select(
            "k",
            "i",
            "frac",
            "side",
            F.col("hist")[F.col("slot")]["bucket"].alias("bucket"),
            (
                F.col("rank") - (F.col("ends")[F.col("slot")] - F.col("hist")[F.col("slot")]["c"])
            ).alias("offset"),
        )
    )

    # Only the wanted buckets are ranked, one window per bucket.
    in_place = Window.partitionBy("k", "bucket").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = (
        bucketed.join(F.broadcast(located.select("k", "bucket")), ["k", "bucket"], "left_semi")
        .select(
            F.col("k").alias("run_k"),
            F.col("bucket").alias("run_bucket"),
            "v",
            (F.sum("c").over(in_place) - F.col("c")).alias("vstart"),
            F.sum("c").over(in_place).alias("vend"),
        )
    )
    picked = F.broadcast(located).join(
        runs,
        (F.col("k") == F.col("run_k"))
        & (F.col("bucket") == F.col("run_bucket"))
        & (F.col("offset") >= F.col("vstart"))
        & (F.col("offset") < F.col("vend")),
    )

    def pick(i: int, side: int):
        return F.max(F.when((F.col("i") == i) & (F.col("side") == side), F.col("v")))

    ends = picked.groupBy("k").agg(
        *[pick(i, 0).alias(f"lo{i}") for i in range(len(probs))],
        *[pick(i, 1).alias(f"hi{i}") for i in range(len(probs))],
        *[F.max(F.when(F.col("i") == i, F.col("frac"))).alias(f"frac{i}") for i in range(len(probs))],
    )
    return ends.select(
        F.col("k").alias(key),
        *[
            (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"frac{i}")).alias(name)
            for i, name in enumerate(names)
        ],
    )


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    out = list(names or [f"q{round(p * 100)}" for p in probs])
    if len(out) != len(probs):
        raise ValueError("one name per probability")
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
    return out


def approx_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row of approximate quantiles; each is a value that occurs in the data.

    ``percentile_approx`` keeps a bounded sketch per task (Greenwald-Khanna); the rank of
    each answer is within ``n / accuracy`` of ``p * n``. It does not interpolate.
    """
    names = _names(probs, names)
    qs = F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy)
    return df.agg(qs.alias("qs")).select(
        *[F.col("qs")[i].alias(name) for i, name in enumerate(names)]
    )
