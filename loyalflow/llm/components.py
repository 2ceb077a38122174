"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored

#: Up to so many links are followed in one task, which takes less time than a single star step.
ONE_TASK = 1 << 18


def _follow(edges: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, found in one task."""
    kind = edges.schema["a"].dataType.simpleString()

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(node: object) -> object:
            while (up := above.setdefault(node, node)) != node:
                above[node] = above[up]
                node = up
            return node

        schema = None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                first, second = sorted((top(a), top(b)))
                above[second] = first
        found = [(node, least) for node in above if (least := top(node)) != node]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, schema.field(0).type) for x in zip(*found)], ["node", "component"])

    return edges.coalesce(1).mapInArrow(follow, f"node {kind}, component {kind}")


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link neighbours of each node to the least node around it.

    ``larger`` selects the neighbours above the node; otherwise those below and itself.
    """
    if larger:
        around = edges.union(edges.select("b", "a"))
        kept = F.col("b") > F.col("a")
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        around = around.union(around.select("a", "a").distinct())
        kept = F.lit(True)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        around.where(kept)
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """The least node that each linked node can reach, as (node, component).

    ``links`` has two columns of one comparable type, a link per row, in any direction and
    repeated at will. More than ``ONE_TASK`` links never meet in one task: large-star and
    small-star steps alternate until nothing changes, and every step aggregates before it
    shuffles, so a node may have any number of links. A node without a link to another is not
    returned, nor is the least node of a component. ``keep`` stores intermediate tables.
    """
    a, b = links.columns
    edges = keep(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") != F.col("b")).distinct(), "links"
    )
    if edges.count() <= ONE_TASK:
        return keep(_follow(edges), "components")
    state = None
    while True:
        edges = keep(_hook(_hook(edges, larger=True), larger=False), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
