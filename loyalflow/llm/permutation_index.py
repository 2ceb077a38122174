"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Near vectors have near pivots in common, in nearly the same order. Every row is indexed by its
nearest pivots in order. Rows are posted in one inverted file for each pivot, with the pivot's
place in their order. A query reads the files of its own pivots, which gives the footrule
distance between its order and that of every row posted there. The rows of least footrule
distance are compared exactly.

Queries are taken in blocks of bounded size, and each block is one job over the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.llm.clustering import is_complete
from loyalflow.llm.storage import stored

#: Pivots, drawn from a sample of ``SAMPLE`` rows, and how many of them describe a vector.
PIVOTS = 256
SAMPLE = 4096
PREFIX = 64
#: Share of the rows that a query compares exactly, and the least number in each block. Rows whose likeness by footrule reaches
#: ``ALIKE`` of the greatest possible are compared in any case, however many they are.
SHARE = 0.06
LEAST = 512
ALIKE = 0.6
#: Queries in a block, on average; each takes a few hundred bytes in every task.
QUERIES = 1 << 15


def _matrix(lists: pa.Array, kind: type, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), width)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Vectors of a bounded sample, those with the smallest hashes, that lie apart.

    Near copies would see each other as pivots in random order. A vector is therefore passed
    over if a chosen one is nearer than half the sample's median distance.
    """
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE)
    sample = np.array([row[0] for row in drawn.collect()], np.float64)
    if not len(sample):
        return sample
    apart = np.median(np.sqrt(((sample - sample[0]) ** 2).sum(axis=1))) / 2
    chosen, nearest = [], np.full(len(sample), np.inf)
    for k, vector in enumerate(sample):
        if nearest[k] > apart and len(chosen) < pivots:
            chosen.append(k)
            nearest = np.minimum(nearest, np.sqrt(((sample - vector) ** 2).sum(axis=1)))
    return sample[chosen or [0]]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of the nearest pivots of each vector, nearest first."""
    # The vector's own length is the same for all pivots, so it can't change their order.
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return far.argsort(axis=1, kind="stable")[:, :prefix].astype(np.int16)


def _indexed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Every vector with its nearest pivots in order."""
    prefix, width = min(PREFIX, len(pivots)), pivots.shape[1]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = nearest_pivots(_matrix(batch.column("vector"), np.float64, width), pivots, prefix)
            ends = pa.array(np.arange(len(order) + 1, dtype=np.int32) * prefix)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(order.reshape(-1)))], [*batch.schema.names, "pivots"])

    kind, parts = (vectors.schema[name].dataType.simpleString() for name in ("key", "vector"))
    return vectors.mapInArrow(index, f"key {kind}, vector {parts}, pivots array<smallint>")


def inverted_files(order: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows that it is near to, and its place in their order."""
    rows, places = np.divmod(np.arange(order.size), order.shape[1])
    posted = order.reshape(-1).argsort(kind="stable")
    ends = np.searchsorted(order.reshape(-1)[posted], np.arange(1, pivots))
    return list(zip(np.split(rows[posted], ends), np.split(places[posted].astype(np.int32), ends)))


def likeness(order: np.ndarray, files: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
    """How near each row is to a query with this order of pivots.

    It is half the difference between the greatest possible footrule distance and the rows' own,
    where a pivot missing from an order counts as standing right behind its end.
    """
    found, prefix = np.zeros(rows, np.int32), len(order)
    for place, pivot in enumerate(order):
        at, places = files[pivot]
        found[at] += prefix - np.maximum(places, place)
    return found


def _neighbours(block: pa.RecordBatch, queries: pa.Table, pivots: int, neighbours: int) -> Iterator[pa.RecordBatch]:
    """The nearest rows of a block to each query, among those of like order."""
    prefix = len(block.column("pivots")[0])
    order = _matrix(block.column("pivots"), np.int16, prefix)
    vectors = _matrix(block.column("vector"), np.float64, len(block.column("vector")[0]))
    keys, files = block.column("key").to_numpy(zero_copy_only=False), inverted_files(order, pivots)
    wanted, least = max(neighbours + 1, LEAST, int(SHARE * len(keys))), ALIKE * prefix * (prefix + 1) / 2
    found = []
    for query, vector, own in zip(queries["key"].to_pylist(), queries["vector"].to_pylist(), queries["pivots"].to_pylist()):
        like = likeness(np.array(own), files, len(keys))
        bar = np.partition(like, -wanted)[-wanted] if wanted < len(keys) else 0
        near = np.flatnonzero((like >= min(bar, least)) & (keys != query))
        far = np.sqrt(((vectors[near] - np.array(vector, np.float64)) ** 2).sum(axis=1))
        if len(near) > neighbours:
            # Rows as far as the last one stay, so that ties are settled by key afterwards.
            kept = far <= np.partition(far, neighbours - 1)[neighbours - 1]
            near, far = near[kept], far[kept]
        first = np.lexsort((keys[near], far))[:neighbours]
        found.append((np.full(len(first), query), keys[near[first]], far[first]))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["query", "key", "distance"])


def _searched(index: DataFrame, queries: pa.Table, pivots: int, neighbours: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and queries.num_rows:
                yield from _neighbours(batch, queries, pivots, neighbours)

    kind = index.schema["key"].dataType.simpleString()
    return index.mapInArrow(search, f"query {kind}, key {kind}, distance double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str, column: str, dimensions: int, neighbours: int = 10) -> DataFrame:
    """The nearest rows of ``vectors`` to each row of ``queries``, as far as the index finds them.

    Both have an integer ``key`` and an array of numbers. Returns (query, rank from 1, key,
    distance): Euclidean distances in double precision, nearest first, equal ones by key. A query
    doesn't find rows of its own key, and finds fewer than ``neighbours`` only if there are no
    more. Rows with a null key take no part, nor do vectors that are null, zero, of another
    length, or that hold a null, NaN or infinite component. A repeated row counts once; of several
    vectors with one key the least counts.
    """

    def usable(table: DataFrame) -> DataFrame:
        named = table.select(F.col(key).alias("key"), F.col(column).alias("vector")).where(F.col("key").isNotNull())
        complete = is_complete(F.col("vector"), dimensions) & F.exists("vector", lambda x: x != 0)
        return named.where(complete).groupBy("key").agg(F.min("vector").alias("vector"))

    rows = usable(vectors)
    pivots = choose_pivots(rows)
    kind = rows.schema["key"].dataType.simpleString()
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], f"query {kind}, rank int, key {kind}, distance double")
    index = stored(_indexed(rows, pivots), "pivot_index")
    asked = stored(_indexed(usable(queries), pivots), "pivot_queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    found = None
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow()
        part = stored(_searched(index, chosen, len(pivots), neighbours), "neighbours")
        found = part if found is None else found.union(part)
    nearest = Window.partitionBy("query").orderBy("distance", "key")
    ranked = found.withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= neighbours).select("query", "rank", "key", "distance")
