"""Centroid clustering of integer vectors, exact, with few distance computations.

Each vector remembers the squared distance to every centroid and the round in which it was
measured. All earlier positions of the centroids are retained, so a remembered distance is
loosened by the length of the straight line from the centroid's place then to its place now.
That is never more than the sum of its steps, so bounds stay tight when centroids wander back.
Only centroids that the bounds can't rule out are measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored

#: Components are held within this bound, so that squared distances fit in 64 bits.
LARGEST = 1 << 24
#: Relative slack for the rounding of square roots.
SLACK = 1e-9


def grid_vector(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; at most ``LARGEST`` away from zero."""
    held = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(vector, lambda x: held(x).cast("int"))


def is_complete(vector: Column, dimensions: int) -> Column:
    """Whether a vector has this many components, none of them null, NaN or infinite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, finite), F.lit(False))


def first_centroids(vectors: DataFrame, key: str, column: str, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose keys have the smallest SHA-256 digests of ``seed:key``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [row[0] for row in vectors.orderBy(digest, column).limit(clusters).select(column).collect()]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.reshape(-1)))


def nearest_centroids(vectors: np.ndarray, history: np.ndarray, cluster: np.ndarray, seen: np.ndarray, when: np.ndarray) -> None:
    """Bring ``cluster``, ``seen`` and ``when`` up to date with the last entry of ``history``.

    ``history`` holds the centroids of every round, ``seen`` the squared distances measured and
    ``when`` their rounds, -1 for never. Equal distances go to the smaller number.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    places = history.astype(np.float64)
    moved = np.sqrt(((places[-1] - places) ** 2).sum(axis=2)) * (1 + SLACK)

    def measure(of: np.ndarray, centroid: int) -> None:
        seen[of, centroid] = ((vectors[of] - history[-1][centroid]) ** 2).sum(axis=1)
        when[of, centroid] = now

    def doubtful() -> np.ndarray:
        """Centroids that may be as near as the vector's own, by their bounds."""
        roots, drift = np.sqrt(seen), np.where(when < 0, np.inf, moved[when, np.arange(when.shape[1])])
        most = (roots * (1 + SLACK) + drift)[rows, cluster]
        return (roots * (1 - SLACK) - drift <= most[:, None]) & (when < now)

    own = doubtful()
    own[rows, cluster] = False
    unsure = own.any(axis=1) | (when[rows, cluster] < 0)
    for centroid in range(when.shape[1]):
        measure(np.flatnonzero(unsure & (cluster == centroid) & (when[:, centroid] < now)), centroid)
    left = doubtful() & unsure[:, None]
    for centroid in range(when.shape[1]):
        measure(np.flatnonzero(left[:, centroid]), centroid)
    fresh = np.where(when == now, seen, np.iinfo(np.int64).max)
    cluster[unsure] = fresh[unsure].argmin(axis=1)


def _assigned(state: DataFrame, history: np.ndarray, final: bool) -> DataFrame:
    """Every vector with its cluster; at the end also with its exact distance."""
    width, centroids = history.shape[2], history.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), width).astype(np.int64)
            if len(history) == 1:
                cluster = np.zeros(len(vectors), np.int64)
                seen, when = np.zeros((len(vectors), centroids), np.int64), np.full((len(vectors), centroids), -1, np.int16)
            else:
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                seen, when = (_matrix(batch.column(name), centroids).copy() for name in ("seen", "when"))
            nearest_centroids(vectors, history, cluster, seen, when)
            columns = {"key": batch.column("key"), "cluster": pa.array(cluster.astype(np.int32))}
            if final:
                columns["distance"] = pa.array(((vectors - history[-1][cluster]) ** 2).sum(axis=1))
            else:
                columns |= {"vector": batch.column("vector"), "seen": _lists(seen), "when": _lists(when)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = state.schema["key"].dataType.simpleString()
    rest = "distance long" if final else "vector array<int>, seen array<long>, when array<smallint>"
    return state.mapInArrow(assign, f"key {kind}, cluster int, {rest}")


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean vector of each cluster, rounded down; an empty one stays where it was."""
    sums = [F.sum(F.col("vector")[k].cast("long")) for k in range(before.shape[1])]
    after = before.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        after[row[0]] = [total // row[1] for total in row[2:]]
    return after


def cluster_vectors(
    vectors: DataFrame, key: str, column: str, centroids: list[list[int]], rounds: int
) -> tuple[DataFrame, list[list[int]]]:
    """The nearest centroid of every vector after some rounds of moving centroids to their means.

    ``column`` holds arrays of integers of one length, as ``grid_vector`` makes them, none null.
    Means are rounded down to integers, so results are exact and the same in every run. Returns
    one row per input row (``key``, cluster from 0, squared distance) and the last centroids.
    A null key and repeated rows are vectors like others; other columns are not read. Without
    centroids, which means without vectors, the result is empty.
    """
    state = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    if not centroids:
        empty = state.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where(F.lit(False))
        return empty.withColumnRenamed("key", key), []
    history = np.array([centroids], np.int64)
    for _ in range(rounds):
        state = stored(_assigned(state, history, final=False), "clusters")
        history = np.concatenate([history, [_means(state, history[-1])]])
    return stored(_assigned(state, history, final=True), "clusters").withColumnRenamed("key", key), history[-1].tolist()
