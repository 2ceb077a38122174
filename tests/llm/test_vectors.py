"""Clusters and neighbours of vectors, against distances between all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalflow.llm import clustering, permutation_index

SCHEMA = "id long, v array<float>, key string, vector string, cluster string, distance string"


def _table(spark, vectors):
    return spark.createDataFrame([(k, v if v is None else [None if x is None else float(x) for x in v], "k", "v", "c", "d") for k, v in vectors], SCHEMA)


def _planted(seed, groups, each, width):
    numbers = np.random.default_rng(seed)
    centres = numbers.normal(size=(groups, width))
    return np.concatenate([centre + 0.4 * numbers.normal(size=(each, width)) for centre in centres]).astype(np.float32)


def _nearest(vectors, centroids):
    return np.array([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]).argmin(axis=0)


def test_clusters_equal_full_searches(spark):
    values = _planted(0, 6, 60, 8)
    values = np.concatenate([values, values[:50]])
    table = _table(spark, list(enumerate(values.tolist()))).select("id", clustering.grid_vector(F.col("v"), 16).alias("grid"), "key", "vector", "cluster", "distance")
    centroids = clustering.first_centroids(table, "id", "grid", clusters=9, seed=3)
    found, last = clustering.cluster_vectors(table, "id", "grid", centroids, rounds=6)
    grid, now = np.floor(values.astype(np.float64) * 16).astype(np.int64), np.array(centroids)
    for _ in range(6):
        cluster = _nearest(grid, now)
        now = np.array([grid[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else now[k] for k in range(9)])
    cluster = _nearest(grid, now)
    assert last == now.tolist()
    assert [tuple(row) for row in found.orderBy("id").collect()] == [(k, c, ((grid[k] - now[c]) ** 2).sum()) for k, c in enumerate(cluster)]


def test_bounds_spare_most_distances():
    values = np.floor(16 * _planted(1, 8, 200, 8)).astype(np.int64)
    history, measured = np.array([values[::200]]), []
    cluster, seen, when = np.zeros(1600, np.int64), np.zeros((1600, 8), np.int64), np.full((1600, 8), -1, np.int16)
    for now in range(6):
        clustering.nearest_centroids(values, history, cluster, seen, when)
        assert (cluster == _nearest(values, history[-1])).all()
        measured.append((when == now).sum())
        means = np.array([values[cluster == k].sum(axis=0) // (cluster == k).sum() for k in range(8)])
        history = np.concatenate([history, [means]])
    assert measured[0] == 12800 and measured[-1] < 1600


def test_equal_distances_go_to_the_smaller_number(spark):
    table = _table(spark, [(0, [0, 0]), (1, [2, 0]), (2, [1, 5]), (3, [1, 5])]).select("id", clustering.grid_vector(F.col("v"), 1).alias("grid"))
    found, _ = clustering.cluster_vectors(table, "id", "grid", [[2, 0], [0, 0], [2, 0]], rounds=0)
    assert [tuple(row) for row in found.orderBy("id").collect()] == [(0, 1, 0), (1, 0, 0), (2, 0, 26), (3, 0, 26)]


ODD = [(0, None), (1, []), (2, [1]), (3, [1, None]), (4, [1, math.nan]), (5, [1, math.inf]), (6, [1, 2, 3])]


def test_incomplete_vectors_are_known(spark):
    rows = _table(spark, [*ODD, (7, [0, 0]), (8, [1e30, -1e30])]).where(clustering.is_complete(F.col("v"), 2))
    grid = rows.select("id", clustering.grid_vector(F.col("v"), 64).alias("grid")).orderBy("id").collect()
    assert [tuple(row) for row in grid] == [(7, [0, 0]), (8, [clustering.LARGEST, -clustering.LARGEST])]


def test_no_vectors_have_no_clusters(spark):
    table = _table(spark, []).select("id", clustering.grid_vector(F.col("v"), 1).alias("grid"))
    centroids = clustering.first_centroids(table, "id", "grid", clusters=2, seed=1)
    assert clustering.cluster_vectors(table, "id", "grid", centroids, rounds=2)[0].collect() == []


def test_most_true_neighbours_are_found(spark):
    values = np.random.default_rng(2).normal(size=(6000, 24)).astype(np.float32)
    values[3000:5000] = values[0] + 0.05 * values[3000:5000]
    table = _table(spark, list(enumerate(values.tolist())))
    rows = permutation_index.nearest_neighbours(table, table.where("id % 150 = 0"), "id", "v", 24).collect()
    found, exact, known = {(row["query"], row["key"]): row["distance"] for row in rows}, values.astype(np.float64), 0
    for query in range(0, 6000, 150):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        known += sum(found.get((query, key)) == far[key] for key in far.argsort()[:10].tolist())
    assert len(rows) == 400 and known >= 0.9 * 400


@pytest.mark.parametrize("copies", [1, 3])
def test_few_rows_are_all_found_in_order(spark, copies):
    rows = [*ODD, (10, [1, 0]), (12, [1, 1]), (11, [1, -1]), (13, [1, 0]), (14, [0, 0]), (None, [1, 0])] * copies
    table = _table(spark, rows)
    found = permutation_index.nearest_neighbours(table, table.where("id in (10, 14)"), "id", "v", 2).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(10, 1, 13, 0.0), (10, 2, 11, 1.0), (10, 3, 12, 1.0)]
    assert permutation_index.nearest_neighbours(table.where("id = 14"), table, "id", "v", 2).collect() == []


