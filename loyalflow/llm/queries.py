"""The corpus operators applied to the stored tables ``documents``, ``benchmark`` and ``pages``.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import (
    clustering,
    credentials,
    decontaminate,
    fertility,
    language_model,
    license_scan,
    line_runs,
    near_duplicates,
    packing,
    permutation_index,
    url_rules,
)

#: Hosts and directories that a crawl of the example domains allows or blocks.
URL_RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_by_fertility(spark: SparkSession, path: str) -> DataFrame:
    """Word and repetition counts, vocabulary measures and verdict of every document."""
    return fertility.measure_fertility(_read(spark, path, "documents"), vocabulary("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Allow or block verdict for the address of every page."""
    return url_rules.judge_urls(_read(spark, path, "pages"), spark.sql(URL_RULES_SQL))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item."""
    found = decontaminate.find_passages(_read(spark, path, "documents"), _read(spark, path, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, path: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = license_scan.scan_licenses(_read(spark, path, "documents"))
    names, notices = F.col("names"), F.col("notices")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names["first_word"]).alias("first_word"),
        F.array_max(names["first_word"]).alias("last_word"),
        joined(names["label"]).alias("base_labels"),
        joined(F.concat(names["label"], notices["label"])).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.group_near_duplicates(_read(spark, path, "documents"), shingle=4)


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, path, "documents"), vocabulary("word_bpe_49k.json"))


def texts_without_repeated_runs(spark: SparkSession, path: str) -> DataFrame:
    """Every document without later copies of passages of 50 words or more."""
    return line_runs.delete_repeated_runs(_read(spark, path, "documents"))


def credential_spans(spark: SparkSession, path: str) -> DataFrame:
    """Places in every document that hold a credential."""
    found = credentials.find_credentials(_read(spark, path, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != credentials.INFERRED)
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["first"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in credentials.PATTERNS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def text_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """Likelihood of every document under a model of nine tenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    scored = language_model.score_texts(_read(spark, path, "documents").withColumn("learn", fold != 0), "learn")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *scored.columns[2:])


def centroid_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Cluster of every complete embedding after three rounds from sixteen of them."""
    table = _read(spark, path, "embeddings")
    kept = table.where(clustering.is_complete(F.col("embedding"), 64)).select("vec_id", clustering.grid_vector(F.col("embedding"), 64).alias("grid"))
    first = clustering.first_centroids(kept, "vec_id", "grid", clusters=16, seed=1)
    found, centroids = clustering.cluster_vectors(kept, "vec_id", "grid", first, rounds=3)
    sums = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    of_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([sums.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.sha2(of_cluster([",".join(map(str, centroid)) for centroid in centroids], "string"), 256).alias("centroid_sha256"),
    )


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    table = _read(spark, path, "embeddings")
    found = permutation_index.nearest_neighbours(table, table.where("vec_id % 100 = 0"), "vec_id", "embedding", dimensions=64)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), F.col("distance").alias("score"))
