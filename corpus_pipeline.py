"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept. All but the last return documents
with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import decontaminate, fertility, line_runs, near_duplicates, packing
from loyalflow.llm.queries import vocabulary
from loyalflow.llm.storage import stored


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with a column that tells rows apart even where ids repeat."""
    return docs.withColumn("identity", F.struct("doc_id", F.md5("text").alias("digest")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows of these identities.

    They are few and are stored first, so Spark knows their size when it plans the join and
    needn't shuffle the texts.
    """
    return docs.join(stored(dropped.select("identity"), "dropped"), "identity", "left_anti")


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or foreign to a public vocabulary."""
    return fertility.keep_fluent(docs, vocabulary("piece_bpe_32k.model"))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages, and documents of which nothing is left."""
    left = line_runs.delete_repeated_runs(docs)
    return left.where(F.trim("text", F.lit(line_runs.SPACE + "\n")) != "").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = _identified(docs)
    groups = near_duplicates.group_near_duplicates(docs, key="identity")
    repeated = stored(groups.where("kept").groupBy("identity").count().where("count > 1").select("identity"), "repeated")
    once = _without(docs, groups.where("not kept").select("identity").union(repeated))
    return once.union(docs.join(repeated, "identity", "left_semi").dropDuplicates(["identity"])).drop("identity")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = _identified(docs)
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.find_passages(docs, benchmark, key="identity")
    return _without(docs, found.where("n_hit > 0")).drop("identity")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", delete_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
