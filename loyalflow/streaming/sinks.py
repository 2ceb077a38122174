"""Idempotent micro-batch sinks and their readers.

Structured Streaming may run a micro-batch again after a failure (the batch id stays the
same). Every sink here writes a batch into a folder named after its batch id and
replaces that folder whole, so a replayed batch overwrites its own earlier attempt and
nothing is counted twice. Progress itself lives in the query's checkpoint folder.

Two table shapes are kept:

* **snapshots**: each batch writes the whole (small) result, e.g. one row per campaign
  week; readers take the newest batch folder.
* **changelogs**: each batch writes only the keys it changed, e.g. the cards whose totals
  moved; readers take the newest row per key. Every COMPACT_EVERY batches the changelog is
  folded into one table, so readers never go through more batches than that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"
COMPACTED = "_compacted"  # Spark passes over such folders when it reads the table
COMPACT_EVERY = 100


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the folder of ``batch_id`` under ``root`` with ``df``."""
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def batch_writer(root: str, shape: Callable[[DataFrame], DataFrame] | None = None, keys: Sequence[str] = ()):
    """A ``foreachBatch`` function writing each batch (optionally reshaped) by batch id.

    With ``keys`` the batches are a changelog, which is compacted from time to time.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(shape(df) if shape else df, root, batch_id)
        if keys and batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_changelog(df.sparkSession, root, keys, batch_id)

    return write


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest batch folder of a snapshot table, without the batch column."""
    all_batches = spark.read.parquet(root)
    newest = all_batches.agg(F.max(BATCH).alias("_newest"))
    return (
        all_batches.join(F.broadcast(newest), F.col(BATCH) == F.col("_newest"), "left_semi")
        .drop(BATCH)
    )


def _newest_rows(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key, with the batch that wrote it."""
    rows = spark.read.parquet(root)
    try:
        folded = spark.read.parquet(f"{root}/{COMPACTED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        upto = folded.agg(F.max("upto")).first()[0]
        rows = rows.where(F.col(BATCH) > upto).unionByName(folded.where(F.col("upto") == upto).drop("upto"))
    newest_first = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def read_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key: the last compacted table and the batches after it."""
    return _newest_rows(spark, root, keys).drop(BATCH)


def compact_changelog(spark: SparkSession, root: str, keys: Sequence[str], batch_id: int) -> None:
    """Fold all batches up to ``batch_id`` into one table, which a repeated call replaces."""
    current = _newest_rows(spark, root, keys).withColumn(BATCH, F.col(BATCH).cast("int"))
    current.write.mode("overwrite").parquet(f"{root}/{COMPACTED}/upto={batch_id}")
