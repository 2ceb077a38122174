"""Stream sources: the event log and the purchase feed as folders of arriving files.

Files landing in the folder are picked up in arrival order, all that are there or at most
``max_files_per_trigger`` per micro-batch; the query's checkpoint records which files were read, so a restart resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loyalflow.schemas import ACTIVITY, PURCHASES


def _stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, source_dir, ACTIVITY, max_files_per_trigger)


def read_purchase_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, source_dir, PURCHASES, max_files_per_trigger)
