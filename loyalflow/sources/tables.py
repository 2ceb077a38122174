"""Reading the five raw tables with declared schemas.

A table with a file whose columns are missing or typed differently fails the read instead of
being coerced: Spark, given a user schema, would silently return NULL for a missing column.
The check reads only Parquet footers, on the executors when a table has several files.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow.schemas import BASE_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with the declared type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def file_schemas(spark: SparkSession, files: list[str]) -> dict[str, T.StructType]:
    """The different schemas of some Parquet files, each by one file that has it."""

    def read(batches):
        import pyarrow as pa
        from pyarrow import fs, parquet
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = []
            for name in batch.column("file").to_pylist():
                system, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", name))
                schema = parquet.read_schema(path, filesystem=system)
                found.append(from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(found, pa.string())], ["file", "stored"])

    tasks = min(len(files), 1000)
    listed = spark.createDataFrame([(name,) for name in files], "file string").repartition(tasks)
    rows = listed.mapInArrow(read, "file string, stored string").groupBy("stored").agg(F.min("file").alias("file")).collect()
    return {row["file"]: T.StructType.fromJson(json.loads(row["stored"])) for row in rows}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one base table from ``{path}/{name}.parquet`` with its declared schema."""
    declared = BASE_TABLES[name]
    location = table_path(path, name)
    stored = spark.read.parquet(location)
    check_schema(name, stored.schema, declared)
    files = stored.inputFiles()
    if len(files) > 1:
        _check_files(spark, name, files)
    return spark.read.schema(declared).parquet(location)


def _check_files(spark: SparkSession, name: str, files: list[str]) -> None:
    for file, schema in file_schemas(spark, files).items():
        check_schema(f"{name}, file {file}", schema, BASE_TABLES[name])


def list_files(spark: SparkSession, path: str, name: str) -> list[str]:
    """The files of a base table, none if it has no folder yet."""
    try:
        return sorted(spark.read.schema(BASE_TABLES[name]).parquet(table_path(path, name)).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Read only these files of a base table, with its declared schema."""
    if not files:
        return spark.createDataFrame([], BASE_TABLES[name])
    _check_files(spark, name, files)
    return spark.read.schema(BASE_TABLES[name]).parquet(*files)


class BaseTables:
    """The five raw tables, each read with its declared schema when it is first used."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    @cached_property
    def members(self) -> DataFrame:
        return read_table(self._spark, self._path, "members")

    @cached_property
    def promotions(self) -> DataFrame:
        return read_table(self._spark, self._path, "promotions")

    @cached_property
    def deliveries(self) -> DataFrame:
        return read_table(self._spark, self._path, "deliveries")

    @cached_property
    def purchases(self) -> DataFrame:
        return read_table(self._spark, self._path, "purchases")

    @cached_property
    def activity(self) -> DataFrame:
        return read_table(self._spark, self._path, "activity")

    def items(self):
        return [(name, getattr(self, name)) for name in BASE_TABLES]

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view under its name (for SQL users)."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)


def load_tables(spark: SparkSession, path: str) -> BaseTables:
    """The five base tables stored under ``path``."""
    return BaseTables(spark, path)


def table_row_counts(tables: BaseTables) -> DataFrame:
    """One row per table: its name and the number of rows read, repeated rows included.

    The counts come from one global aggregate per table (a map-side count per file split,
    then a merge of one number per task), unioned into a small frame.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB): the row count of every base table.

LOAD_BASE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows FROM {name}" for name in BASE_TABLES
)
