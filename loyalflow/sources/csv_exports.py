"""Raw CSV exports: writing and reading profile, offer and event exports losslessly.

The exports use a header row, RFC 4180 quoting (a field holding a comma or a quote is
quoted, quotes inside doubled), an empty field for NULL and a quoted empty field for an
empty string, and timestamps with six fractional digits so microseconds survive.

Files stay splittable (no multi-line records): Python-style payloads never hold a raw
line break, so every record is one line and Spark reads one file with many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalflow.schemas import BASE_TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RAW_SOURCES = ("members", "promotions", "activity")


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export folder with the options above."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Spark's CSV reader turns a quoted empty field into NULL when the empty value and the
# NULL value are the same string, so quoted empties are read as this marker first.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export with the declared schema of ``table``; a malformed line fails.

    An empty field is NULL and a quoted empty field is the empty string.
    """
    schema = BASE_TABLES[table]
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def ingest_raw_sources(spark: SparkSession, exports: dict[str, str], out: str) -> dict[str, DataFrame]:
    """Read each export (source name to folder) and store it as a Parquet table under
    ``out/<source>``; returns the stored tables."""
    stored = {}
    for source, path in exports.items():
        target = f"{out.rstrip('/')}/{source}"
        read_csv_export(spark, path, source).write.mode("errorifexists").parquet(target)
        stored[source] = spark.read.parquet(target)
    return stored


def _digest(rows: DataFrame) -> list[Column]:
    """128 bits that tell rows apart; hashes pass over nulls, so these are named separately."""
    values = [part for name in rows.columns for part in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)]


def round_trip_report(ingested: dict[str, DataFrame], originals: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows ingested and the size of the symmetric multiset difference with
    the original table (0 when every value and every repeated row survived).

    Both tables are counted by row digest in one pass, so payloads stay out of the shuffle."""
    parts = []
    for source, got in ingested.items():
        want = originals[source].select(*got.columns)
        both = got.select(*_digest(got), F.lit(1).alias("n")).unionByName(want.select(*_digest(want), F.lit(-1).alias("n")))
        surplus = both.groupBy("digest_1", "digest_2").agg(F.sum("n").alias("surplus"))
        mismatched = surplus.agg(F.coalesce(F.sum(F.abs("surplus")), F.lit(0)).alias("mismatched"))
        parts.append(
            got.agg(F.count(F.lit(1)).alias("rows"))
            .crossJoin(mismatched)
            .select(F.lit(source).alias("source"), "rows", "mismatched")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
