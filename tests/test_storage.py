"""Writing and reading: table loading, CSV exports and the marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from loyalflow.plans import marts
from loyalflow.schemas import ACTIVITY, MEMBERS
from loyalflow.sources import csv_exports
from loyalflow.sources.tables import SchemaMismatch, load_tables, read_table, table_row_counts


def test_load_tables_counts_every_row(spark, sf001):
    counts = {r["table"]: r["rows"] for r in table_row_counts(load_tables(spark, sf001)).collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(f"{sf001}/{name}.parquet").count()


def test_wrong_type_or_missing_column_fails(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "customer_id long, age string")
    bad.write.parquet(str(tmp_path / "members.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "members")


def test_one_unlike_file_fails(spark, sf001, tmp_path):
    folder = str(tmp_path / "members.parquet")
    members = read_table(spark, sf001, "members")
    members.repartition(2).write.parquet(folder)
    assert read_table(spark, str(tmp_path), "members").count() == members.count()
    members.drop("income").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="missing column income"):
        read_table(spark, str(tmp_path), "members")


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up rows: a payload with commas and quotes, an empty string, NULLs,
    # microseconds and an exact repeated row.
    ts = dt.datetime(2025, 3, 3, 12, 0, 0, 123456)
    events = spark.createDataFrame(
        [
            (1, 10, "transaction", ts, "{'amount': 1.5, 'store': 'Unit 3, Mill Lane', 'note': 'say \"hi\"'}", ts),
            (1, 10, "transaction", ts, "{'amount': 1.5, 'store': 'Unit 3, Mill Lane', 'note': 'say \"hi\"'}", ts),
            (2, 11, "", None, None, ts),
            (3, 12, "offer viewed", ts, "", ts),
        ],
        ACTIVITY,
    )
    members = spark.createDataFrame([(1, 30, 50000.0, "F", 20170212), (2, None, None, None, None)], MEMBERS)
    exports = {}
    for name, df in (("activity", events), ("members", members)):
        exports[name] = str(tmp_path / "exports" / name)
        csv_exports.write_csv_export(df, exports[name])
    stored = csv_exports.ingest_raw_sources(spark, exports, str(tmp_path / "tables"))
    report = {r["source"]: (r["rows"], r["mismatched"]) for r in csv_exports.round_trip_report(stored, {"activity": events, "members": members}).collect()}
    assert report == {"activity": (4, 0), "members": (2, 0)}


def test_round_trip_report_counts_differences_without_moving_payloads(spark, capsys):
    # Made-up rows: a lost copy, a value that moved to the next column and a changed payload.
    ts = dt.datetime(2025, 3, 3)
    same = (1, 10, "transaction", ts, "{'amount': 1.5}", ts)
    want = spark.createDataFrame([same, same, (2, 11, "x", ts, None, ts), (3, 12, None, ts, "y", ts)], ACTIVITY)
    got = spark.createDataFrame([same, (2, 11, None, ts, "x", ts), (3, 12, None, ts, "z", ts)], ACTIVITY)
    report = csv_exports.round_trip_report({"activity": got}, {"activity": want})
    assert [(r["rows"], r["mismatched"]) for r in report.collect()] == [(3, 5)]
    report.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("value#" in line for line in shuffles)


def test_marts_replace_whole_and_keep_last_good_run(spark, sf001, tmp_path):
    root = str(tmp_path / "marts")
    first = {r["mart"]: r["rows"] for r in marts.write_marts(spark, sf001, root, run_id="20250101T000000000000-a").collect()}
    assert set(first) == set(marts.MARTS)
    journey_rows = marts.read_mart(spark, root, "build_journey").count()
    assert journey_rows == first["build_journey"] == spark.read.parquet(f"{sf001}/deliveries.parquet").count()
    second = {r["mart"]: r["rows"] for r in marts.write_marts(spark, sf001, root, run_id="20250102T000000000000-b").collect()}
    assert second == first
    assert marts.latest_run(spark, root) == "20250102T000000000000-b"
    with pytest.raises(Exception):
        marts.write_marts(spark, str(tmp_path / "missing"), root, run_id="20250103T000000000000-c")
    assert marts.latest_run(spark, root) == "20250102T000000000000-b"
    assert marts.read_mart(spark, root, "global_kpis").count() == 1


def test_decimal_spend_type(spark, sf001):
    from loyalflow.plans import jobs

    summary = jobs.customer_spend_summary(spark, sf001)
    assert summary.schema["total_spend"].dataType == T.DecimalType(22, 2)
    assert all(isinstance(r["total_spend"], Decimal) for r in summary.limit(5).collect())


def test_malformed_events_are_kept_for_inspection(spark, sf001, tmp_path):
    from loyalflow.plans import jobs

    out = str(tmp_path / "malformed")
    report = jobs.event_log_quality_report(spark, sf001, malformed_out=out).first()
    kept = spark.read.parquet(out)
    assert kept.count() == report["malformed"]
    assert kept.select("event_id").distinct().count() == kept.count()
    assert set(kept.columns) == {"event_id", "customer_id", "event", "ts", "value", "ingested_at"}
