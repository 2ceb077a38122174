"""Streaming jobs on a small made-up event log and purchase feed, landed in two arrivals
with a stop and restart in between; each final table must equal the batch result."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalflow.operators import events as event_ops
from loyalflow.operators import funnel, journey, revenue, spend
from loyalflow.schemas import ACTIVITY, PURCHASES
from loyalflow.streaming import jobs, sinks

T0 = dt.datetime(2025, 3, 10, 9, 0)


def at(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


# Made-up events. The first arrival holds a view that arrives before its receipt, an event copy
# that reappears in the second, a late transaction and junk rows.
FIRST_ARRIVAL = [
    (1, 100, "offer viewed", at(1), "{'offer_id': 7}", at(1)),
    (2, 100, "transaction", at(0.5), "{'amount': 12.5}", at(0.6)),
    (3, 101, "offer received", at(0), "{'offer_id': 7}", at(0)),
    (4, 101, "offer received", at(2), "{'offer_id': 7}", at(2)),
    (5, 102, "profile update", at(1), "{}", at(1)),
    (6, 103, "transaction", None, "{'amount': None}", at(1)),
    (7, 104, "transaction", at(-9), "{'amount': 3.0}", at(3)),
    (8, 105, "offer received", at(1), "{'amount':", at(1)),
]
SECOND_ARRIVAL = [
    (2, 100, "transaction", at(0.5), "{'amount': 12.5}", at(0.6)),
    (9, 100, "offer received", at(0), "{'offer_id': 7}", at(4)),
    (10, 101, "offer completed", at(3), "{'offer_id': 7, 'reward': 5, 'auto_applied': True}", at(3)),
    (11, 105, "offer viewed", at(2), "{'offer_id': None}", at(2)),
    (12, 106, "transaction", at(30), "{'amount': 40.25}", at(30)),
    (3, 101, "offer received", at(0), "{'offer_id': 7}", at(0)),
]

PURCHASES_ONE = [(100, Decimal("5.00"), 1), (100, Decimal("5.00"), 1), (101, None, 2)]
PURCHASES_TWO = [(100, Decimal("-2.50"), 3), (102, Decimal("7.25"), 3), (101, None, 4)]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, tmp_path, start, first, second, schema):
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, first, schema, source)
    start(spark, source, out, ckpt).awaitTermination()
    _land(spark, second, schema, source)
    start(spark, source, out, ckpt).awaitTermination()
    return out


def _rows(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(FIRST_ARRIVAL + SECOND_ARRIVAL, ACTIVITY)


def test_split_events(spark, tmp_path, log):
    out = _run_twice(spark, tmp_path, jobs.start_split_events, FIRST_ARRIVAL, SECOND_ARRIVAL, ACTIVITY)
    got = jobs.read_split_events(spark, out)
    want = event_ops.split_event_log(log).where(F.col("kind").isNotNull())
    assert _rows(got, want.columns) == _rows(want, want.columns)
    assert got.where(F.col("event_id") == 2).count() == 1


def test_journey_upsert(spark, tmp_path, log):
    out = _run_twice(spark, tmp_path, jobs.start_journey_upsert, FIRST_ARRIVAL, SECOND_ARRIVAL, ACTIVITY)
    got = jobs.read_journey_table(spark, out)
    cols = ["event_id", "customer_id", "offer_id", "received_at", "was_viewed", "was_completed"]
    want = journey.exposures_from_events(event_ops.split_event_log(log)).select(*cols)
    assert _rows(got, cols) == _rows(want, cols)
    flags = {r["event_id"]: (r["was_viewed"], r["was_completed"]) for r in got.collect()}
    assert flags[9] == (True, False)
    assert flags[3] == (False, True) and flags[4] == (False, True)
    assert flags[8] == (False, False)


def test_journey_upsert_reads_each_event_once(spark, tmp_path):
    source = str(tmp_path / "source")
    _land(spark, [row for row in FIRST_ARRIVAL if row[2] in jobs.OFFER_EVENTS], ACTIVITY, source)
    query = jobs.start_journey_upsert(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert sum(batch["numInputRows"] for batch in query.recentProgress) == 4


def test_weekly_revenue(spark, tmp_path, log):
    out = _run_twice(spark, tmp_path, jobs.start_weekly_revenue, FIRST_ARRIVAL, SECOND_ARRIVAL, ACTIVITY)
    got = jobs.read_weekly_revenue(spark, out)
    parsed = event_ops.split_event_log(log)
    want = revenue.weekly_revenue_from_events(event_ops.campaign_weeks(event_ops.events_of_kind(parsed, "transaction")))
    cols = ["week", "revenue", "transactions"]
    assert _rows(got, cols) == _rows(want, cols)
    assert {r["week"] for r in got.collect()} == {0, 2, 6}


def test_funnel(spark, tmp_path, log):
    out = _run_twice(spark, tmp_path, jobs.start_funnel, FIRST_ARRIVAL, SECOND_ARRIVAL, ACTIVITY)
    got = jobs.read_funnel(spark, out)
    want = funnel.stage_counts_by_kind(event_ops.split_event_log(log))
    cols = ["stage", "stage_order", "count"]
    assert _rows(got, cols) == _rows(want, cols)
    assert [r["count"] for r in got.orderBy("stage_order").collect()] == [4, 2, 1, 4]


def test_funnel_of_a_log_too_large_to_broadcast(spark, tmp_path):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = _run_twice(spark, tmp_path, jobs.start_funnel, FIRST_ARRIVAL, SECOND_ARRIVAL, ACTIVITY)
        got = jobs.read_funnel(spark, out).orderBy("stage_order").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [r["count"] for r in got] == [4, 2, 1, 4]


def test_spend_upsert(spark, tmp_path):
    out = _run_twice(spark, tmp_path, jobs.start_spend_upsert, PURCHASES_ONE, PURCHASES_TWO, PURCHASES)
    got = {r["customer_id"]: (r["total_spend"], r["num_transactions"]) for r in jobs.read_spend_table(spark, out).collect()}
    assert got == {100: (Decimal("7.50"), 3), 101: (Decimal("0.00"), 0), 102: (Decimal("7.25"), 1)}
    batch = spend.spend_totals(spark.createDataFrame(PURCHASES_ONE + PURCHASES_TWO, PURCHASES))
    assert {r["customer_id"]: r["num_transactions"] for r in batch.collect()} == {k: v[1] for k, v in got.items()}


def test_compacted_changelog_reads_the_same(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    root = str(tmp_path / "totals")
    write = sinks.batch_writer(root, keys=["card"])
    for batch, rows in enumerate([[(1, 5), (2, 5)], [(1, 6)], [(3, 1), (2, 7)]]):
        for _ in range(2):  # a batch that is replayed after a failure
            write(spark.createDataFrame(rows, "card long, total long"), batch)
    assert (tmp_path / "totals" / sinks.COMPACTED / "upto=1").is_dir()
    assert sorted(map(tuple, sinks.read_changelog(spark, root, ["card"]).collect())) == [(1, 6), (2, 7), (3, 1)]
