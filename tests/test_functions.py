"""Column functions: payloads, channel lists, dates, rounding and quantiles."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loyalflow.functions.channels import channel_items
from loyalflow.functions.dates import campaign_week, parse_yyyymmdd
from loyalflow.functions.payloads import parse_payload
from loyalflow.functions.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_by
from loyalflow.functions.rates import round_exact_half_even, round_scaled_half_even


@pytest.mark.parametrize(
    ("value", "want"),
    [
        # Made-up payloads: complete ones with values of other types, then broken ones.
        ("{'offer_id': 12, 'reward': 5.0}", (12, None, None, False)),
        ("{'amount': 5.0,}", (None, 5.0, None, False)),
        ("{'amount': 5, 'tags': ('a','b')}", (None, 5.0, None, False)),
        ("{'amount': -1.5e1, 'more': {'x': [1, (), {}], \"it's\": None}}", (None, -15.0, None, False)),
        ("{'note': 'a } b { c, \\'d', 'reward': 3}", (None, None, 3, False)),
        ("{'amount': 5.0} junk}", (None, None, None, True)),
        ("{'amount': 5.0} {'x': 1}", (None, None, None, True)),
        ("{'amount': }", (None, None, None, True)),
        ("[1]", (None, None, None, True)),
        (None, (None, None, None, True)),
    ],
)
def test_payload_shape_decides(spark, value, want):
    row = spark.createDataFrame([(value,)], "value string").select(parse_payload(F.col("value")).alias("p")).select("p.*").first()
    assert (row["offer_id"], row["amount"], row["reward"], row["is_malformed"]) == want


def test_payloads(spark):
    # Made-up payloads, including a cut-off one and a long note with commas.
    values = [
        "{'amount': 0.8300000000000001}",
        "{'amount': None}",
        "{'amount':",
        None,
        "{}",
        "{'offer_id': 3100097075594, 'reward': 5, 'auto_applied': True}",
        "{'amount': 9.9, 'store': 'Unit 33, Harbour Rd', 'note': 'None True, False'}",
        "{'amount': 5}",
        "[1, 2]",
        "{'amount': 1.0} trailing",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(parse_payload(F.col("value")).alias("p")).select("p.*").collect()
    got = [(r["offer_id"], r["amount"], r["reward"], r["is_malformed"]) for r in rows]
    assert got == [
        (None, 0.8300000000000001, None, False),
        (None, None, None, False),
        (None, None, None, True),
        (None, None, None, True),
        (None, None, None, False),
        (3100097075594, None, 5, False),
        (None, 9.9, None, False),
        (None, 5.0, None, False),
        (None, None, None, True),
        (None, None, None, True),
    ]


def test_channel_lists(spark):
    values = [
        "['email', 'web']",
        '["email","mobile"]',
        "  ['email','mobile','social']  ",
        "[]",
        "['web', 'social'",
        "['email', 'mobile', 'web', 'sms']",
        "['Email']",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "channels string")
    got = [r["items"] for r in df.select(channel_items(F.col("channels")).alias("items")).collect()]
    assert got[0] == ["email", "web"]
    assert got[1] == ["email", "mobile"]
    assert got[2] == ["email", "mobile", "social"]
    assert got[3] == [""]
    assert got[4] == []
    assert "sms" in got[5] and "web" in got[5]
    assert got[6] == ["Email"]
    assert got[7] == []


def test_join_dates(spark):
    df = spark.createDataFrame([(20170212,), (20170231,), (20171301,), (201702,), (0,), (None,)], "d int")
    got = [r["x"] for r in df.select(parse_yyyymmdd(F.col("d")).alias("x")).collect()]
    assert got == [dt.date(2017, 2, 12), None, None, None, None, None]


def test_campaign_week_floors_toward_minus_infinity(spark):
    stamps = [
        dt.datetime(2025, 3, 3, 0, 0),
        dt.datetime(2025, 3, 9, 23, 59),
        dt.datetime(2025, 3, 10, 0, 0),
        dt.datetime(2025, 3, 2, 12, 0),
        dt.datetime(2025, 2, 24, 0, 0),
        dt.datetime(2025, 2, 23, 0, 0),
        None,
    ]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = [r["w"] for r in df.select(campaign_week(F.col("ts"), "2025-03-03").alias("w")).collect()]
    assert got == [1, 1, 2, 0, 0, -1, None]


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(1, 16), (3, 2000), (1, 3), (2, 3)], "c long, n long")
    rate = F.col("c") / F.col("n") * 100
    rows = df.select(
        round_scaled_half_even(rate).alias("scaled"), round_exact_half_even(rate).alias("exact")
    ).collect()
    assert [(r["scaled"], r["exact"]) for r in rows] == [(6.2, 6.2), (0.2, 0.1), (33.3, 33.3), (66.7, 66.7)]


@pytest.mark.parametrize(
    "values",
    [
        [0, 0, 1, 7.25, 15.5, 20, 30, 102.25],
        [5.0],
        [3.0, 3.0, 3.0, 3.0],
        list(range(1000)),
    ],
)
def test_exact_quantiles_known(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.33, 0.5, 0.66, 1.0]
    got = list(exact_quantiles(df, "x", probs, grid=8).first())
    assert got == pytest.approx(list(np.quantile(np.array(values, dtype=float), probs)), abs=1e-9)


def test_exact_quantiles_empty_input_gives_one_null_row(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]).collect() == [(None,)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(st.sampled_from([0.0, 0.0, 1.5, -2.0, 1e6]), st.floats(-1e4, 1e4, allow_nan=False)),
        min_size=1,
        max_size=300,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    probs = [0.33, 0.66]
    got = list(exact_quantiles(df, "x", probs, grid=4).first())
    assert got == pytest.approx(list(np.quantile(np.array(values), probs)), rel=1e-9, abs=1e-9)


def test_grouped_quantiles(spark):
    rows = [("a", float(i)) for i in range(11)] + [("b", 7.0)] * 5
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["q50"],) for r in exact_quantiles_by(df, "k", "v", [0.5]).collect()}
    assert got == {"a": (5.0,), "b": (7.0,)}


def test_approx_quantiles_return_values_that_occur(spark):
    values = [float(i % 97) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    q33, q66 = approx_quantiles(df, "x", [0.33, 0.66]).first()
    assert q33 in values and q66 in values and q33 <= q66
    ranks = np.sort(values)
    for q, p in ((q33, 0.33), (q66, 0.66)):
        lo, hi = np.searchsorted(ranks, q, "left"), np.searchsorted(ranks, q, "right")
        assert lo - 0.01 * len(values) <= p * len(values) <= hi + 0.01 * len(values)
