"""Spend around receipts against sums over every transaction, with one card holding most of them."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean, stdev

import pytest

from loyalflow.operators.uplift import offer_spend_uplift, spend_around_receipts

START = dt.datetime(2025, 3, 3)
EVENTS = "event_id long, customer_id long, event string, ts timestamp_ntz, amount double"
JOURNEYS = "event_id long, customer_id long, offer_id long, received_at timestamp_ntz, expires_at timestamp_ntz"


def test_uplift_equals_sums_over_all_transactions(spark):
    chosen = random.Random(2)

    def moment():
        return None if chosen.random() < 0.03 else START + dt.timedelta(hours=6 * chosen.randrange(4 * 30))

    sales = [(k, chosen.choice([1, 1, 1, 2, 3, 4]), "transaction", moment(), chosen.choice([None, 0.1, 7.35, 20.0])) for k in range(500)]
    receipts = []
    for k in range(500, 620):
        received, offer = moment(), chosen.choice([1, 1, 2])
        receipts.append((k, chosen.choice([1, 1, 2, 3, 4]), offer, received, received and received + dt.timedelta(days=3 * offer)))
    receipts.append((700, 2, 3, START + dt.timedelta(days=9), START + dt.timedelta(days=10)))
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    spend = spend_around_receipts(spark.createDataFrame(receipts, JOURNEYS), spark.createDataFrame(sales, EVENTS), customers, "2025-03-03", "2025-04-01")

    def total(card, since, until):
        return sum(amount or 0 for _, own, _, ts, amount in sales if own == card and ts and since <= ts < until)

    expected = {}
    for k, card, offer, received, expires in receipts:
        if card < 4 and received and received - (expires - received) >= START and expires <= START + dt.timedelta(days=30):
            expected[k] = (offer, total(card, received - (expires - received), received), total(card, received, expires))
    got = {row["event_id"]: (row["offer_id"], row["spend_before"], row["spend_after"]) for row in spend.collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    assert all(got[k] == pytest.approx(expected[k]) for k in got)

    promotions = spark.createDataFrame([(1, "bogo"), (2, "discount"), (3, "bogo"), (4, None)], "offer_id long, offer_type string")
    rows = {row["offer_id"]: tuple(row)[2:] for row in offer_spend_uplift(spend, promotions).collect()}
    for offer in (1, 2):
        pairs = [(before, after) for own, before, after in expected.values() if own == offer]
        before, after = (mean(x) for x in zip(*pairs))
        error = stdev(b - a for a, b in pairs) / len(pairs) ** 0.5
        assert rows[offer] == pytest.approx((len(pairs), before, after, after - before, error))
    assert rows[3][0] == 1 and rows[3][4] is None
    assert rows[4] == (0, None, None, None, None)
