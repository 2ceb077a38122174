"""Features of receipts against a search of all earlier events, with one card holding most of them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loyalflow.operators.history import receipt_features

START = dt.datetime(2025, 3, 3)
EVENTS = "event_id long, customer_id long, kind string, ts timestamp_ntz, offer_id long, amount double"
JOURNEYS = "event_id long, customer_id long, offer_id long, received_at timestamp_ntz, completed_in_time boolean"


def test_features_equal_a_search_of_earlier_events(spark):
    chosen, rows = random.Random(4), []
    for k in range(500):
        kind = chosen.choice(["received", "viewed", "completed", "transaction", "transaction", None])
        ts = None if chosen.random() < 0.04 else START + dt.timedelta(hours=12 * chosen.randrange(140))
        sale = kind == "transaction"
        rows.append((k, chosen.choice([1, 1, 1, 2, 3, None]), kind, ts, None if sale else chosen.choice([1, 2, None]), chosen.choice([None, 2.35, 8.0]) if sale else None))
    journeys = [(k, card, offer, ts, k % 2 == 0) for k, card, kind, ts, offer, _ in rows if kind == "received"]
    got = {row["event_id"]: tuple(row)[1:] for row in receipt_features(spark.createDataFrame(journeys, JOURNEYS), spark.createDataFrame(rows, EVENTS)).collect()}
    assert len(got) == len(journeys)
    for k, card, offer, received, done in journeys:
        features = (None,) * 7
        if received:
            past = [row for row in rows if card and row[1] == card and row[3] and row[3] < received]
            sales = [row for row in past if row[2] == "transaction"]
            counts = [sum(row[2] == kind for row in past) for kind in ("received", "viewed", "completed", "transaction")]
            same = sum(row[2] == "received" and bool(offer) and row[4] == offer for row in past)
            spend = sum(row[5] or 0 for row in sales if row[3] >= received - dt.timedelta(days=30))
            since = (received - max(row[3] for row in sales)).total_seconds() / 3600 if sales else None
            features = (*counts, same, pytest.approx(spend), since)
        assert got[k] == (card, offer, received, *features, done)
