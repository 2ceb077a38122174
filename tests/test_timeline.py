"""Values carried forward in time, and what builds on them, with one card holding most events."""

from __future__ import annotations

import datetime as dt
import random
from loyalflow.operators import attribution

START = dt.datetime(2025, 3, 3)


EVENTS = "event_id long, customer_id long, event string, ts timestamp_ntz, offer_id long, amount double, kind string"
DAYS = {1: 3, 2: 3, 3: 10, 4: 0}


def _log(seed, n):
    """A made-up log in which card 1 has two thirds of all events, many at equal times."""
    chosen, names = random.Random(seed), {"offer received": "received", "offer viewed": "viewed", "offer completed": "completed", "transaction": "transaction"}
    for k in range(n):
        event = chosen.choice(list(names))
        ts = None if chosen.random() < 0.02 else START + dt.timedelta(hours=chosen.randrange(24 * 40))
        offer = None if event == "transaction" else chosen.choice([1, 2, 3, 4, 9, None])
        yield k, chosen.choice([1, 1, 2]), event, ts, offer, 1.0 * k if event == "transaction" else None, names[event]


def test_outcomes_and_revenue_of_a_hot_card_equal_full_searches(spark):
    rows = list(_log(3, 900))
    events = spark.createDataFrame(rows, EVENTS)
    promotions = spark.createDataFrame([(offer, "bogo", days) for offer, days in DAYS.items()], "offer_id long, offer_type string, duration int")
    journeys = attribution.ordered_offer_journey(events, promotions)
    firsts = {k: [card, offer, ts, None, None] for k, card, event, ts, offer, _, _ in rows if event == "offer received"}
    for k, card, event, ts, offer, _, _ in rows:
        if event in ("offer viewed", "offer completed") and ts and offer:
            fitting = [(own[2], receipt) for receipt, own in firsts.items() if own[:2] == [card, offer] and own[2] and own[2] <= ts]
            if fitting:
                own, place = firsts[max(fitting)[1]], 3 + (event == "offer completed")
                own[place] = min(own[place] or ts, ts)
    got = {row["event_id"]: [row[name] for name in ("customer_id", "offer_id", "received_at", "first_viewed_at", "first_completed_at")] for row in journeys.collect()}
    assert got == firsts

    credited = {row["event_id"]: (row["receipt_id"], row["viewed_before"]) for row in attribution.revenue_attribution(events, journeys).collect()}
    for k, card, event, ts, *_ in rows:
        if event == "transaction":
            fitting = [
                (own[2], receipt)
                for receipt, own in firsts.items()
                if own[0] == card and own[1] in DAYS and ts and own[2] and own[2] <= ts < own[2] + dt.timedelta(days=DAYS[own[1]])
            ]
            receipt = max(fitting)[1] if fitting else None
            seen = firsts[receipt][3] if fitting else None
            assert credited.pop(k) == (receipt, bool(seen and seen <= ts) if fitting else None)
    assert not credited


def test_no_receipts_credit_nothing(spark):
    events = spark.createDataFrame([(1, 1, "transaction", START, None, 2.0, "transaction")], EVENTS)
    promotions = spark.createDataFrame([], "offer_id long, offer_type string, duration int")
    rows = attribution.revenue_attribution(events, attribution.ordered_offer_journey(events, promotions)).collect()
    assert [tuple(row) for row in rows] == [(1, 1, START, 2.0, None, None, None)]
