"""Overlap of audiences and learned customer groups, on planted rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from loyalflow.operators import attribution, audiences, groups

OFFERS = "offer_id long, offer_type string, channel_email boolean, channel_mobile boolean, channel_web boolean, channel_social boolean"
CATALOGUE = [(1, "bogo", True, True, False, False), (2, "bogo", True, False, False, False), (3, "discount", True, False, None, False), (4, "info", False, True, False, False)]


def test_overlaps_are_near_exact_counts(spark):
    chosen = random.Random(0)
    reached = {1: set(range(0, 40_000)), 2: set(range(30_000, 90_000)), 3: {chosen.randrange(100_000) for _ in range(5000)}, 9: {1}}
    rows = [(customer, offer) for offer, customers in reached.items() for customer in customers]
    deliveries = spark.createDataFrame(rows + rows[:1000], "customer_id long, offer_id long")
    summaries = audiences.summarise_audiences(deliveries, spark.createDataFrame(CATALOGUE, OFFERS))
    sets = {"1": reached[1], "2": reached[2], "3": reached[3], "4": set(), "bogo": reached[1] | reached[2], "discount": reached[3], "info": set()}
    sets |= {"Email": reached[1] | reached[2] | reached[3], "Mobile": reached[1], "Web": set(), "Social": set()}
    got = {tuple(row[:2]): row for row in audiences.audience_overlap(summaries).collect()}
    assert sorted(got) == list(combinations(sorted(sets), 2))
    for (a, b), row in got.items():
        either = len(sets[a] | sets[b])
        for name, exact in (("customers_a", len(sets[a])), ("customers_b", len(sets[b])), ("in_both", len(sets[a] & sets[b])), ("in_either", either)):
            assert abs(row[name] - exact) <= 0.05 * either
        assert row["overlap_pct"] == (pytest.approx(100 * row["in_both"] / row["in_either"]) if either else None)


MEASURES = "customer_id long, " + ", ".join(f"{name} double" for name in groups.MEASURES)


def test_planted_groups_are_found_again(spark):
    chosen, centres = random.Random(0), [(30, 4e4, 500, 20, 3, 1), (60, 9e4, 400, 5, 9, 8), (45, 6e4, 90, 9, 1, 0), (70, 3e4, 60, 2, 6, 1), (25, 9e4, 10, 1, 2, 2)]
    rows = [(k, *(x * chosen.gauss(1, 0.05) for x in centres[k % 5])) for k in range(1000)]
    table = spark.createDataFrame([*rows, (1000, None, *rows[1][2:])], MEASURES)
    found = {row["customer_id"]: row["customer_group"] for row in groups.group_customers(table).collect()}
    assert found == {k: k % 5 + 1 for k in range(1000)} | {1000: 2}
    assert found == {row["customer_id"]: row["customer_group"] for row in groups.group_customers(table.repartition(7)).collect()}
    profile = groups.group_profiles(table, groups.group_customers(table)).orderBy("customer_group").collect()
    assert [row["customers"] for row in profile] == [200, 201, 200, 200, 200]


def test_few_customers_still_have_groups(spark):
    alike = spark.createDataFrame([(k, None, 1.0, 2.0, 3.0, 4.0, 5.0) for k in range(3)], MEASURES)
    assert len(groups.group_customers(alike).collect()) == 3
    assert groups.group_customers(alike.where("customer_id < 0")).collect() == []


def test_open_receipts_do_not_bias_the_curve(spark):
    # Completed after 1 and 3 days; one given up on day 2 for a new receipt; one open for 4 days.
    journeys = spark.createDataFrame(
        [(1, 1, "2025-03-01", "2025-03-02"), (2, 2, "2025-03-01", "2025-03-04"), (3, 3, "2025-03-01", None), (4, 3, "2025-03-03", None)],
        "event_id long, customer_id long, received string, completed string",
    ).selectExpr("*", "7L as offer_id", "'bogo' as offer_type", "cast(received as timestamp_ntz) as received_at", "cast(completed as timestamp_ntz) as first_completed_at")
    events = spark.sql("select timestamp_ntz'2025-03-07 12:00:00' as ts")
    rows = attribution.completion_time_curve(journeys, events).orderBy("day").collect()
    assert [tuple(row)[:4] for row in rows] == [("bogo", 1, 4, 1), ("bogo", 3, 2, 1)]
    assert [row["completed_pct"] for row in rows] == pytest.approx([25, 100 * (1 - 0.75 * 0.5)])
