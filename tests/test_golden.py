"""Hand-built fixture: eight customers, four offers, ten deliveries, eight purchases.

Expected values are worked out by hand from the definitions of the reports.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalflow.operators import cleaning, cohort, funnel, insights, journey, kpis, performance, profiles, revenue, spend
from loyalflow.operators.cohort import Cohort


@pytest.fixture(scope="module")
def fixture(spark):
    customers = spark.createDataFrame(
        [
            (1, 18, 39999.0, "M", 2013),
            (2, 24, 40000.0, "F", 2015),
            (3, 25, 60000.0, "F", 2016),
            (4, 55, 119999.0, "O", 2018),
            (5, 74, 120000.0, "M", 2019),
            (6, 75, 200000.0, "F", 2020),
            (7, 100, 15000.0, "M", 2021),
            (8, 40, 80000.0, "F", 2017),
        ],
        "customer_id long, age int, income double, gender string, member_since int",
    )
    customers = cleaning.income_bands(cleaning.age_bands(customers))
    offers = spark.createDataFrame(
        [
            (0, "bogo", 10, 5, 7, True, True, False, False),
            (1, "discount", 7, 3, 5, True, False, True, False),
            (2, "informational", 5, 2, 3, False, True, False, False),
            (3, "bogo", 15, 9, 9, False, False, False, False),
        ],
        "offer_id long, offer_type string, difficulty int, reward int, duration int, "
        "channel_email boolean, channel_mobile boolean, channel_web boolean, channel_social boolean",
    )
    deliveries = spark.createDataFrame(
        [
            (1, 0, True, True),
            (1, 0, True, False),
            (1, 1, True, True),
            (2, 1, True, True),
            (2, 2, False, False),
            (3, 0, False, False),
            (4, 2, True, False),
            (5, 3, True, True),
            (6, 1, True, False),
            (7, 2, True, True),
        ],
        "customer_id long, offer_id long, was_viewed boolean, was_completed boolean",
    )
    purchases = spark.createDataFrame(
        [
            (1, Decimal("10.00"), 1),
            (1, Decimal("5.50"), 2),
            (2, Decimal("20.00"), 1),
            (4, Decimal("1.00"), 2),
            (5, Decimal("100.00"), 4),
            (5, Decimal("2.25"), 5),
            (6, Decimal("7.25"), 5),
            (8, Decimal("30.00"), 4),
        ],
        "customer_id long, amount decimal(12,2), week int",
    )
    j = journey.build_journey(deliveries, customers, offers)
    summary = spend.customer_spend_summary(customers, purchases)
    return {"customers": customers, "offers": offers, "journey": j, "purchases": purchases, "summary": summary}


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_bands_are_bounded(fixture):
    rows = as_dict(fixture["customers"], "customer_id", "age_group", "income_group")
    assert rows[7][0] is None
    assert rows[6][1] is None
    assert rows[2] == ("18-24", "40-60K")
    assert rows[1] == ("18-24", "<40K")
    assert rows[5] == ("65-74", "120K+")


def test_offer_type_performance_counts_repeat_deliveries(fixture):
    got = as_dict(performance.offer_type_performance(fixture["journey"]), "offer_type", "received", "viewed", "completed")
    assert got == {"bogo": (4, 3, 2), "discount": (3, 3, 2), "informational": (3, 2, 1)}


def test_channel_performance_keeps_unused_channel(fixture):
    got = as_dict(performance.channel_performance(fixture["journey"]), "channel", "offers_sent", "completions", "completion_rate")
    assert got == {
        "Email": (6, 3, 50.0),
        "Mobile": (6, 2, 33.3),
        "Web": (3, 2, 66.7),
        "Social": (0, 0, 0.0),
    }


def test_funnels(fixture):
    whole = [r["count"] for r in funnel.funnel(fixture["journey"], fixture["purchases"]).orderBy("stage_order").collect()]
    assert whole == [10, 8, 5, 8]
    everyone = cohort.filter_cohort(fixture["journey"], Cohort.everyone())
    cohort_counts = [r["count"] for r in cohort.cohort_funnel(everyone, fixture["purchases"]).orderBy("stage_order").collect()]
    assert cohort_counts == [10, 8, 5, 7]


def test_global_kpis(fixture):
    row = kpis.global_kpis(fixture["customers"], fixture["journey"], fixture["purchases"], fixture["summary"]).first()
    assert row["total_revenue"] == pytest.approx(176.0)
    assert row["total_customers"] == 8
    assert row["total_transactions"] == 8
    assert row["completion_rate"] == pytest.approx(50.0)
    assert row["view_rate"] == pytest.approx(80.0)
    assert row["avg_transaction"] == pytest.approx(22.0)
    assert row["active_customers"] == 6


def test_cohort_kpis_unfiltered_leaves_out_unreached_buyers(fixture):
    rows = cohort.filter_cohort(fixture["journey"], Cohort.everyone())
    row = cohort.cohort_kpis(rows, fixture["purchases"], fixture["customers"]).first()
    assert row["revenue"] == pytest.approx(146.0)
    assert row["customers_reached"] == 7
    assert row["reach_pct"] == pytest.approx(87.5)
    assert row["transactions"] == 7


def test_cohort_kpis_no_fan_out(fixture):
    rows = cohort.filter_cohort(fixture["journey"], Cohort("bogo", None, None, "Email"))
    assert rows.count() == 3
    row = cohort.cohort_kpis(rows, fixture["purchases"], fixture["customers"]).first()
    assert row["revenue"] == pytest.approx(15.5)
    assert row["customers_reached"] == 2
    assert row["transactions"] == 2


def test_empty_cohort_gives_zeros_and_null_average(fixture):
    rows = cohort.filter_cohort(fixture["journey"], Cohort(None, None, None, "Social"))
    row = cohort.cohort_kpis(rows, fixture["purchases"], fixture["customers"]).first()
    assert (row["revenue"], row["customers_reached"], row["transactions"]) == (0.0, 0, 0)
    assert (row["completion_rate"], row["view_rate"], row["reach_pct"]) == (0.0, 0.0, 0.0)
    assert row["avg_transaction"] is None


def test_unknown_channel_is_an_error():
    with pytest.raises(ValueError):
        Cohort("bogo", "F", None, "Fax")


def test_spend_cutpoints_and_segments(fixture):
    spend_rows = spend.customer_spend(fixture["customers"], fixture["purchases"])
    cuts = spend.spend_cutpoints(spend_rows).first()
    assert cuts["q33"] == pytest.approx(2.9375)
    assert cuts["q66"] == pytest.approx(18.29)
    seg = as_dict(fixture["summary"], "customer_id", "segment")
    assert {k for k, v in seg.items() if v == ("Low Value",)} == {3, 4, 7}
    assert {k for k, v in seg.items() if v == ("Mid Value",)} == {1, 6}
    assert {k for k, v in seg.items() if v == ("High Value",)} == {2, 5, 8}
    revenue_by_segment = as_dict(spend.segment_revenue(fixture["summary"]), "segment", "total_spend")
    assert revenue_by_segment == {
        "Low Value": (Decimal("1.00"),),
        "Mid Value": (Decimal("22.75"),),
        "High Value": (Decimal("152.25"),),
    }


def test_weekly_revenue_and_trend(fixture):
    weekly = revenue.weekly_revenue(fixture["purchases"])
    assert [(r["week"], float(r["revenue"])) for r in weekly.collect()] == [(1, 30.0), (2, 6.5), (4, 130.0), (5, 9.5)]
    trend = [r["trend"] for r in revenue.revenue_trend(weekly).collect()]
    assert trend == pytest.approx([30.0, 18.25, 55.5, 48.666667], abs=1e-6)


def test_age_and_gender_profiles(fixture):
    rows = cohort.filter_cohort(fixture["journey"], Cohort.everyone())
    ages = as_dict(profiles.age_profile(rows), "age_group", "customers", "completion_rate")
    assert len(ages) == 5
    assert ages["18-24"] == (2, pytest.approx(0.6))
    genders = as_dict(profiles.gender_profile(rows), "gender", "customers")
    assert genders == {"F": (3,), "M": (3,), "O": (1,)}


def test_low_income_completion(fixture):
    got = as_dict(performance.low_income_completion(fixture["journey"]), "side", "received", "completed")
    assert got == {"below": (6, 4), "at_or_above": (4, 1)}


def test_insights(fixture):
    j = fixture["journey"]
    out = insights.insights(
        performance.offer_type_performance(j),
        performance.channel_performance(j),
        spend.segment_revenue(fixture["summary"]),
        kpis.view_completion_gap(kpis.global_kpis(fixture["customers"], j, fixture["purchases"], fixture["summary"])),
        spend.dormant_count(fixture["summary"]),
    )
    got = {r["position"]: (r["insight"], r["subject"], r["value"]) for r in out.collect()}
    assert got[1][:2] == ("top_offer_type", "discount")
    assert got[2][:2] == ("best_channel", "Web")
    assert got[3][:2] == ("top_segment", "High Value")
    assert got[4] == ("view_completion_gap", None, pytest.approx(30.0))
    assert got[5] == ("dormant_customers", None, 2.0)
    assert got[6][:2] == ("weakest_offer_type", "informational")


def test_insights_keep_all_rows_when_sources_are_empty(fixture, spark):
    j = fixture["journey"].where(F.lit(False))
    summary = fixture["summary"].where(F.lit(False))
    out = insights.insights(
        performance.offer_type_performance(j),
        performance.channel_performance(j),
        spend.segment_revenue(summary),
        kpis.view_completion_gap(kpis.global_kpis(fixture["customers"], j, fixture["purchases"], summary)),
        spend.dormant_count(summary),
    )
    rows = out.orderBy("position").collect()
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert rows[0]["subject"] is None and rows[0]["value"] is None


def test_unknown_customer_keeps_its_delivery(fixture, spark):
    extra = spark.createDataFrame([(99, 0, True, False)], "customer_id long, offer_id long, was_viewed boolean, was_completed boolean")
    j = journey.build_journey(extra, fixture["customers"], fixture["offers"])
    row = j.first()
    assert row["gender"] is None and row["offer_type"] == "bogo"
