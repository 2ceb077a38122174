"""Plan checks: reports stay in the JVM, filters reach the scans, columns are pruned, and
the models meet their held-out quality bar."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loyalflow.operators import models
from loyalflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["offer_type_performance", "cohort_kpis", "cohort_cube", "customer_spend_summary", "rfm_segments", "split_event_log", "insights"],
)
def test_reports_run_without_python_workers(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cohort_filter_reaches_the_offer_scan(spark, sf001):
    df = jobs.filter_cohort(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(offer_type,bogo)" in plan


def test_event_filter_reaches_the_scan_and_payloads_stay_out_of_the_shuffle(spark, sf001):
    plan = jobs.weekly_revenue_from_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event,transaction)" in plan
    assert "SortAggregate" not in plan
    # Above the scan's own projection no operator carries the payload text.
    assert not any("value#" in line for line in plan.splitlines() if "HashAggregate" in line or "Exchange" in line)


def test_reports_without_income_skip_its_median(spark, sf001):
    assert "percentile_approx" not in jobs.cohort_kpis(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile_approx" in jobs.filter_cohort(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    df = jobs.weekly_revenue(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<amount:decimal(12,2),week:int>" in plan


def test_completion_model_quality(spark, sf01):
    q = jobs.completion_model_quality(spark, sf01).first()
    tolerance = 0.01 if q["held_out_rows"] >= 10_000 else 0.05
    assert q["model_auc"] >= q["baseline_auc"] - tolerance
    f, m = q["completion_fraction"], q["held_out_rows"]
    assert abs(q["mean_score"] - f) <= max(0.01, 3 * math.sqrt(f * (1 - f) / m))


def test_propensity_scores_every_pair_once(spark, sf001):
    scores = jobs.completion_propensity_model(spark, sf001)
    pairs = spark.read.parquet(f"{sf001}/deliveries.parquet").select("customer_id", "offer_id").distinct().count()
    rows = scores.collect()
    assert len(rows) == pairs
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)


def test_recommendations_name_the_figures_behind_them(spark, sf001):
    rows = {r["action"]: (r["priority"], r["subject"], r["value"]) for r in jobs.recommendations(spark, sf001).collect()}
    best, channel = jobs.best_offer_type(spark, sf001).first(), jobs.best_channel(spark, sf001).first()
    top, ages = jobs.top_segment(spark, sf001).first(), jobs.largest_age_cohort(spark, sf001).first()
    low = next(r for r in jobs.low_income_completion(spark, sf001).collect() if r["side"] == "below")
    assert rows == {
        "scale_best_offer_type": (1, best["offer_type"], best["completion_rate"]),
        "reengage_dormant": (2, None, jobs.dormant_count(spark, sf001).first()["dormant"]),
        "invest_best_channel": (3, channel["channel"], channel["completion_rate"]),
        "ease_low_income_offers": (4, "below", low["completion_rate"]),
        "reward_top_segment": (5, top["segment"], float(top["total_spend"])),
        "target_largest_age_cohort": (6, f"{ages['first_band']}-{ages['last_band']}", ages["customers"]),
    }


def test_approximate_reach_is_close_to_the_exact_count(spark, sf01):
    journey = jobs.build_journey(spark, sf01)
    exact = {r["offer_type"]: r["count(DISTINCT customer_id)"] for r in journey.groupBy("offer_type").agg(F.count_distinct("customer_id")).collect()}
    for row in jobs.approx_reach_by_offer_type(spark, sf01).collect():
        assert abs(row["approx_customers"] - exact[row["offer_type"]]) <= 0.05 * exact[row["offer_type"]]


def test_transaction_model_finds_a_planted_pattern(spark):
    # Made-up customers: those under 40 buy, the others mostly don't.
    customers = spark.range(2000).select(
        F.col("id").alias("customer_id"),
        F.lit("F").alias("gender"),
        (18 + F.col("id") * 7 % 60).cast("int").alias("age"),
        F.lit(50_000.0).alias("income"),
        F.lit(100).alias("tenure_days"),
    )
    buyers = customers.where((F.col("age") < 40) | (F.col("customer_id") % 10 == 0))
    purchases = buyers.select("customer_id", F.lit(5).cast("decimal(12,2)").alias("amount"), F.lit(1).alias("week"))
    deliveries = customers.select("customer_id", F.lit(1).alias("offer_id"), F.lit(True).alias("was_viewed"), F.lit(False).alias("was_completed"))
    quality = models.transaction_model_quality(customers, deliveries, purchases).first()
    assert quality["model_auc"] > 0.85
    assert abs(quality["mean_score"] - quality["bought_fraction"]) < 0.05
