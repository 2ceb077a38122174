"""The offer chosen for each customer: planted tastes, unknown values, and held-out customers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loyalflow.operators import targeting
from loyalflow.plans import jobs

CUSTOMERS = "customer_id long, gender string, age int, income double, tenure_days int"
OFFERS = (
    "offer_id long, offer_type string, difficulty int, reward int, duration int, "
    "channel_email boolean, channel_mobile boolean, channel_web boolean, channel_social boolean"
)
DELIVERIES = "customer_id long, offer_id long, was_viewed boolean, was_completed boolean"
CATALOGUE = [(1, "bogo", 5, 5, 7, True, True, True, False), (2, "discount", 5, 2, 7, True, False, True, False), (3, "bogo", 20, 5, 5, True, False, True, False)]


def _customers(spark, n):
    rows = [(k, "FM"[k % 2], 20 + k % 50, 30_000.0 + k, 100) for k in range(n)]
    return spark.createDataFrame([*rows, (n, None, None, None, None)], CUSTOMERS)


def test_tastes_decide_and_chances_are_calibrated(spark):
    chances, chosen = {("F", 1): 0.7, ("M", 1): 0.3, ("F", 2): 0.2, ("M", 2): 0.6}, random.Random(1)
    rows = [(k, offer, True, chosen.random() < chances.get(("FM"[k % 2], offer), 0.1)) for k in range(3000) for offer in (1, 2, 3)]
    deliveries = spark.createDataFrame([*rows, (-1, 1, True, True), (5, 99, True, True)], DELIVERIES)
    best = targeting.next_best_offer(_customers(spark, 4000), spark.createDataFrame(CATALOGUE, OFFERS), deliveries)
    rows = {row["customer_id"]: row for row in best.collect()}
    assert len(rows) == 4001
    for k in (*range(20), *range(3980, 4000)):
        assert (rows[k]["offer_id"], rows[k]["offer_type"]) == ((2, "discount") if k % 2 else (1, "bogo"))
        assert rows[k]["score"] == pytest.approx(0.6 if k % 2 else 0.7, abs=0.07)


def test_nothing_learned_and_nothing_to_choose(spark):
    nothing = spark.createDataFrame([], DELIVERIES)
    offers = spark.createDataFrame(CATALOGUE, OFFERS)
    rows = targeting.next_best_offer(_customers(spark, 3), offers, nothing).collect()
    assert [(row["offer_id"], row["score"]) for row in rows] == [(1, 0.5)] * 4
    assert targeting.next_best_offer(_customers(spark, 3), offers.where("offer_id = 0"), nothing).collect() == []


def test_choices_hold_for_customers_never_learned_from(spark, sf01):
    tables = {name: spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("deliveries", "promotions")}
    best = jobs.next_best_offer(spark, sf01).withColumnRenamed("offer_id", "best")
    sent = tables["deliveries"].join(best, "customer_id").withColumn("done", F.col("was_completed").cast("int")).cache()
    tested = sent.where("customer_id % 5 = 0")
    n, done, score = tested.where("offer_id = best").agg(F.count("done"), F.avg("done"), F.avg("score")).first()
    known = sent.where("customer_id % 5 != 0").join(tables["promotions"], "offer_id").groupBy("offer_id").agg(F.avg("done").alias("rate"))
    popular = known.orderBy(F.desc("rate")).first()["offer_id"]
    slack = 0.02 + 1.5 / n**0.5
    assert done >= tested.where(F.col("offer_id") == popular).agg(F.avg("done")).first()[0] - slack
    assert score == pytest.approx(done, abs=slack)
