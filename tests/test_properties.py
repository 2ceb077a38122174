"""Properties across reports: the cube equals per-selection KPIs, totals add up, and a
card holding a third of all rows changes nothing but the load."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalflow.operators import cleaning, cohort, cube, journey, revenue, spend
from loyalflow.operators.cohort import Cohort
from loyalflow.plans.catalog import Catalog

KPI_COLUMNS = ("revenue", "customers_reached", "reach_pct", "transactions", "avg_transaction", "completion_rate", "view_rate")


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    return Catalog.load(spark, sf001)


@pytest.mark.parametrize(
    "cell",
    [
        ("All", "All", "All", "All"),
        ("bogo", "F", "All", "Email"),
        ("discount", "All", "45-54", "Web"),
        ("informational", "M", "All", "Social"),
        ("All", "O", "25-34", "Mobile"),
    ],
)
def test_cube_cell_equals_cohort_kpis(spark, catalog, cell):
    cells = cube.cohort_cube(catalog.journey, catalog.tables.purchases, catalog.customers)
    keys = dict(zip(("offer_type", "gender", "age_group", "channel"), cell))
    got = cells.where(
        (F.col("offer_type") == keys["offer_type"])
        & (F.col("gender") == keys["gender"])
        & (F.col("age_group") == keys["age_group"])
        & (F.col("channel") == keys["channel"])
    ).collect()
    selection = Cohort(*[None if v == "All" else v for v in cell])
    rows = cohort.filter_cohort(catalog.journey, selection)
    want = cohort.cohort_kpis(rows, catalog.tables.purchases, catalog.customers).first()
    if want["customers_reached"] == 0:
        assert got == []
        return
    assert len(got) == 1
    for c in KPI_COLUMNS:
        assert got[0][c] == pytest.approx(want[c], rel=1e-12, abs=1e-9), c


def test_segment_and_weekly_revenue_add_up(spark, catalog):
    summary = catalog.summary
    by_segment = spend.segment_revenue(summary).agg(F.sum("total_spend")).first()[0]
    assert by_segment == summary.agg(F.sum("total_spend")).first()[0]
    weekly = revenue.weekly_revenue(catalog.tables.purchases).agg(F.sum("revenue")).first()[0]
    assert weekly == catalog.tables.purchases.agg(F.sum("amount")).first()[0]
    active = spend.active_customers(summary).count()
    dormant = spend.dormant_customers(summary).count()
    assert active + dormant == summary.count() == catalog.customers.count()


def test_journey_keeps_every_delivery(catalog):
    assert catalog.journey.count() == catalog.tables.deliveries.count()


def test_repartitioning_changes_nothing(spark, catalog):
    base = cube.cohort_cube(catalog.journey, catalog.tables.purchases, catalog.customers)
    shuffled = cube.cohort_cube(
        catalog.journey.repartition(7), catalog.tables.purchases.repartition(5), catalog.customers
    )
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_hot_card_with_a_third_of_rows(spark):
    # Made-up rows: card 1 holds a third of all deliveries and purchases.
    customers = cleaning.income_bands(
        cleaning.age_bands(
            spark.createDataFrame(
                [(i, 20 + i % 50, 30000.0 + 1000 * i, "F" if i % 2 else "M") for i in range(1, 61)],
                "customer_id long, age int, income double, gender string",
            )
        )
    )
    offers = spark.createDataFrame(
        [(0, "bogo", True, False, True, False), (1, "discount", False, True, True, True)],
        "offer_id long, offer_type string, channel_email boolean, channel_mobile boolean, channel_web boolean, channel_social boolean",
    )
    others = [(1 + (i % 59) + 1, i % 2, i % 3 == 0, i % 5 == 0) for i in range(600)]
    hot = [(1, i % 2, i % 4 == 0, i % 7 == 0) for i in range(300)]
    deliveries = spark.createDataFrame(others + hot, "customer_id long, offer_id long, was_viewed boolean, was_completed boolean")
    sales = [(1 + (i % 60), Decimal(i % 50) + Decimal("0.25"), 1 + i % 29) for i in range(1200)]
    sales += [(1, Decimal("1.10"), 1 + i % 29) for i in range(600)]
    purchases = spark.createDataFrame(sales, "customer_id long, amount decimal(12,2), week int")

    j = journey.build_journey(deliveries, customers, offers).repartition(8)
    row = cohort.cohort_kpis(cohort.filter_cohort(j, Cohort.everyone()), purchases, customers).first()
    d = deliveries.toPandas()
    p = purchases.toPandas()
    reached = set(d["customer_id"])
    sold = p[p["customer_id"].isin(reached)]
    assert row["customers_reached"] == len(reached)
    assert row["transactions"] == len(sold)
    assert row["revenue"] == pytest.approx(float(sum(sold["amount"])))
    assert row["completion_rate"] == pytest.approx(100 * d["was_completed"].mean())
    totals = {r["customer_id"]: r["total_spend"] for r in spend.spend_totals(purchases).collect()}
    assert totals[1] == sum(p[p["customer_id"] == 1]["amount"])


def test_cube_expands_sums_and_not_customers(spark):
    flags = [f"channel_{name}" for name in ("email", "mobile", "web", "social")]
    columns = "customer_id long, offer_type string, gender string, age_group string, was_viewed boolean, was_completed boolean, "
    rows = [(k, "bogo", "F", "18-24", True, False, True, True, False, None) for k in (1, 1, 2)]
    journey = spark.createDataFrame(rows, columns + ", ".join(f"{flag} boolean" for flag in flags))
    purchases = spark.createDataFrame([(1, 5)], "customer_id long, amount int").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    cells = cube.cohort_cube(journey, purchases, journey.select("customer_id").distinct())
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", cells._jdf.queryExecution().optimizedPlan().toString())
    assert not [keys for keys in grouped if "customer_id#" in keys and re.search(r"\bchannel#", keys)]
    found = {(row["offer_type"], row["gender"], row["age_group"], row["channel"]): row for row in cells.collect()}
    assert len(found) == 2 * 2 * 2 * 3
    assert {(row["customers_reached"], row["revenue"], row["transactions"]) for row in found.values()} == {(2, 5.0, 1)}
