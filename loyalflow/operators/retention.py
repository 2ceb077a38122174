"""How many customers keep buying in the weeks after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE


def purchase_retention(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers of each first week who bought again, by weeks since then.

    Purchases are reduced to the set of weeks in which a card bought (at most one entry per
    campaign week) before anything is joined. Weeks in which no one of a cohort bought are 0.
    """
    buyers = (
        purchases.where(F.col("amount") > 0)
        .groupBy("customer_id")
        .agg(F.min("week").alias("first_week"), F.collect_set("week").alias("weeks"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    counts = (
        buyers.select("first_week", F.explode("weeks").alias("week"))
        .groupBy("first_week", (F.col("week") - F.col("first_week")).alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    last_week = counts.agg(F.max(F.col("first_week") + F.col("weeks_since"))).scalar()
    cohorts = counts.where("weeks_since = 0").select("first_week", F.col("active").alias("cohort_size"))
    grid = cohorts.withColumn("weeks_since", F.explode(F.sequence(F.lit(0), last_week - F.col("first_week"))))
    active = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["first_week", "weeks_since"], "left").select(
        "first_week", "weeks_since", "cohort_size", active.alias("active"), (100 * active / F.col("cohort_size")).alias("retention_pct")
    )


# Reference SQL (DuckDB).

PURCHASE_RETENTION_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}" + """,
    bought AS (SELECT DISTINCT p.customer_id, p.week FROM purchases p JOIN customers c ON c.customer_id = p.customer_id WHERE p.amount > 0),
    starts AS (SELECT customer_id, min(week) AS first_week FROM bought GROUP BY customer_id),
    cohorts AS (SELECT first_week, count(*) AS cohort_size FROM starts GROUP BY first_week),
    grid AS (SELECT first_week, cohort_size, CAST(unnest(range(0, (SELECT max(week) FROM bought) - first_week + 1)) AS INTEGER) AS weeks_since FROM cohorts)
    SELECT g.first_week, g.weeks_since, g.cohort_size, count(b.customer_id) AS active, 100.0 * count(b.customer_id) / g.cohort_size AS retention_pct
    FROM grid g LEFT JOIN starts s ON s.first_week = g.first_week
         LEFT JOIN bought b ON b.customer_id = s.customer_id AND b.week = g.first_week + g.weeks_since
    GROUP BY g.first_week, g.weeks_since, g.cohort_size"""
