"""Cohort KPIs for every dashboard selection in one job.

A selection is (offer_type, gender, age_group, channel), each a value or ``All``. The
dashboard recomputes one cohort per click; here all cells come out of one plan:

1. Deliveries, views and completions are counted by offer type, channel flags, gender and age
   band, and these few rows are expanded to the cells they belong to.
2. Each customer is reduced to the set of kinds of offers received, with the purchase totals of
   their card. Customers with equal sets, gender and age band are added up, and only these sums are
   expanded to cells, so a customer counts once per cell.
3. A customer has one gender and one age band, so the ``All`` cells of these two are sums of
   the few hundred rows that are left.

Offer types and channels are not additive: a customer sits in several offer-type and channel cells, and
revenue is all spend of the cell's reached customers. Cells with no rows do not appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.rates import pct_or_zero
from loyalflow.operators.spend import spend_totals
from loyalflow.operators.performance import JOURNEY_PREFIX_SQL

CUBE_KEYS = ("offer_type", "gender", "age_group", "channel")


def _cells(offer: Column) -> Column:
    """The (offer_type, channel) cells that an offer belongs to, at most 2 x 5."""
    named = [F.when(offer[flag], F.lit(name)) for name, flag in vocab.CHANNEL_FLAG.items()]
    channels = F.array_compact(F.array(F.lit(vocab.ALL), *named))
    of_type = lambda kind: F.transform(channels, lambda channel: F.struct(kind.alias("offer_type"), channel.alias("channel")))
    return F.when(offer["offer_type"].isNull(), of_type(F.lit(vocab.ALL))).otherwise(F.concat(of_type(F.lit(vocab.ALL)), of_type(offer["offer_type"])))


def _rolled_up(cells: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Add the cells that sum over all values of ``key``; NULL is no value of its own."""
    keys = [name for name in CUBE_KEYS if name != key]
    every = cells.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in measures)).withColumn(key, F.lit(vocab.ALL))
    return cells.where(F.col(key).isNotNull()).unionByName(every)


def cohort_cube(journey: DataFrame, purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """KPIs of every selection of offer type, gender, age band and channel.

    A customer can be in several offer types and channels and counts once in each cell. Gender and
    age band are one per customer, so their totals are sums over the few hundred resulting cells.
    """
    offer = F.struct("offer_type", *vocab.CHANNEL_FLAG.values()).alias("offer")
    person = ["gender", "age_group"]
    outcomes = journey.groupBy(*person, offer).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("was_viewed")).alias("viewed"),
        F.count_if(F.col("was_completed")).alias("completed"),
    )
    received = journey.groupBy(*person, "customer_id").agg(F.sort_array(F.collect_set(offer)).alias("offers"))
    spent = {"revenue": "total_spend", "amounts": "num_transactions", "transactions": "purchase_rows"}
    reached = received.join(spend_totals(purchases), "customer_id", "left").groupBy(*person, "offers").agg(
        F.count(F.lit(1)).alias("customers_reached"), *(F.sum(c).alias(name) for name, c in spent.items())
    )
    parts = [
        outcomes.withColumn("cell", F.explode(_cells(F.col("offer")))).drop("offer"),
        reached.withColumn("cell", F.explode(F.array_distinct(F.flatten(F.transform("offers", _cells))))).drop("offers"),
    ]
    sums = ["rows", "viewed", "completed", *spent]
    cells = parts[0].unionByName(parts[1], allowMissingColumns=True).select("*", "cell.*").groupBy(*CUBE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("customers_reached", *sums))
    )
    for key in ("gender", "age_group"):
        cells = _rolled_up(cells, key, ["customers_reached", *sums])
    base = customers.agg(F.count(F.lit(1))).scalar()
    return cells.select(
        *CUBE_KEYS,
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.col("customers_reached").cast("long").alias("customers_reached"),
        pct_or_zero(F.col("customers_reached"), base).alias("reach_pct"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.try_divide(F.col("revenue").cast("double"), F.col("amounts").cast("double")).alias(
            "avg_transaction"
        ),
        pct_or_zero(F.col("completed"), F.col("rows")).alias("completion_rate"),
        pct_or_zero(F.col("viewed"), F.col("rows")).alias("view_rate"),
    )


# Reference SQL (DuckDB): every cell evaluated directly from its definition, one filter per
# cell over the journey, without the expand-and-aggregate plan above.

COHORT_CUBE_SQL = JOURNEY_PREFIX_SQL + """,
    type_values AS (SELECT 'All' AS v UNION SELECT DISTINCT offer_type FROM journey WHERE offer_type IS NOT NULL),
    gender_values AS (SELECT 'All' AS v UNION SELECT DISTINCT gender FROM customers WHERE gender IS NOT NULL),
    age_values AS (SELECT 'All' AS v UNION ALL SELECT unnest(['18-24', '25-34', '35-44', '45-54', '55-64', '65-74', '75+'])),
    channel_values AS (SELECT unnest(['All', 'Email', 'Mobile', 'Web', 'Social']) AS v),
    cells AS (
        SELECT t.v AS offer_type, g.v AS gender, a.v AS age_group, c.v AS channel
        FROM type_values t, gender_values g, age_values a, channel_values c
    ),
    members_of AS (
        SELECT cells.*, j.customer_id, j.was_viewed, j.was_completed
        FROM cells JOIN journey j
          ON (cells.offer_type = 'All' OR j.offer_type = cells.offer_type)
         AND (cells.gender = 'All' OR j.gender = cells.gender)
         AND (cells.age_group = 'All' OR j.age_group = cells.age_group)
         AND (cells.channel = 'All'
              OR (cells.channel = 'Email' AND j.channel_email)
              OR (cells.channel = 'Mobile' AND j.channel_mobile)
              OR (cells.channel = 'Web' AND j.channel_web)
              OR (cells.channel = 'Social' AND j.channel_social))
    ),
    outcomes AS (
        SELECT offer_type, gender, age_group, channel, count(*) AS n,
               count(*) FILTER (WHERE was_completed) AS completed,
               count(*) FILTER (WHERE was_viewed) AS viewed,
               count(DISTINCT customer_id) AS customers_reached
        FROM members_of GROUP BY ALL
    ),
    reached AS (SELECT DISTINCT offer_type, gender, age_group, channel, customer_id FROM members_of),
    sales AS (
        SELECT r.offer_type, r.gender, r.age_group, r.channel,
               CAST(sum(p.amount) AS DOUBLE) AS revenue, count(p.customer_id) AS transactions,
               CAST(sum(p.amount) AS DOUBLE) / count(p.amount) AS avg_transaction
        FROM reached r LEFT JOIN purchases p ON p.customer_id = r.customer_id
        GROUP BY ALL
    )
    SELECT o.offer_type, o.gender, o.age_group, o.channel,
           coalesce(s.revenue, 0.0) AS revenue, o.customers_reached,
           CAST(o.customers_reached AS DOUBLE) / (SELECT count(*) FROM customers) * 100 AS reach_pct,
           s.transactions, s.avg_transaction,
           CAST(o.completed AS DOUBLE) / o.n * 100 AS completion_rate,
           CAST(o.viewed AS DOUBLE) / o.n * 100 AS view_rate
    FROM outcomes o JOIN sales s USING (offer_type, gender, age_group, channel)"""
