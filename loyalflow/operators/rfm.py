"""Recency, frequency and monetary segments from the event log's transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow import vocab
from loyalflow.functions.dates import as_date_literal
from loyalflow.functions.quantiles import exact_quantiles_by
from loyalflow.operators.cleaning import CLEAN_CUSTOMERS_CTE
from loyalflow.operators.events import PARSED_EVENTS_CTE


def _score(value: Column, low: Column, high: Column, reverse: bool = False) -> Column:
    up = F.when(value <= low, 1).when(value <= high, 2).otherwise(3)
    down = F.when(value <= low, 3).when(value <= high, 2).otherwise(1)
    return (down if reverse else up).cast("int")


def rfm_measures(
    customers: DataFrame, transactions: DataFrame, as_of: str | dt.date = "2025-09-21"
) -> DataFrame:
    """Per buying clean customer: recency_days, frequency and monetary.

    Only transaction events with a non-NULL ts on or before ``as_of`` count. Events are
    aggregated per card before the semi join with clean customers, so a hot card (a store
    guest card) is a handful of partial rows, never a skewed join key.
    """
    as_of_date = as_date_literal(as_of)
    counted = transactions.where(F.col("ts").isNotNull() & (F.to_date("ts") <= as_of_date))
    return (
        counted.groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.to_date(F.max("ts"))).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


def rfm_scores(measures: DataFrame, probs=vocab.SEGMENT_PROBS) -> DataFrame:
    """Scores 1..3 per measure, their sum and a Low (3-4), Mid (5-7) or High (8-9) label.

    Cut points are exact quantiles over buyers; the three measures are stacked into one
    column so one grouped quantile plan serves all of them. Recency scores in reverse
    (recent buyers score 3).
    """
    stacked = measures.selectExpr(
        "stack(3, 'r', cast(recency_days as double), 'f', cast(frequency as double), "
        "'m', cast(monetary as double)) as (measure, value)"
    )
    per_measure = exact_quantiles_by(stacked, "measure", "value", probs, ["c1", "c2"])
    cuts = per_measure.agg(
        *[
            F.max(F.when(F.col("measure") == m, F.col(c))).alias(f"{m}{c[1]}")
            for m in ("r", "f", "m")
            for c in ("c1", "c2")
        ]
    )
    scored = measures.crossJoin(F.broadcast(cuts)).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("recency_days"), F.col("r1"), F.col("r2"), reverse=True).alias("r_score"),
        _score(F.col("frequency"), F.col("f1"), F.col("f2")).alias("f_score"),
        _score(F.col("monetary"), F.col("m1"), F.col("m2")).alias("m_score"),
    )
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    low, mid, high = vocab.SEGMENTS
    label = F.when(total <= 4, F.lit(low)).when(total <= 7, F.lit(mid)).otherwise(F.lit(high))
    return scored.withColumn("rfm_score", total.cast("int")).withColumn("rfm_segment", label)


def rfm_segments(
    customers: DataFrame,
    transactions: DataFrame,
    as_of: str | dt.date = "2025-09-21",
    probs=vocab.SEGMENT_PROBS,
) -> DataFrame:
    """RFM scores and label per buying clean customer (``rfm_measures`` then ``rfm_scores``)."""
    return rfm_scores(rfm_measures(customers, transactions, as_of), probs)


def rfm_segment_revenue(rfm: DataFrame) -> DataFrame:
    """Buyers and monetary total per RFM label present."""
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )


# Reference SQL (DuckDB) for the RFM reports.

RFM_SEGMENTS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {PARSED_EVENTS_CTE}," + """
    buyers AS (
        SELECT customer_id,
               CAST(date_diff('day', max(CAST(ts AS DATE)), DATE '2025-09-21') AS INTEGER) AS recency_days,
               count(*) AS frequency, coalesce(sum(amount), 0.0) AS monetary
        FROM events
        WHERE kind = 'transaction' AND ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '2025-09-21'
          AND customer_id IN (SELECT customer_id FROM customers)
        GROUP BY customer_id
    ),
    cuts AS (
        SELECT quantile_cont(recency_days, 0.33) AS r1, quantile_cont(recency_days, 0.66) AS r2,
               quantile_cont(frequency, 0.33) AS f1, quantile_cont(frequency, 0.66) AS f2,
               quantile_cont(monetary, 0.33) AS m1, quantile_cont(monetary, 0.66) AS m2
        FROM buyers
    ),
    scored AS (
        SELECT customer_id, recency_days, frequency, monetary,
               CASE WHEN recency_days <= r1 THEN 3 WHEN recency_days <= r2 THEN 2 ELSE 1 END AS r_score,
               CASE WHEN frequency <= f1 THEN 1 WHEN frequency <= f2 THEN 2 ELSE 3 END AS f_score,
               CASE WHEN monetary <= m1 THEN 1 WHEN monetary <= m2 THEN 2 ELSE 3 END AS m_score
        FROM buyers, cuts
    )
    SELECT *, r_score + f_score + m_score AS rfm_score,
           CASE WHEN r_score + f_score + m_score <= 4 THEN 'Low Value'
                WHEN r_score + f_score + m_score <= 7 THEN 'Mid Value' ELSE 'High Value' END AS rfm_segment
    FROM scored"""
RFM_SEGMENT_REVENUE_SQL = f"""
    SELECT rfm_segment, count(*) AS customers, sum(monetary) AS monetary
    FROM ({RFM_SEGMENTS_SQL}) GROUP BY rfm_segment"""
