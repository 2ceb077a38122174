"""Structured Streaming jobs over the event log and the purchase feed.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``; each
``read_*`` function reads the table the query keeps current. All queries keep their
progress in ``checkpoint_dir`` (on a cluster, a folder under the shared
``spark.checkpoint.dir``), so a stopped query restarted with the same folder resumes
after its last committed micro-batch: no file is read twice and none is skipped.

Repeated deliveries of an event (copies sharing an event_id) may arrive in different
batches; every job that counts events deduplicates on event_id in the state store
(RocksDB, see ``loyalflow.session``), which keeps one key per event seen. Late events
(days after their ts) are never dropped: no job sets a watermark, so each counts late
rows in the week or stage they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loyalflow import vocab
from loyalflow.operators.events import EVENT_COLUMNS, campaign_weeks, event_kind, parse_events
from loyalflow.streaming.sinks import batch_writer, read_changelog, read_latest_snapshot, write_batch
from loyalflow.streaming.sources import read_event_stream, read_purchase_stream

OFFER_EVENTS = ("offer received", "offer viewed", "offer completed")


def _start(stream: DataFrame, mode: str, checkpoint_dir: str, available_now: bool, processing_time: str):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer


# Per-kind outputs


def start_split_events(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the four per-kind outputs (``kind=received`` and so on under ``out_dir``)
    current. The file sink commits each batch's files atomically through its metadata
    log, so readers never see a half-written batch."""
    raw = read_event_stream(spark, source_dir, max_files_per_trigger)
    typed = raw.where(F.col("event").isin(*vocab.EVENT_KINDS))
    parsed = parse_events(typed.dropDuplicates(["event_id"])).withColumn("kind", event_kind(F.col("event"))).select(*EVENT_COLUMNS)
    writer = _start(parsed, "append", checkpoint_dir, available_now, processing_time)
    return writer.format("parquet").partitionBy("kind").start(out_dir)


def read_split_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*EVENT_COLUMNS)


# Journey upserts


def start_journey_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep receipts, and what became of their card and offer, as they arrive in any order.

    Each batch appends its receipts once, and one row per card and offer that was viewed or
    completed. Readers combine the two, so a view counts whether it comes before or after its
    receipt, and a repeated event changes nothing. The stream needs no state.
    """
    raw = read_event_stream(spark, source_dir, max_files_per_trigger)
    parsed = parse_events(raw.where(F.col("event").isin(*OFFER_EVENTS)))
    offer_events = parsed.select("event_id", "customer_id", "event", "ts", "offer_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two tables are written from it, and its payloads take long to parse
        try:
            receipts = batch.where(F.col("event") == "offer received")
            write_batch(receipts.select("event_id", "customer_id", "offer_id", F.col("ts").alias("received_at")), f"{out_dir}/receipts", batch_id)
            outcomes = batch.where((F.col("event") != "offer received") & F.col("offer_id").isNotNull())
            write_batch(_outcomes(outcomes, F.col("event") == "offer viewed", F.col("event") == "offer completed"), f"{out_dir}/outcomes", batch_id)
        finally:
            batch.unpersist()

    return _start(offer_events, "append", checkpoint_dir, available_now, processing_time).foreachBatch(write).start()


def _outcomes(rows: DataFrame, viewed: Column, completed: Column) -> DataFrame:
    return rows.groupBy("customer_id", "offer_id").agg(F.bool_or(viewed).alias("was_viewed"), F.bool_or(completed).alias("was_completed"))


def read_journey_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per receipt; its flags are true once its card and offer had such an event."""
    receipts = spark.read.parquet(f"{out_dir}/receipts").drop("batch_id").distinct()
    outcomes = _outcomes(spark.read.parquet(f"{out_dir}/outcomes"), F.col("was_viewed"), F.col("was_completed"))
    return receipts.join(outcomes, ["customer_id", "offer_id"], "left").select(
        "event_id",
        "customer_id",
        "offer_id",
        "received_at",
        F.coalesce("was_viewed", F.lit(False)).alias("was_viewed"),
        F.coalesce("was_completed", F.lit(False)).alias("was_completed"),
    )


# Weekly revenue


def start_weekly_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    origin: str | dt.date = "2025-03-03",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Revenue and transaction count per campaign week, late events in their own week.

    Weeks are few, so the aggregate runs in complete mode and every batch writes a full
    snapshot of the weekly table.
    """
    raw = read_event_stream(spark, source_dir, max_files_per_trigger)
    sales = parse_events(raw.where(F.col("event") == "transaction").dropDuplicates(["event_id"]))
    weekly = (
        campaign_weeks(sales, origin)
        .where(F.col("week").isNotNull())
        .groupBy("week")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )

    def shape(df: DataFrame) -> DataFrame:
        return df.select("week", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "transactions")

    writer = _start(weekly, "complete", checkpoint_dir, available_now, processing_time)
    return writer.foreachBatch(batch_writer(out_dir, shape)).start()


def read_weekly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_snapshot(spark, out_dir).select("week", "revenue", "transactions")


# Funnel


def start_funnel(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The four stage counts (distinct event_ids per kind); a stage with no events is 0."""
    raw = read_event_stream(spark, source_dir, max_files_per_trigger)
    kinds = (
        raw.where(F.col("event").isin(*vocab.EVENT_KINDS))
        .dropDuplicates(["event_id"])
        .select(event_kind(F.col("event")).alias("kind"))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    # Added up, not joined: a join passes over state partitions without a match, and Spark then
    # fails the batch because they were never committed.
    def shape(df: DataFrame) -> DataFrame:
        stages = F.array(
            *(
                F.struct(F.lit(stage).alias("stage"), F.lit(i).alias("stage_order"), F.when(F.col("kind") == kind, F.col("n")).otherwise(0).alias("n"))
                for i, (stage, kind) in enumerate(zip(vocab.FUNNEL_STAGES, vocab.EVENT_KINDS.values()), start=1)
            )
        )
        none = df.sparkSession.range(1).select(F.lit(None).cast("string").alias("kind"), F.lit(0).cast("long").alias("n"))
        counts = df.unionByName(none).select(F.inline(stages))
        return counts.groupBy("stage", "stage_order").agg(F.sum("n").alias("count"))

    writer = _start(kinds, "complete", checkpoint_dir, available_now, processing_time)
    return writer.foreachBatch(batch_writer(out_dir, shape)).start()


def read_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_snapshot(spark, out_dir).select("stage", "stage_order", "count")


# Spend upserts


def start_spend_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge arriving purchase batches into per-card totals without recomputing history.

    The streaming aggregate's state store holds the running totals per card; each batch
    writes only the cards it changed (update mode) into a changelog. Identical purchase
    rows are separate purchases and all count; no purchase file is read twice.
    """
    purchases = read_purchase_stream(spark, source_dir, max_files_per_trigger)
    totals = purchases.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spend"), F.count("amount").alias("num_transactions")
    )

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "customer_id",
            F.coalesce("total_spend", F.lit(0).cast("decimal(22,2)")).alias("total_spend"),
            "num_transactions",
        )

    writer = _start(totals, "update", checkpoint_dir, available_now, processing_time)
    return writer.foreachBatch(batch_writer(out_dir, shape, ["customer_id"])).start()


def read_spend_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, out_dir, ["customer_id"]).select(
        "customer_id", "total_spend", "num_transactions"
    )
