"""Materialised marts: the dashboard's derived tables computed once and stored by name.

Each run writes every mart into its own run folder, ``<root>/<mart>/run=<run_id>``, and
only after all of them are written records the run in ``<root>/_runs/run=<run_id>``.
Readers resolve a mart through the newest recorded run, so:

* a rerun replaces each table whole (readers move to the new run in one step);
* a run that fails part-way records nothing, and readers keep the last good run.

Runs never delete earlier run folders; dropping old runs is a retention decision for the
table owner. Later marts are computed from the marts already written in the same run
(the journey from the stored clean dimensions, the reports from the stored journey), so
every plan starts from a short, written lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.operators import cleaning, funnel, journey, kpis, performance, revenue, spend
from loyalflow.session import work_dir
from loyalflow.sources.tables import load_tables

MARTS = (
    "clean_customers",
    "clean_offers",
    "build_journey",
    "customer_spend_summary",
    "weekly_revenue",
    "offer_type_performance",
    "offer_performance",
    "channel_performance",
    "funnel",
    "global_kpis",
)

RUNS = "_runs"


def new_run_id() -> str:
    """Sortable run id: UTC time, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _mart_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest run recorded as complete under ``root`` (None before the first run)."""
    try:
        runs = spark.read.json(f"{root.rstrip('/')}/{RUNS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = runs.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def read_mart(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """A mart of the newest complete run (or of ``run_id``)."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no complete mart run under {root}")
    return spark.read.parquet(_mart_path(root, name, run_id))


def write_marts(spark: SparkSession, path: str, root: str, run_id: str | None = None) -> DataFrame:
    """Compute and store the ten marts from the base tables under ``path``.

    Returns (mart, rows) for this run, read from its run record.
    """
    run_id = run_id or new_run_id()
    tables = load_tables(spark, path)
    counts: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        target = _mart_path(root, name, run_id)
        df.write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target)
        counts[name] = stored.count()
        return stored

    customers = store("clean_customers", cleaning.clean_customers(tables.members))
    offers = store("clean_offers", cleaning.clean_offers(tables.promotions))
    journey_mart = store("build_journey", journey.build_journey(tables.deliveries, customers, offers))
    summary = store("customer_spend_summary", spend.customer_spend_summary(customers, tables.purchases))
    store("weekly_revenue", revenue.weekly_revenue(tables.purchases))
    store("offer_type_performance", performance.offer_type_performance(journey_mart))
    store("offer_performance", performance.offer_performance(journey_mart))
    store("channel_performance", performance.channel_performance(journey_mart))
    store("funnel", funnel.funnel(journey_mart, tables.purchases))
    store("global_kpis", kpis.global_kpis(customers, journey_mart, tables.purchases, summary))

    record = spark.createDataFrame(
        [(run_id, name, counts[name]) for name in MARTS], "run_id string, mart string, rows long"
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{RUNS}/run={run_id}")
    return spark.read.json(f"{root.rstrip('/')}/{RUNS}/run={run_id}").select(
        "mart", F.col("rows").cast("long").alias("rows")
    )


def materialize_marts(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Write the marts under ``root`` (a new folder under the shared checkpoint folder when
    not given) and return (mart, rows) of the run."""
    return write_marts(spark, path, root or work_dir(spark, "marts"))
