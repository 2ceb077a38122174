"""Keeping the marts current as delivery and purchase files arrive, without reading old files.

Counts and sums of offers, weeks and cards add up, so what a refresh has stored stands for all
files read before. A refresh reads the files that no finished refresh has read, adds their
counts and sums to the stored ones, and derives rates, spend segments and KPIs anew. The journey
has a row per delivery; each refresh stores the rows of its own files beside the earlier ones.

A refresh writes into folders of its own and ends with a manifest: the files read so far, and
the folders that make up each mart. Readers use the newest manifest. A refresh that fails leaves
none, so the last good marts stay readable, and the next refresh reads the same files again.
Refreshes of one folder must not run at the same time. Members and promotions are read by the
first refresh only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.operators import cleaning, funnel, journey, kpis, performance, revenue, spend
from loyalflow.plans.marts import new_run_id
from loyalflow.sources.tables import list_files, load_tables, read_files

MANIFESTS = "_manifests"
FEEDS = ("deliveries", "purchases")
#: Spend of every card, clean customer or not; kept for later refreshes.
CARDS = "card_totals"
#: Reports with few rows, and the column that names each row.
REPORT_KEYS = {
    "weekly_revenue": "week",
    "offer_type_performance": "offer_type",
    "offer_performance": "offer_id",
    "channel_performance": "channel",
    "funnel": "stage",
    "global_kpis": None,
}


def read_manifest(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Files by feed and folders by mart, as the newest finished refresh left them."""
    try:
        rows = spark.read.schema("run_id string, name string, place string").json(f"{root.rstrip('/')}/{MANIFESTS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = rows.agg(F.max("run_id")).first()[0]
    found = rows.where(F.col("run_id") == newest).groupBy("name").agg(F.sort_array(F.collect_list("place")).alias("places"))
    return {row["name"]: row["places"] for row in found.collect()}


def read_refreshed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart as the newest finished refresh left it."""
    places = read_manifest(spark, root).get(name)
    if not places:
        raise FileNotFoundError(f"no finished refresh has stored {name} under {root}")
    return spark.read.parquet(*places)


def _added(before: DataFrame | None, new: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Counts and sums of both tables by key, in the types of the new one."""
    if before is None:
        return new
    kinds = dict(new.dtypes)
    both = before.select(*keys, *sums).unionByName(new.select(*keys, *sums))
    return both.groupBy(*keys).agg(*(F.sum(name).cast(kinds[name]).alias(name) for name in sums))


def refresh_marts(spark: SparkSession, path: str, root: str) -> list[str]:
    """Bring the ten marts under ``root`` up to date with the tables under ``path``.

    Returns the files that were read. Without new files nothing changes, except that the first
    refresh always stores the marts. The marts equal those of a full run over all files.
    """
    manifest = read_manifest(spark, root)
    files = {name: list_files(spark, path, name) for name in FEEDS}
    new = {name: sorted(set(files[name]) - set(manifest.get(name, []))) for name in FEEDS}
    if manifest and not any(new.values()):
        return []
    run_id = new_run_id()
    places: dict[str, list[str]] = {}

    def store(name: str, table: DataFrame) -> DataFrame:
        places[name] = [f"{root.rstrip('/')}/{name}/run={run_id}"]
        table.write.parquet(places[name][0])
        return spark.read.parquet(places[name][0])

    def before(name: str) -> DataFrame | None:
        return spark.read.parquet(*manifest[name]) if manifest else None

    def dimension(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not manifest:
            return store(name, build())
        places[name] = manifest[name]
        return before(name)

    tables = load_tables(spark, path)
    customers = dimension("clean_customers", lambda: cleaning.clean_customers(tables.members))
    offers = dimension("clean_offers", lambda: cleaning.clean_offers(tables.promotions))
    sent = store("build_journey", journey.build_journey(read_files(spark, "deliveries", new["deliveries"]), customers, offers))
    places["build_journey"] += manifest.get("build_journey", [])
    purchases = read_files(spark, "purchases", new["purchases"])

    counts = ["received", "viewed", "completed"]
    cards = _added(before(CARDS), spend.spend_totals(purchases), ["customer_id"], ["total_spend", "num_transactions", "purchase_rows"])
    cards = store(CARDS, cards)
    customer_spend = spend.attach_spend(customers, cards)
    summary = spend.spend_segments(customer_spend, spend.spend_cutpoints(customer_spend)).select(*spend.SUMMARY_COLUMNS)
    summary = store("customer_spend_summary", summary)
    store("weekly_revenue", _added(before("weekly_revenue"), revenue.weekly_revenue(purchases), ["week"], ["revenue"]).orderBy("week"))
    for name, report, keys in (
        ("offer_type_performance", performance.offer_type_performance, ["offer_type"]),
        ("offer_performance", performance.offer_performance, ["offer_id", "offer_type"]),
    ):
        store(name, performance.with_rates(_added(before(name), report(sent), keys, counts)).select(*keys, *counts, "view_rate", "completion_rate"))
    channels = _added(before("channel_performance"), performance.channel_performance(sent), ["channel"], ["offers_sent", "completions"])
    store("channel_performance", performance.with_channel_rate(channels))
    stages = store("funnel", _added(before("funnel"), funnel.funnel(sent, purchases), ["stage", "stage_order"], ["count"]))

    stage = lambda order: F.max(F.when(F.col("stage_order") == order, F.col("count")))
    totals = stages.agg(stage(1).alias("rows"), stage(2).alias("viewed"), stage(3).alias("completed"), stage(4).alias("total_transactions"))
    money = cards.agg(F.sum("total_spend").cast("double").alias("total_revenue"), F.sum("num_transactions").alias("amounts"))
    people = summary.agg(F.count(F.lit(1)).alias("total_customers"), F.count_distinct(F.when(F.col("total_spend") > 0, F.col("customer_id"))).alias("active_customers"))
    store("global_kpis", kpis.kpi_record(totals.crossJoin(money).crossJoin(people)))

    listed = [(run_id, name, place) for name, found in {**files, **places}.items() for place in found]
    record = spark.createDataFrame(listed, "run_id string, name string, place string")
    record.coalesce(1).write.json(f"{root.rstrip('/')}/{MANIFESTS}/run={run_id}")
    return [file for name in FEEDS for file in new[name]]


def report_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every number of the small reports as a row: mart, item (the row's key), measure, value."""
    figures = None
    for mart, key in REPORT_KEYS.items():
        table = read_refreshed(spark, root, mart)
        numbers = [name for name, kind in table.dtypes if name != key and (kind in ("int", "bigint", "double") or kind.startswith("decimal"))]
        item = F.col(key).cast("string") if key else F.lit("all")
        each = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in numbers)))
        part = table.select(F.lit(mart).alias("mart"), item.alias("item"), each.alias("x")).select("mart", "item", "x.measure", "x.value")
        figures = part if figures is None else figures.union(part)
    return figures
