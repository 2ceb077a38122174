"""Runnable reports: each function reads the stored base tables under ``path`` and returns
the report as a DataFrame. Parameters default to the campaign's values.

Reports are lazy, except that spend segments and RFM measures are computed first where a
report needs them, and that table-producing jobs write their table.

Every job takes ``(spark, path)`` first, so a scheduler can call any of them the same way;
cohort reports take a ``Cohort`` selection as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyalflow.operators import (
    attribution,
    audiences,
    cleaning,
    cohort as cohort_ops,
    cube,
    funnel as funnel_ops,
    groups,
    history,
    insights as insight_ops,
    journey as journey_ops,
    kpis,
    models,
    paths,
    performance,
    profiles,
    quality,
    retention,
    revenue,
    rfm,
    sketches,
    spend,
    targeting,
    uplift,
)
from loyalflow.operators.cohort import DEFAULT_COHORT, Cohort
from loyalflow.plans.catalog import Catalog
from loyalflow.session import work_dir
from loyalflow.sources.tables import load_tables, table_row_counts


def _catalog(spark: SparkSession, path: str) -> Catalog:
    return Catalog.load(spark, path)


def _cohort_rows(c: Catalog, cohort: Cohort) -> DataFrame:
    return cohort_ops.filter_cohort(c.journey, cohort)


def _store(spark: SparkSession, df: DataFrame, name: str, out: str | None, partition_by: str | None = None) -> DataFrame:
    """Write a table-producing job's result to ``out`` (default: a new folder under the
    shared checkpoint folder) and return the stored table."""
    target = out or work_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return spark.read.parquet(target).select(*df.columns)


# Sources and cleaning


def load_base_tables(spark: SparkSession, path: str) -> DataFrame:
    tables = load_tables(spark, path)
    tables.register_views()
    return table_row_counts(tables)


def clean_customers(spark: SparkSession, path: str, as_of: str = "2025-09-21", out: str | None = None) -> DataFrame:
    """Write and return the clean customer table."""
    return _store(spark, cleaning.clean_customers(load_tables(spark, path).members, as_of), "clean_customers", out)


def clean_offers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return the clean offer table."""
    return _store(spark, cleaning.clean_offers(load_tables(spark, path).promotions), "clean_offers", out)


def build_journey(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return the journey table."""
    return _store(spark, _catalog(spark, path).journey, "build_journey", out)


def split_event_log(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Parse and deduplicate the log and store it partitioned by kind: the folders
    ``kind=received``, ``kind=viewed``, ``kind=completed`` and ``kind=transaction`` are the
    four per-kind outputs; events of no known kind land in none of them. Returns the whole
    parsed log as stored."""
    return _store(spark, _catalog(spark, path).events, "split_event_log", out, partition_by="kind")


def build_journey_from_events(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return the journey table built from the event log."""
    return _store(spark, _catalog(spark, path).journey_from_events, "build_journey_from_events", out)


def customer_spend_summary(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return the customer spend table."""
    return _store(spark, _catalog(spark, path).summary, "customer_spend_summary", out)


def campaign_weeks(spark: SparkSession, path: str) -> DataFrame:
    return _catalog(spark, path).event_weeks


# Whole-journey performance


def offer_type_performance(spark: SparkSession, path: str) -> DataFrame:
    return performance.offer_type_performance(_catalog(spark, path).offer_journey)


def offer_performance(spark: SparkSession, path: str) -> DataFrame:
    return performance.offer_performance(_catalog(spark, path).offer_journey)


def channel_performance(spark: SparkSession, path: str) -> DataFrame:
    return performance.channel_performance(_catalog(spark, path).offer_journey)


def offer_mix_share(spark: SparkSession, path: str) -> DataFrame:
    return performance.offer_mix_share(offer_type_performance(spark, path))


def channel_mix_share(spark: SparkSession, path: str) -> DataFrame:
    return performance.channel_mix_share(channel_performance(spark, path))


def funnel(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return funnel_ops.funnel(c.offer_journey, c.tables.purchases)


def funnel_conversion(spark: SparkSession, path: str) -> DataFrame:
    return funnel_ops.funnel_conversion(funnel(spark, path))


def global_kpis(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return kpis.global_kpis(c.customers, c.offer_journey, c.tables.purchases, c.spend)


def view_completion_gap(spark: SparkSession, path: str) -> DataFrame:
    return kpis.view_completion_gap(global_kpis(spark, path))


def low_income_completion(spark: SparkSession, path: str, threshold: float = 60_000) -> DataFrame:
    return performance.low_income_completion(_catalog(spark, path).journey, threshold)


def approx_reach_by_offer_type(spark: SparkSession, path: str, rsd: float = 0.01) -> DataFrame:
    return sketches.approx_reach_by_offer_type(_catalog(spark, path).offer_journey, rsd)


# Cohort reports


def filter_cohort(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return _cohort_rows(_catalog(spark, path), cohort)


def cohort_transactions(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    c = _catalog(spark, path)
    return cohort_ops.cohort_transactions(c.tables.purchases, _cohort_rows(c, cohort))


def cohort_customers(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    c = _catalog(spark, path)
    return cohort_ops.cohort_customers(c.summary, _cohort_rows(c, cohort))


def cohort_kpis(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    c = _catalog(spark, path)
    return cohort_ops.cohort_kpis(_cohort_rows(c, cohort), c.tables.purchases, c.customers)


def cohort_funnel(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    c = _catalog(spark, path)
    return cohort_ops.cohort_funnel(_cohort_rows(c, cohort), c.tables.purchases)


def cohort_funnel_conversion(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return funnel_ops.funnel_conversion(cohort_funnel(spark, path, cohort))


def cohort_offer_type_performance(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return performance.offer_type_performance(_cohort_rows(_catalog(spark, path), cohort))


def offer_type_report(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return performance.offer_type_report(_cohort_rows(_catalog(spark, path), cohort))


def cohort_offer_mix(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return performance.offer_mix_share(cohort_offer_type_performance(spark, path, cohort))


def age_profile(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return profiles.age_profile(_cohort_rows(_catalog(spark, path), cohort))


def gender_profile(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return profiles.gender_profile(_cohort_rows(_catalog(spark, path), cohort))


def gender_share(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return profiles.gender_share(gender_profile(spark, path, cohort))


def income_profile(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return profiles.income_profile(_cohort_rows(_catalog(spark, path), cohort))


def income_spend_points(spark: SparkSession, path: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return profiles.income_spend_points(cohort_customers(spark, path, cohort))


def filter_domains(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return cohort_ops.filter_domains(c.offer_journey, c.customers)


def cohort_cube(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    members = c.stored_customers
    return cube.cohort_cube(journey_ops.build_journey(c.tables.deliveries, members, c.offers), c.tables.purchases, members)


# Spend and segments


def spend_cutpoints(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return spend.spend_cutpoints(spend.customer_spend(c.customers, c.tables.purchases))


def approx_spend_cutpoints(spark: SparkSession, path: str, accuracy: int = 10_000) -> DataFrame:
    c = _catalog(spark, path)
    return spend.approx_spend_cutpoints(
        spend.customer_spend(c.customers, c.tables.purchases), accuracy=accuracy
    )


def active_customers(spark: SparkSession, path: str) -> DataFrame:
    return spend.active_customers(_catalog(spark, path).summary)


def dormant_customers(spark: SparkSession, path: str) -> DataFrame:
    return spend.dormant_customers(_catalog(spark, path).spend)


def dormant_count(spark: SparkSession, path: str) -> DataFrame:
    return spend.dormant_count(_catalog(spark, path).spend)


def segment_revenue(spark: SparkSession, path: str) -> DataFrame:
    return spend.segment_revenue(_catalog(spark, path).summary)


def rfm_segments(spark: SparkSession, path: str, as_of: str = "2025-09-21") -> DataFrame:
    c = Catalog.load(spark, path, as_of=as_of)
    return rfm.rfm_scores(c.rfm_measures)


def rfm_segment_revenue(spark: SparkSession, path: str) -> DataFrame:
    return rfm.rfm_segment_revenue(rfm_segments(spark, path))


def largest_age_cohort(spark: SparkSession, path: str, span: int = 2) -> DataFrame:
    return profiles.largest_age_cohort(_catalog(spark, path).customers, span)


# Revenue over time


def weekly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.weekly_revenue(load_tables(spark, path).purchases)


def revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_trend(weekly_revenue(spark, path))


def weekly_revenue_from_events(spark: SparkSession, path: str) -> DataFrame:
    return revenue.weekly_revenue_from_events(_catalog(spark, path).event_weeks)


def rolling_revenue_from_events(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_trend(weekly_revenue_from_events(spark, path).select("week", "revenue"))


# Reports built from the event log


def offer_type_performance_from_events(spark: SparkSession, path: str) -> DataFrame:
    return performance.offer_type_performance(_catalog(spark, path).offer_journey_from_events)


def channel_performance_from_events(spark: SparkSession, path: str) -> DataFrame:
    return performance.channel_performance(_catalog(spark, path).offer_journey_from_events)


def funnel_from_events(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return funnel_ops.funnel_counts(c.offer_journey_from_events, c.event_transactions)


def raw_to_kpis(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Raw profiles, catalog and event log to the headline KPI record, written and returned."""
    c = _catalog(spark, path)
    return _store(spark, kpis.kpis_from_events(c.customers, c.events, c.offer_journey_from_events), "raw_to_kpis", out)


# Quality reports


def journey_orphan_report(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return quality.journey_orphan_report(c.tables.deliveries, c.customers, c.offers)


def raw_profile_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.raw_profile_quality_report(load_tables(spark, path).members)


def event_log_quality_report(
    spark: SparkSession, path: str, origin: str = "2025-03-03", malformed_out: str | None = None
) -> DataFrame:
    """The one-row report; the malformed events are stored alongside for inspection."""
    activity = load_tables(spark, path).activity
    _store(spark, quality.malformed_events(activity), "malformed_events", malformed_out)
    return quality.event_log_quality_report(activity, origin)


# Findings


def best_offer_type(spark: SparkSession, path: str) -> DataFrame:
    return insight_ops.best_offer_type(offer_type_performance(spark, path))


def worst_offer_type(spark: SparkSession, path: str) -> DataFrame:
    return insight_ops.worst_offer_type(offer_type_performance(spark, path))


def best_channel(spark: SparkSession, path: str) -> DataFrame:
    return insight_ops.best_channel(channel_performance(spark, path))


def top_segment(spark: SparkSession, path: str) -> DataFrame:
    return insight_ops.top_segment(segment_revenue(spark, path))


def insights(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return insight_ops.insights(
        performance.offer_type_performance(c.offer_journey),
        performance.channel_performance(c.offer_journey),
        spend.segment_revenue(c.summary),
        kpis.view_completion_gap(kpis.global_kpis(c.customers, c.offer_journey, c.tables.purchases, c.spend)),
        spend.dormant_count(c.spend),
    )


def recommendations(spark: SparkSession, path: str, threshold: float = 60_000, span: int = 2) -> DataFrame:
    c = _catalog(spark, path)
    return insight_ops.recommendations(
        performance.offer_type_performance(c.offer_journey),
        performance.channel_performance(c.offer_journey),
        spend.segment_revenue(c.summary),
        spend.dormant_count(c.spend),
        performance.low_income_completion(c.journey, threshold),
        profiles.largest_age_cohort(c.customers, span),
    )



# Models


def completion_propensity_model(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return models.completion_propensity(c.journey, c.offers)


def completion_model_quality(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return models.completion_model_quality(c.journey, c.offers)


def transaction_conversion_model(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return models.transaction_conversion(c.customers, c.tables.deliveries, c.tables.purchases)


def transaction_model_quality(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return models.transaction_model_quality(c.customers, c.tables.deliveries, c.tables.purchases)


# Targeting reports


def audience_overlap(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write one summary of the customers of each offer; compare all audiences from these."""
    c = _catalog(spark, path)
    summaries = _store(spark, audiences.summarise_audiences(c.tables.deliveries, c.offers), "audience_summaries", out)
    return audiences.audience_overlap(summaries)


def customer_groups(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Divide the customers into five groups and write a profile of each group to ``out``."""
    c = _catalog(spark, path)
    measures = groups.customer_measures(c.summary, c.tables.deliveries)
    measures = _store(spark, measures, "customer_measures", None)
    found = _store(spark, groups.group_customers(measures), "customer_groups", None)
    _store(spark, groups.group_profiles(measures, found), "customer_group_profiles", out)
    return found


def next_best_offer(spark: SparkSession, path: str) -> DataFrame:
    """For every clean customer the offer they are most likely to complete."""
    c = _catalog(spark, path)
    return targeting.next_best_offer(c.stored_customers, c.offers, c.tables.deliveries)


def segment_offer_response(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return profiles.segment_offer_response(c.journey, c.summary)


def completion_by_tenure(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return profiles.completion_by_tenure(c.offer_journey, c.customers)


def completion_by_income_band(spark: SparkSession, path: str) -> DataFrame:
    return profiles.completion_by_income_band(_catalog(spark, path).journey)


def weekly_revenue_by_segment(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return spend.weekly_revenue_by_segment(c.tables.purchases, c.summary)


def purchase_retention(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return retention.purchase_retention(c.tables.purchases, c.customers)


# Offer journeys in time order


def ordered_offer_journey(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return the journey table in which outcomes answer single receipts."""
    c = _catalog(spark, path)
    return _store(spark, attribution.ordered_offer_journey(c.events, c.tables.promotions), "ordered_offer_journey", out)


def offer_response_time(spark: SparkSession, path: str) -> DataFrame:
    return attribution.offer_response_time(ordered_offer_journey(spark, path))


def completion_time_curve(spark: SparkSession, path: str) -> DataFrame:
    return attribution.completion_time_curve(ordered_offer_journey(spark, path), _catalog(spark, path).events)


def frequent_journeys(spark: SparkSession, path: str) -> DataFrame:
    """The sequences of events that at least one percent of the clean customers go through."""
    c = _catalog(spark, path)
    steps = paths.journey_steps(c.events, c.offers, c.stored_customers)
    return paths.frequent_journeys(steps, c.stored_customers.count())


def offer_spend_uplift(spark: SparkSession, path: str) -> DataFrame:
    """Per offer, how much more clean customers spend while it is open than just before."""
    c = _catalog(spark, path)
    spent = uplift.spend_around_receipts(ordered_offer_journey(spark, path), c.events, c.stored_customers, c.origin, c.as_of)
    return uplift.offer_spend_uplift(spent, c.tables.promotions)


def receipt_features(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return a training table of what customers had done before each receipt."""
    features = history.receipt_features(ordered_offer_journey(spark, path), _catalog(spark, path).events)
    return _store(spark, features, "receipt_features", out)


def revenue_attribution(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write and return every transaction with the offer it is credited to."""
    credited = attribution.revenue_attribution(_catalog(spark, path).events, ordered_offer_journey(spark, path))
    return _store(spark, credited, "revenue_attribution", out)


def campaign_roi(spark: SparkSession, path: str) -> DataFrame:
    c = _catalog(spark, path)
    return attribution.campaign_roi(c.tables.promotions, c.events, revenue_attribution(spark, path))
