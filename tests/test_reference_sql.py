"""Every report against its DuckDB reference SQL, on the smallest data set and on the
table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from loyalflow.operators import (
    attribution,
    cleaning,
    cohort,
    cube,
    events,
    funnel,
    insights,
    journey,
    kpis,
    performance,
    profiles,
    quality,
    retention,
    revenue,
    rfm,
    spend,
)
from loyalflow.plans import jobs
from loyalflow.sources import tables
from oracle import compare

REFERENCE_SQL = [
    ("ordered_offer_journey", attribution.ORDERED_OFFER_JOURNEY_SQL),
    ("offer_response_time", attribution.OFFER_RESPONSE_TIME_SQL),
    ("completion_time_curve", attribution.COMPLETION_TIME_CURVE_SQL),
    ("revenue_attribution", attribution.REVENUE_ATTRIBUTION_SQL),
    ("campaign_roi", attribution.CAMPAIGN_ROI_SQL),
    ("purchase_retention", retention.PURCHASE_RETENTION_SQL),
    ("completion_by_income_band", profiles.COMPLETION_BY_INCOME_BAND_SQL),
    ("weekly_revenue_by_segment", spend.WEEKLY_REVENUE_BY_SEGMENT_SQL),
    ("load_base_tables", tables.LOAD_BASE_TABLES_SQL),
    ("clean_customers", cleaning.CLEAN_CUSTOMERS_SQL),
    ("clean_offers", cleaning.CLEAN_OFFERS_SQL),
    ("split_event_log", events.SPLIT_EVENT_LOG_SQL),
    ("build_journey", journey.BUILD_JOURNEY_SQL),
    ("build_journey_from_events", journey.BUILD_JOURNEY_FROM_EVENTS_SQL),
    ("customer_spend_summary", spend.CUSTOMER_SPEND_SUMMARY_SQL),
    ("raw_to_kpis", kpis.RAW_TO_KPIS_SQL),
    ("filter_cohort", cohort.FILTER_COHORT_SQL),
    ("cohort_transactions", cohort.COHORT_TRANSACTIONS_SQL),
    ("cohort_customers", cohort.COHORT_CUSTOMERS_SQL),
    ("cohort_kpis", cohort.COHORT_KPIS_SQL),
    ("cohort_funnel", cohort.COHORT_FUNNEL_SQL),
    ("cohort_funnel_conversion", cohort.COHORT_FUNNEL_CONVERSION_SQL),
    ("offer_type_report", performance.OFFER_TYPE_REPORT_SQL),
    ("cohort_offer_mix", performance.COHORT_OFFER_MIX_SQL),
    ("age_profile", profiles.AGE_PROFILE_SQL),
    ("gender_profile", profiles.GENDER_PROFILE_SQL),
    ("income_profile", profiles.INCOME_PROFILE_SQL),
    ("income_spend_points", profiles.INCOME_SPEND_POINTS_SQL),
    ("cohort_offer_type_performance", performance.COHORT_OFFER_TYPE_PERFORMANCE_SQL),
    ("active_customers", spend.ACTIVE_CUSTOMERS_SQL),
    ("dormant_customers", spend.DORMANT_CUSTOMERS_SQL),
    ("dormant_count", spend.DORMANT_COUNT_SQL),
    ("spend_cutpoints", spend.SPEND_CUTPOINTS_SQL),
    ("segment_revenue", spend.SEGMENT_REVENUE_SQL),
    ("rfm_segments", rfm.RFM_SEGMENTS_SQL),
    ("rfm_segment_revenue", rfm.RFM_SEGMENT_REVENUE_SQL),
    ("low_income_completion", performance.LOW_INCOME_COMPLETION_SQL),
    ("largest_age_cohort", profiles.LARGEST_AGE_COHORT_SQL),
    ("campaign_weeks", events.CAMPAIGN_WEEKS_SQL),
    ("weekly_revenue_from_events", revenue.WEEKLY_REVENUE_FROM_EVENTS_SQL),
    ("rolling_revenue_from_events", revenue.ROLLING_REVENUE_FROM_EVENTS_SQL),
    ("offer_type_performance_from_events", performance.OFFER_TYPE_PERFORMANCE_FROM_EVENTS_SQL),
    ("channel_performance_from_events", performance.CHANNEL_PERFORMANCE_FROM_EVENTS_SQL),
    ("funnel_from_events", funnel.FUNNEL_FROM_EVENTS_SQL),
    ("journey_orphan_report", quality.JOURNEY_ORPHAN_REPORT_SQL),
    ("raw_profile_quality_report", quality.RAW_PROFILE_QUALITY_REPORT_SQL),
    ("event_log_quality_report", quality.EVENT_LOG_QUALITY_REPORT_SQL),
    ("weekly_revenue", revenue.WEEKLY_REVENUE_SQL),
    ("revenue_trend", revenue.REVENUE_TREND_SQL),
    ("best_offer_type", insights.BEST_OFFER_TYPE_SQL),
    ("worst_offer_type", insights.WORST_OFFER_TYPE_SQL),
    ("best_channel", insights.BEST_CHANNEL_SQL),
    ("top_segment", insights.TOP_SEGMENT_SQL),
    ("insights", insights.INSIGHTS_SQL),
    ("filter_domains", cohort.FILTER_DOMAINS_SQL),
    ("cohort_cube", cube.COHORT_CUBE_SQL),
    ("offer_type_performance", performance.OFFER_TYPE_PERFORMANCE_SQL),
    ("offer_performance", performance.OFFER_PERFORMANCE_SQL),
    ("channel_performance", performance.CHANNEL_PERFORMANCE_SQL),
    ("funnel", funnel.FUNNEL_SQL),
    ("funnel_conversion", funnel.FUNNEL_CONVERSION_SQL),
    ("global_kpis", kpis.GLOBAL_KPIS_SQL),
    ("offer_mix_share", performance.OFFER_MIX_SHARE_SQL),
    ("channel_mix_share", performance.CHANNEL_MIX_SHARE_SQL),
    ("gender_share", profiles.GENDER_SHARE_SQL),
    ("view_completion_gap", kpis.VIEW_COMPLETION_GAP_SQL),
    ("segment_offer_response", profiles.SEGMENT_OFFER_RESPONSE_SQL),
    ("completion_by_tenure", profiles.COMPLETION_BY_TENURE_SQL),
]

# The reports that read the dirtiest inputs directly: run again on the copy with NULLs,
# repeated rows and repeated keys.
ODD_CASES = {
    "clean_customers",
    "clean_offers",
    "split_event_log",
    "build_journey",
    "build_journey_from_events",
    "customer_spend_summary",
    "cohort_kpis",
    "cohort_cube",
    "rfm_segments",
    "raw_profile_quality_report",
    "event_log_quality_report",
    "journey_orphan_report",
    "channel_performance",
    "global_kpis",
    "raw_to_kpis",
    "filter_domains",
    "segment_offer_response",
}


@pytest.mark.parametrize("name, sql", REFERENCE_SQL, ids=[n for n, _ in REFERENCE_SQL])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert compare(getattr(jobs, name)(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("name, sql", [c for c in REFERENCE_SQL if c[0] in ODD_CASES], ids=sorted(ODD_CASES, key=[n for n, _ in REFERENCE_SQL].index))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert compare(getattr(jobs, name)(spark, odd), odd, sql) == []
