"""Every report and job against an independent DuckDB statement of its result.

Runs on the smallest data folder and on the folder of odd rows (NULLs,
repeated rows, repeated keys).
"""

import os

import pytest

from payscope.plans import (
    audits,
    by_segment,
    campaigns,
    cohort_reports,
    mix,
    overview,
    pipelines,
    promotions,
    purchases,
    segment_history,
    segment_reports,
    segment_sales,
    segment_table,
)
from payscope.streaming import jobs as streams
from payscope.streaming import sessions as stream_sessions
from tests import oracle

CASES = {
    "stack_payment_periods": (segment_table.stack_payment_periods_job, segment_table.STACK_PAYMENT_PERIODS_SQL),
    "stack_payment_periods_distinct": (
        segment_table.stack_payment_periods_distinct_job, segment_table.STACK_PAYMENT_PERIODS_DISTINCT_SQL),
    "enrich_payments": (segment_table.enrich_payments_job, segment_table.ENRICH_PAYMENTS_SQL),
    "segment_payments": (segment_table.segment_payments_job, segment_table.SEGMENT_PAYMENTS_SQL),
    "rfm_metrics": (segment_table.rfm_metrics_job, segment_table.RFM_METRICS_SQL),
    "rfm_metrics_sub_category": (segment_table.rfm_metrics_sub_category_job, segment_table.RFM_METRICS_SUB_CATEGORY_SQL),
    "rfm_ranks": (segment_table.rfm_ranks_job, segment_table.RFM_RANKS_SQL),
    "rfm_tiers": (segment_table.rfm_tiers_job, segment_table.RFM_TIERS_SQL),
    "rfm_scores": (segment_table.rfm_scores_job, segment_table.RFM_SCORES_SQL),
    "rfm_segments": (segment_table.rfm_segments_job, segment_table.RFM_SEGMENTS_SQL),
    "build_segment_table": (segment_table.build_segment_table_job, segment_table.BUILD_SEGMENT_TABLE_SQL),
    "segment_distribution": (segment_reports.segment_distribution_job, segment_reports.SEGMENT_DISTRIBUTION_SQL),
    "segment_revenue": (segment_reports.segment_revenue_job, segment_reports.SEGMENT_REVENUE_SQL),
    "rfm_score_distribution": (segment_reports.rfm_score_distribution_job, segment_reports.RFM_SCORE_DISTRIBUTION_SQL),
    "segment_profile": (segment_reports.segment_profile_job, segment_reports.SEGMENT_PROFILE_SQL),
    "rfm_tier_cuts": (segment_reports.rfm_tier_cuts_job, segment_reports.RFM_TIER_CUTS_SQL),
    "inactivity_by_segment": (segment_reports.inactivity_by_segment_job, segment_reports.INACTIVITY_BY_SEGMENT_SQL),
    "top_customers_by_monetary": (
        segment_reports.top_customers_by_monetary_job, segment_reports.TOP_CUSTOMERS_BY_MONETARY_SQL),
    "segment_migration": (segment_reports.segment_migration_job, segment_reports.SEGMENT_MIGRATION_SQL),
    "segment_migration_matrix": (
        segment_reports.segment_migration_matrix_job, segment_reports.SEGMENT_MIGRATION_MATRIX_SQL),
    "export_segment_members": (segment_reports.export_segment_members_job, segment_reports.EXPORT_SEGMENT_MEMBERS_SQL),
    "promotion_share_by_customer": (
        promotions.promotion_share_by_customer_job, promotions.PROMOTION_SHARE_BY_CUSTOMER_SQL),
    "promotion_share": (promotions.promotion_share_job, promotions.PROMOTION_SHARE_SQL),
    "favorite_weekday": (purchases.favorite_weekday_job, purchases.FAVORITE_WEEKDAY_SQL),
    "category_mix": (mix.category_mix_job, mix.CATEGORY_MIX_SQL),
    "purchase_interval_distribution": (
        purchases.purchase_interval_distribution_job, purchases.PURCHASE_INTERVAL_DISTRIBUTION_SQL),
    "product_group_mix": (mix.product_group_mix_job, mix.PRODUCT_GROUP_MIX_SQL),
    "cohort_retention": (cohort_reports.cohort_retention_job, cohort_reports.COHORT_RETENTION_SQL),
    "hourly_orders": (mix.hourly_orders_job, mix.HOURLY_ORDERS_SQL),
    "sub_category_mix": (mix.sub_category_mix_job, mix.SUB_CATEGORY_MIX_SQL),
    "payment_method_mix": (mix.payment_method_mix_job, mix.PAYMENT_METHOD_MIX_SQL),
    "first_purchase_mix": (purchases.first_purchase_mix_job, purchases.FIRST_PURCHASE_MIX_SQL),
    "purchase_age_buckets": (purchases.purchase_age_buckets_job, purchases.PURCHASE_AGE_BUCKETS_SQL),
    "last_purchase_age_buckets": (purchases.last_purchase_age_buckets_job, purchases.LAST_PURCHASE_AGE_BUCKETS_SQL),
    "last_purchase_top": (purchases.last_purchase_top_job, purchases.LAST_PURCHASE_TOP_SQL),
    "payment_status_by_channel": (mix.payment_status_by_channel_job, mix.PAYMENT_STATUS_BY_CHANNEL_SQL),
    "failure_reasons": (mix.failure_reasons_job, mix.FAILURE_REASONS_SQL),
    "cohort_retention_vs_peak": (
        cohort_reports.cohort_retention_vs_peak_job, cohort_reports.COHORT_RETENTION_VS_PEAK_SQL),
    "cohort_channel_mix": (cohort_reports.cohort_channel_mix_job, cohort_reports.COHORT_CHANNEL_MIX_SQL),
    "spend_summary": (promotions.spend_summary_job, promotions.SPEND_SUMMARY_SQL),
    "promotion_order_totals": (promotions.promotion_order_totals_job, promotions.PROMOTION_ORDER_TOTALS_SQL),
    "promotion_revenue_split": (promotions.promotion_revenue_split_job, promotions.PROMOTION_REVENUE_SPLIT_SQL),
    "monthly_sub_category_pivot": (mix.monthly_sub_category_pivot_job, mix.MONTHLY_SUB_CATEGORY_PIVOT_SQL),
    "monthly_revenue": (overview.monthly_revenue_job, overview.MONTHLY_REVENUE_SQL),
    "payment_success_rate_by_method": (
        overview.payment_success_rate_by_method_job, overview.PAYMENT_SUCCESS_RATE_BY_METHOD_SQL),
    "weekday_hour_orders": (overview.weekday_hour_orders_job, overview.WEEKDAY_HOUR_ORDERS_SQL),
    "promotion_performance": (overview.promotion_performance_job, overview.PROMOTION_PERFORMANCE_SQL),
    "channel_mix_by_month": (overview.channel_mix_by_month_job, overview.CHANNEL_MIX_BY_MONTH_SQL),
    "order_attempt_outcomes": (overview.order_attempt_outcomes_job, overview.ORDER_ATTEMPT_OUTCOMES_SQL),
    "payment_sessions": (overview.payment_sessions_job, overview.PAYMENT_SESSIONS_SQL),
    "cohort_retention_all": (cohort_reports.cohort_retention_all_job, cohort_reports.COHORT_RETENTION_ALL_SQL),
    "cohort_revenue": (cohort_reports.cohort_revenue_job, cohort_reports.COHORT_REVENUE_SQL),
    "new_customers_by_month": (cohort_reports.new_customers_by_month_job, cohort_reports.NEW_CUSTOMERS_BY_MONTH_SQL),
    "cohort_retention_by_segment": (
        cohort_reports.cohort_retention_by_segment_job, cohort_reports.COHORT_RETENTION_BY_SEGMENT_SQL),
    "customer_purchase_intervals": (
        purchases.customer_purchase_intervals_job, purchases.CUSTOMER_PURCHASE_INTERVALS_SQL),
    "customer_first_last_purchase": (
        purchases.customer_first_last_purchase_job, purchases.CUSTOMER_FIRST_LAST_PURCHASE_SQL),
    "duplicate_payment_audit": (audits.duplicate_payment_audit_job, audits.DUPLICATE_PAYMENT_AUDIT_SQL),
    "unknown_product_audit": (audits.unknown_product_audit_job, audits.UNKNOWN_PRODUCT_AUDIT_SQL),
    "period_boundary_audit": (audits.period_boundary_audit_job, audits.PERIOD_BOUNDARY_AUDIT_SQL),
    "lookup_key_audit": (audits.lookup_key_audit_job, audits.LOOKUP_KEY_AUDIT_SQL),
    "price_anomaly_audit": (audits.price_anomaly_audit_job, audits.PRICE_ANOMALY_AUDIT_SQL),
    "category_mix_by_segment": (by_segment.category_mix_by_segment_job, by_segment.CATEGORY_MIX_BY_SEGMENT_SQL),
    "failure_rate_by_segment": (by_segment.failure_rate_by_segment_job, by_segment.FAILURE_RATE_BY_SEGMENT_SQL),
    "payment_method_mix_by_segment": (
        by_segment.payment_method_mix_by_segment_job, by_segment.PAYMENT_METHOD_MIX_BY_SEGMENT_SQL),
    "customer_metrics_stream": (streams.customer_metrics_stream_job, segment_table.RFM_METRICS_SQL),
    "hourly_orders_stream": (streams.hourly_orders_stream_job, streams.HOURLY_ORDERS_STREAM_SQL),
    "failure_rate_stream": (streams.failure_rate_stream_job, streams.FAILURE_RATE_STREAM_SQL),
    "payment_sessions_stream": (stream_sessions.payment_sessions_stream_job, overview.PAYMENT_SESSIONS_SQL),
    "monthly_segment_snapshots": (
        segment_history.monthly_segment_snapshots_job, segment_history.MONTHLY_SEGMENT_SNAPSHOTS_SQL),
    "segment_migrations": (segment_history.segment_migrations_job, segment_history.SEGMENT_MIGRATIONS_SQL),
    "revenue_bridge": (segment_sales.revenue_bridge_job, segment_sales.REVENUE_BRIDGE_SQL),
    "segment_product_preference": (
        segment_sales.segment_product_preference_job, segment_sales.SEGMENT_PRODUCT_PREFERENCE_SQL),
    "segment_next_month_sales": (segment_sales.segment_next_month_sales_job, segment_sales.SEGMENT_NEXT_MONTH_SALES_SQL),
    "customer_profiles": (campaigns.customer_profiles_job, campaigns.CUSTOMER_PROFILES_SQL),
    "product_offers": (campaigns.product_offers_job, campaigns.PRODUCT_OFFERS_SQL),
    "ingest_payment_history": (pipelines.ingest_payment_history_job, pipelines.INGEST_PAYMENT_HISTORY_SQL),
    "refresh_segment_table": (pipelines.refresh_segment_table_job, segment_table.BUILD_SEGMENT_TABLE_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: oracle.duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, connections, folder, name):
    job, sql = CASES[name]
    df = job(spark, os.path.join(data_root, folder))
    problem = oracle.diff(df, connections[folder], sql)
    assert problem is None, problem
