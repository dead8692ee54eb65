"""Each job against its reference SQL in DuckDB, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from clicktide.plans import behaviour, incremental, landing, layers, metrics, quality, shape, star, streams
from tests.compare import assert_same

CASES = {
    "daily_active_users": (metrics.daily_active_users, metrics.DAILY_ACTIVE_USERS_SQL),
    "hourly_active_users": (metrics.hourly_active_users, metrics.HOURLY_ACTIVE_USERS_SQL),
    "event_type_counts": (metrics.event_type_counts, metrics.EVENT_TYPE_COUNTS_SQL),
    "daily_revenue": (metrics.daily_revenue, metrics.DAILY_REVENUE_SQL),
    "daily_funnel": (metrics.daily_funnel, metrics.DAILY_FUNNEL_SQL),
    "funnel_conversion_rates": (metrics.funnel_conversion_rates, metrics.FUNNEL_CONVERSION_RATES_SQL),
    "event_type_share": (metrics.event_type_share, metrics.EVENT_TYPE_SHARE_SQL),
    "active_users_by_device": (metrics.active_users_by_device, metrics.ACTIVE_USERS_BY_DEVICE_SQL),
    "late_arrival_report": (metrics.late_arrival_report, metrics.LATE_ARRIVAL_REPORT_SQL),
    "compute_daily_metrics": (metrics.compute_daily_metrics, metrics.COMPUTE_DAILY_METRICS_SQL),
    "dim_user": (star.dim_user, star.DIM_USER_SQL),
    "dim_device": (star.dim_device, star.DIM_DEVICE_SQL),
    "dim_geo": (star.dim_geo, star.DIM_GEO_SQL),
    "dim_time": (star.dim_time, star.DIM_TIME_SQL),
    "build_star_schema": (star.build_star_schema, star.BUILD_STAR_SCHEMA_SQL),
    "load_events_into_star": (star.load_events_into_star, star.LOAD_EVENTS_INTO_STAR_SQL),
    "parse_event_time": (quality.parse_event_time, quality.PARSE_EVENT_TIME_SQL),
    "quarantine_reasons": (quality.quarantine_reasons, quality.QUARANTINE_REASONS_SQL),
    "events_quarantined": (quality.events_quarantined, quality.EVENTS_QUARANTINED_SQL),
    "dedup_latest": (quality.dedup_latest, quality.DEDUP_LATEST_SQL),
    "quarantine_preview": (quality.quarantine_preview, quality.QUARANTINE_PREVIEW_SQL),
    "bronze_row_accounting": (quality.bronze_row_accounting, quality.BRONZE_ROW_ACCOUNTING_SQL),
    "daily_quality_report": (quality.daily_quality_report, quality.DAILY_QUALITY_REPORT_SQL),
    "duplicate_delivery_report": (quality.duplicate_delivery_report, quality.DUPLICATE_DELIVERY_REPORT_SQL),
    "flatten_events": (shape.flatten_events, shape.FLATTEN_EVENTS_SQL),
    "extract_properties": (shape.extract_properties, shape.EXTRACT_PROPERTIES_SQL),
    "normalize_clean_events": (shape.normalize_clean_events, shape.NORMALIZE_CLEAN_EVENTS_SQL),
    "cleanse_bronze_to_silver": (layers.cleanse_bronze_to_silver, layers.CLEANSE_BRONZE_TO_SILVER_SQL),
    "silver_layer_job": (layers.silver_layer_job, layers.SILVER_LAYER_JOB_SQL),
    "run_all_layers": (layers.run_all_layers, layers.RUN_ALL_LAYERS_SQL),
    "landing_file_health": (landing.landing_file_health, landing.LANDING_FILE_HEALTH_SQL),
    "schema_drift_report": (landing.schema_drift_report, landing.SCHEMA_DRIFT_REPORT_SQL),
    "export_events_to_landing": (landing.export_events_to_landing, landing.EXPORT_EVENTS_TO_LANDING_SQL),
    "session_summary": (behaviour.session_summary, behaviour.SESSION_SUMMARY_SQL),
    "sessionize_by_inactivity": (behaviour.sessionize_by_inactivity, behaviour.SESSIONIZE_BY_INACTIVITY_SQL),
    "sessionize_by_count": (behaviour.sessionize_by_count, behaviour.SESSIONIZE_BY_COUNT_SQL),
    "user_daily_activity": (behaviour.user_daily_activity, behaviour.USER_DAILY_ACTIVITY_SQL),
    "page_transition_counts": (behaviour.page_transition_counts, behaviour.PAGE_TRANSITION_COUNTS_SQL),
    "latest_user_profile": (behaviour.latest_user_profile, behaviour.LATEST_USER_PROFILE_SQL),
    "user_plan_history": (behaviour.user_plan_history, behaviour.USER_PLAN_HISTORY_SQL),
    "new_vs_returning_users": (behaviour.new_vs_returning_users, behaviour.NEW_VS_RETURNING_USERS_SQL),
    "retention_by_first_seen": (behaviour.retention_by_first_seen, behaviour.RETENTION_BY_FIRST_SEEN_SQL),
    "rolling_7day_active_users": (behaviour.rolling_7day_active_users, behaviour.ROLLING_7DAY_ACTIVE_USERS_SQL),
    "ordered_user_funnel": (behaviour.ordered_user_funnel, behaviour.ORDERED_USER_FUNNEL_SQL),
    "revenue_by_product": (behaviour.revenue_by_product, behaviour.REVENUE_BY_PRODUCT_SQL),
    "top_products_by_revenue": (behaviour.top_products_by_revenue, behaviour.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_search_queries": (behaviour.top_search_queries, behaviour.TOP_SEARCH_QUERIES_SQL),
    "video_play_stats": (behaviour.video_play_stats, behaviour.VIDEO_PLAY_STATS_SQL),
    "revenue_by_country_device": (behaviour.revenue_by_country_device, behaviour.REVENUE_BY_COUNTRY_DEVICE_SQL),
    "plan_revenue_split": (behaviour.plan_revenue_split, behaviour.PLAN_REVENUE_SPLIT_SQL),
    "referral_attribution": (behaviour.referral_attribution, behaviour.REFERRAL_ATTRIBUTION_SQL),
    "hourly_volume_outliers": (behaviour.hourly_volume_outliers, behaviour.HOURLY_VOLUME_OUTLIERS_SQL),
    "upsert_new_bronze_into_clean": (incremental.upsert_new_bronze_into_clean, incremental.UPSERT_NEW_BRONZE_INTO_CLEAN_SQL),
    "backfill_late_dates": (incremental.backfill_late_dates, incremental.BACKFILL_LATE_DATES_SQL),
    "stream_dedup_clean": (streams.stream_dedup_clean, streams.STREAM_DEDUP_CLEAN_SQL),
    "stream_hourly_active_users": (streams.stream_hourly_active_users, streams.STREAM_HOURLY_ACTIVE_USERS_SQL),
    "stream_event_type_windows": (streams.stream_event_type_windows, streams.STREAM_EVENT_TYPE_WINDOWS_SQL),
    "stream_quarantine_monitor": (streams.stream_quarantine_monitor, streams.STREAM_QUARANTINE_MONITOR_SQL),
    "stream_session_windows": (streams.stream_session_windows, streams.STREAM_SESSION_WINDOWS_SQL),
    "active_users_by_country": (behaviour.active_users_by_country, behaviour.ACTIVE_USERS_BY_COUNTRY_SQL),
    "session_length_distribution": (behaviour.session_length_distribution, behaviour.SESSION_LENGTH_DISTRIBUTION_SQL),
    "search_revenue_attribution": (behaviour.search_revenue_attribution, behaviour.SEARCH_REVENUE_ATTRIBUTION_SQL),
    "crawler_burst_report": (behaviour.crawler_burst_report, behaviour.CRAWLER_BURST_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0
