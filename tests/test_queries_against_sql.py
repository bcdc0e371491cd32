"""Tests that every query with a SQL equivalent matches its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from forecourt.queries import (
    analysis,
    analysis_sql,
    bronze,
    bronze_sql,
    dashboard,
    dashboard_sql,
    feed,
    feed_sql,
    merges,
    merges_sql,
    rebuilds,
    rebuilds_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from forecourt.queries.index import Query
from tests.support import assert_same_rows, run_sql, settings

SQL_BY_QUERY = {
    bronze.land_bronze: bronze_sql.LAND_BRONZE,
    bronze.upload_run_audit: bronze_sql.UPLOAD_RUN_AUDIT,
    bronze.bronze_manifest: bronze_sql.BRONZE_MANIFEST,
    bronze.bronze_compaction: bronze_sql.BRONZE_COMPACTION,
    rebuilds.first_sale_per_vehicle: rebuilds_sql.FIRST_SALE_PER_VEHICLE,
    rebuilds.silver_to_gold: rebuilds_sql.SILVER_TO_GOLD,
    rebuilds.gold_from_legacy_silver: rebuilds_sql.GOLD_FROM_LEGACY_SILVER,
    rebuilds.serving_drift: rebuilds_sql.SERVING_DRIFT,
    rebuilds.publish_gold: rebuilds_sql.PUBLISH_GOLD,
    rebuilds.layer_counts: rebuilds_sql.LAYER_COUNTS,
    rebuilds.export_sale_json: rebuilds_sql.EXPORT_SALE_JSON,
    dashboard.dashboard_report: dashboard_sql.DASHBOARD_REPORT,
    dashboard.gold_fallback: dashboard_sql.GOLD_FALLBACK,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS,
    dashboard.model_rankings: dashboard_sql.MODEL_RANKINGS,
    dashboard.models_by_revenue: dashboard_sql.MODELS_BY_REVENUE,
    dashboard.models_by_units: dashboard_sql.MODELS_BY_UNITS,
    dashboard.daily_revenue: dashboard_sql.DAILY_REVENUE,
    dashboard.sales_by_country: dashboard_sql.SALES_BY_COUNTRY,
    dashboard.gold_preview: dashboard_sql.GOLD_PREVIEW,
    feed.typed_sales: feed_sql.TYPED_SALES,
    feed.valid_sales: feed_sql.VALID_SALES,
    feed.rejected_sales: feed_sql.REJECTED_SALES,
    feed.cleaning_audit: feed_sql.CLEANING_AUDIT,
    feed.cleaning_audit_by_day: feed_sql.CLEANING_AUDIT_BY_DAY,
    feed.model_metrics_from_feed: feed_sql.MODEL_METRICS_FROM_FEED,
    feed.delivery_schema_gate: feed_sql.DELIVERY_SCHEMA_GATE,
    feed.field_profile: feed_sql.FIELD_PROFILE,
    feed.late_arrivals: feed_sql.LATE_ARRIVALS,
    feed.conflicting_vehicle_sales: feed_sql.CONFLICTING_VEHICLE_SALES,
    feed.dedup_revenue_bounds: feed_sql.DEDUP_REVENUE_BOUNDS,
    feed.rejected_sale_followup: feed_sql.REJECTED_SALE_FOLLOWUP,
    feed.vehicle_sale_history: feed_sql.VEHICLE_SALE_HISTORY,
    feed.archive_spent_deliveries: feed_sql.ARCHIVE_SPENT_DELIVERIES,
    silver.read_silver_container: silver_sql.READ_SILVER_CONTAINER,
    silver.silver_container_repair: silver_sql.SILVER_CONTAINER_REPAIR,
    silver.silver_layout_overlap: silver_sql.SILVER_LAYOUT_OVERLAP,
    silver.gold_audit: silver_sql.GOLD_AUDIT,
    silver.report_reconciliation: silver_sql.REPORT_RECONCILIATION,
    silver.reused_sale_ids: silver_sql.REUSED_SALE_IDS,
    silver.vin_spelling_duplicates: silver_sql.VIN_SPELLING_DUPLICATES,
    silver.catalog_check: silver_sql.CATALOG_CHECK,
    silver.price_outliers: silver_sql.PRICE_OUTLIERS,
    merges.bronze_silver_diff: merges_sql.BRONZE_SILVER_DIFF,
    merges.silver_upsert: merges_sql.SILVER_UPSERT,
    merges.gold_incremental_update: merges_sql.GOLD_INCREMENTAL_UPDATE,
    merges.daily_revenue_backfill: merges_sql.DAILY_REVENUE_BACKFILL,
    analysis.revenue_by_currency: analysis_sql.REVENUE_BY_CURRENCY,
    analysis.model_country_totals: analysis_sql.MODEL_COUNTRY_TOTALS,
    analysis.top_models_per_country: analysis_sql.TOP_MODELS_PER_COUNTRY,
    analysis.daily_revenue_trend: analysis_sql.DAILY_REVENUE_TREND,
    analysis.monthly_model_metrics: analysis_sql.MONTHLY_MODEL_METRICS,
    analysis.electric_share_trend: analysis_sql.ELECTRIC_SHARE_TREND,
    streams.stream_land_bronze: streams_sql.STREAM_LAND_BRONZE,
    streams.stream_gold_metrics: streams_sql.STREAM_GOLD_METRICS,
    streams.stream_daily_revenue: streams_sql.STREAM_DAILY_REVENUE,
    streams.stream_cleaning_monitor: streams_sql.STREAM_CLEANING_MONITOR,
    streams.stream_repeat_sale_alerts: streams_sql.STREAM_REPEAT_SALE_ALERTS,
    streams.stream_dedup_with_expiry: streams_sql.STREAM_DEDUP_WITH_EXPIRY,
}


def assert_matches_sql(spark, query: Query, data_dir: str) -> None:
    result = query(spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, query, data_dir):
    assert_matches_sql(spark, query, data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_without_broadcast_or_ansi_mode(
    spark, query, awkward_dir, no_broadcast
):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(spark, query, awkward_dir)
