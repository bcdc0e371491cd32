"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.audit import hourly_quality
from forecourt.queries.places import scratch_path, scratch_run, scratch_store
from forecourt.schemas import DAILY_SERIES, GOLD, SILVER
from forecourt.sources.layers import read_layer_or_empty
from forecourt.sources.tables import stream_table, table_path
from forecourt.streaming import aggregates, ingest, repeats
from forecourt.streaming.runner import monitor_query


def stream_land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged files into Bronze and return its contents.

    The result matches the batch upload even if file versions arrive out of order.
    """
    store = scratch_store(spark, data_dir)
    staged_files = stream_table(spark, data_dir, "staged_files")
    monitor_query(ingest.stream_land_bronze(staged_files, store, scratch_run(spark)))
    return store.read(spark).select("file_name", "payload", "upload_run")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into Silver, deduplicating by VIN.

    Sales are available without waiting for a rebuild. The output is append-only, so the first
    record to arrive is kept.
    """
    silver_path = scratch_path(spark, "silver")
    files = scratch_store(spark, data_dir).stream(spark)
    monitor_query(
        ingest.stream_bronze_to_silver(files, silver_path, scratch_run(spark))
    )
    return read_layer_or_empty(spark, silver_path, SILVER)


def stream_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold incrementally from the streaming feed.

    A late-arriving record with an earlier sale time replaces the previously counted sale, so the
    final result matches a full rebuild.
    """
    gold_path = scratch_path(spark, "gold")
    records = stream_table(spark, data_dir, "bronze_records")
    monitor_query(
        aggregates.stream_gold_metrics(records, gold_path, scratch_run(spark))
    )
    return read_layer_or_empty(spark, gold_path, GOLD)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily revenue series incrementally from the Silver stream.

    Late-arriving sales update the total for their sale date, with no lateness limit.
    """
    series_path = scratch_path(spark, "series")
    sales = stream_table(spark, data_dir, "silver_sales")
    monitor_query(
        aggregates.stream_daily_revenue(sales, series_path, scratch_run(spark))
    )
    return read_layer_or_empty(spark, series_path, DAILY_SERIES)


def stream_cleaning_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly rejections in the streaming feed and alert on a high invalid-price rate.

    About 5% of prices are normally invalid. A rate above 10% suggests a faulty sender.
    """
    quality_path = scratch_path(spark, "hours")
    records = stream_table(spark, data_dir, "bronze_records")
    monitor_query(
        aggregates.stream_cleaning_monitor(records, quality_path, scratch_run(spark))
    )
    return read_layer_or_empty(spark, quality_path, hourly_quality(records).schema)


def stream_repeat_sale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming sales whose VIN already exists in Silver under a different sale ID.

    These are either resales or errors, and Silver can keep only one sale per vehicle. Each
    (VIN, sale ID) pair triggers a single alert.
    """
    alerts_path = scratch_path(spark, "alerts")
    records = stream_table(spark, data_dir, "bronze_records")
    silver_path = table_path(data_dir, "silver_sales")
    monitor_query(
        repeats.stream_repeat_sale_alerts(
            records, silver_path, alerts_path, scratch_run(spark)
        )
    )
    return read_layer_or_empty(spark, alerts_path, repeats.ALERTS_SCHEMA)


def stream_dedup_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vehicle's records into sessions with a 30-day inactivity gap.

    The query keeps no per-vehicle streaming state, and late records are never dropped.
    """
    sessions_path = scratch_path(spark, "episodes")
    run_config = scratch_run(spark)
    records = stream_table(spark, data_dir, "bronze_records")
    monitor_query(repeats.stream_dedup_with_expiry(records, sessions_path, run_config))
    return repeats.read_sessions(spark, sessions_path)
