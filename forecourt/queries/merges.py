"""Queries that incrementally merge the feed into Silver and its downstream aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import identity
from forecourt.plans import incremental
from forecourt.queries.places import scratch_path
from forecourt.sources.tables import read_table, table_path


def bronze_silver_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a rebuild from the feed would add, drop, change or keep each vehicle.

    Run this before a rebuild overwrites Silver. Sales are compared on sale ID, model and price.
    """
    return identity.diff_bronze_silver(
        read_table(spark, data_dir, "bronze_records"),
        read_table(spark, data_dir, "silver_sales"),
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each vehicle's latest valid record into Silver and return the merged table.

    An incoming record replaces all existing rows for its VIN. Other rows are kept, so history does
    not need reprocessing. The data directory is read-only, so the upsert targets a copy of Silver.
    """
    silver_path = scratch_path(spark, "silver")
    read_table(spark, data_dir, "silver_sales").write.parquet(silver_path)
    merged = incremental.upsert_silver(
        read_table(spark, data_dir, "bronze_records"), silver_path
    )
    return merged.select("vin_number", "sale_id", "model_name", "price", "outcome")


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold incrementally by adding the latest records and retracting the sales they replace.

    The result matches a full rebuild from the merged Silver and includes the number of cars added
    and retracted per model.
    """
    return incremental.update_gold(
        read_table(spark, data_dir, "bronze_records"),
        table_path(data_dir, "silver_sales"),
        scratch_path(spark, "gold"),
    )


def daily_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily revenue with each new vehicle's first sale and return the old and new totals.

    Records can arrive months late, so past dates are restated. Dates with no new sales are
    unchanged.
    """
    return incremental.backfill_daily_series(
        read_table(spark, data_dir, "bronze_records"),
        table_path(data_dir, "silver_sales"),
        scratch_path(spark, "daily_series"),
    )
