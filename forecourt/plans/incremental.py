"""Apply newly landed records incrementally instead of rebuilding the layers from Bronze.

A delta must be applied to a stored aggregate exactly once, and only if both were computed from the
same Silver version. Gold and the daily series therefore have a marker recording their source Silver
version. An update removes the marker, which is rewritten once the same records are merged into
Silver. A job that finds no matching marker, e.g. after an interrupted run, first recomputes the
aggregate from Silver. This prevents double counting regardless of where a run stopped or which feed
the next run receives.

An aggregate updated on its own is ahead of Silver and records the feed in a pending-merge marker.
Until Silver changes, any other feed is rejected because it would overwrite the pending one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from forecourt.operators import changes
from forecourt.operators.cleaning import (
    conform_to_schema,
    with_processed_timestamp,
    get_valid_sales,
)
from forecourt.operators.dedup import get_latest_landed_sales
from forecourt.operators.joins import Lookup
from forecourt.operators.metrics import compute_daily_series
from forecourt.plans.rebuild import silver_to_gold
from forecourt.schemas import DAILY_SERIES, GOLD, SALE_FIELDS, SILVER
from forecourt.sources import layers
from forecourt.sources.containers import read_silver
from forecourt.sources.storage import Location
from forecourt.workspace import checkpoint

log = logging.getLogger(__name__)


class UnmergedFeedError(RuntimeError):
    """Raised when an aggregate receives a new feed before its last one is merged into Silver."""


def upsert_silver(
    records: DataFrame, silver: str, at: datetime | None = None
) -> DataFrame:
    """Upsert each vehicle's latest valid delivery into Silver, replacing all its existing rows.

    A single VIN scan finds the files containing matched vehicles, and only those are rewritten.
    Silver with a legacy layout or subfolders gets a one-time full rewrite. Upserted rows are
    timestamped with ``at``, which must differ from every stored timestamp. Returns the stored
    result with each row's ``outcome``: ``updated``, ``inserted`` or ``kept``.
    """
    spark, at = records.sparkSession, at or datetime.now(timezone.utc)
    layers.require_layer(spark, silver)
    existing = spark.read.parquet(silver, mergeSchema=True)
    file_col = col("_metadata.file_name")
    updates = Lookup(get_latest_landed_sales(get_valid_sales(records)), "vin_number")
    matches = checkpoint(updates.keys_among(existing, file_col.alias("file")))
    matched_vins = Lookup(matches.select("vin_number").distinct(), "vin_number")

    def apply_updates(df: DataFrame) -> DataFrame:
        unchanged = matched_vins.join(conform_to_schema(df, SILVER), "anti")
        return unchanged.unionByName(
            with_processed_timestamp(updates.table, at), allowMissingColumns=True
        )

    if set(SILVER) <= set(existing.schema) and not Location(spark, silver).subfolders():
        # Safe to collect: bounded by the file listing Spark already holds for any Silver scan.
        affected_files = [
            row.file for row in matches.select("file").distinct().collect()
        ]
        merged = apply_updates(existing.filter(file_col.isin(affected_files)))
        row_count = layers.swap_files(
            merged, silver, list(map(unquote, affected_files))
        )
    else:
        merged = apply_updates(existing)
        row_count = layers.write_layer(merged, silver)
    log.info("Merged the feed into %s by writing %d rows.", silver, row_count)

    outcome = (
        when(~col("processed_timestamp").eqNullSafe(lit(at)), "kept")
        .when(col("_was_stored"), "updated")
        .otherwise("inserted")
    )
    result = matched_vins.mark(
        layers.read_layer(spark, silver, merged.schema), "_was_stored"
    )
    return result.withColumn("outcome", outcome).drop("_was_stored")


def update_gold(records: DataFrame, silver: str, gold: str) -> DataFrame:
    """Update Gold to reflect the records before :func:`upsert_silver` merges them into Silver.

    Returns the updated Gold with ``cars_added`` and ``cars_retracted``. Until Silver changes, the
    same records can be replayed, but any others raise :class:`UnmergedFeedError`.
    """
    _require_no_other_pending_feed(records, silver, gold)
    updated = _add_to_gold(records, silver, gold)
    _pending_merge_marker(records, silver, gold).touch()
    return updated


def merge_feed(records: DataFrame, silver: str, gold: str) -> DataFrame:
    """Apply the latest deliveries to both Gold and Silver; return :func:`update_gold`'s result."""
    spark = records.sparkSession
    _require_no_other_pending_feed(records, silver, gold)
    updated = _add_to_gold(records, silver, gold)
    upsert_silver(records, silver)
    layers.mark_built_from(spark, gold, layers.get_layer_version(spark, silver))
    return updated


def _add_to_gold(records: DataFrame, silver: str, gold: str) -> DataFrame:
    spark = records.sparkSession
    silver_df = read_silver(spark, silver)
    if not layers.is_built_from(spark, gold, layers.get_layer_version(spark, silver)):
        silver_to_gold(spark, silver, gold)
    gold_df = layers.read_layer(spark, gold, GOLD)
    updated = checkpoint(
        changes.update_gold_incrementally(gold_df, silver_df, get_valid_sales(records))
    )
    layers.write_layer(updated.select(*GOLD.fieldNames()), gold)
    return updated


def _pending_merge_prefix(spark: SparkSession, silver: str) -> str:
    layers.require_layer(spark, silver)
    return f"_ahead_of_{layers.get_layer_version(spark, silver)}_by_"


def _pending_merge_marker(records: DataFrame, silver: str, agg_path: str) -> Location:
    """Return the marker keyed by Silver's version and the records' order-independent checksum."""
    spark = records.sparkSession
    row_hash = xxhash64(*records.columns).cast("decimal(20,0)")
    (checksum,) = records.agg(F.sum(row_hash)).first()
    return Location(
        spark, f"{agg_path}/{_pending_merge_prefix(spark, silver)}{checksum or 0}"
    )


def _require_no_other_pending_feed(
    records: DataFrame, silver: str, agg_path: str
) -> None:
    spark = records.sparkSession
    pending_markers = Location(spark, agg_path).find(
        f"{_pending_merge_prefix(spark, silver)}*"
    )
    if (
        pending_markers
        and not _pending_merge_marker(records, silver, agg_path).exists()
    ):
        raise UnmergedFeedError(
            f"{agg_path} holds an earlier feed; merge that into {silver} first."
        )


def silver_to_daily_series(spark: SparkSession, silver: str, series: str) -> None:
    """Rebuild the stored daily series from the current Silver data."""
    sales = read_silver(spark, silver)
    version = layers.get_layer_version(spark, silver)
    layers.write_layer(compute_daily_series(sales), series)
    layers.mark_built_from(spark, series, version)


def backfill_daily_series(records: DataFrame, silver: str, series: str) -> DataFrame:
    """Backfill the series with the first sale of each vehicle not in Silver, restating past days.

    Returns every date with its ``previous_revenue``, ``daily_revenue`` and ``added_sales``. Until
    Silver changes, passing different records raises :class:`UnmergedFeedError`.
    """
    _require_no_other_pending_feed(records, silver, series)
    new_sales = _get_new_sales(
        records, silver, ["vin_number", "price", "sale_timestamp"]
    )
    restated = _add_to_series(new_sales, silver, series)
    _pending_merge_marker(records, silver, series).touch()
    return restated


def backfill_feed(records: DataFrame, silver: str, series: str) -> DataFrame:
    """Add new vehicles to both the series and Silver; return the restated series."""
    spark = records.sparkSession
    _require_no_other_pending_feed(records, silver, series)
    new_sales = checkpoint(_get_new_sales(records, silver, SALE_FIELDS))
    restated = _add_to_series(new_sales, silver, series)
    layers.append_to_layer(with_processed_timestamp(new_sales), silver)
    layers.mark_built_from(spark, series, layers.get_layer_version(spark, silver))
    return restated


def _get_new_sales(
    records: DataFrame, silver: str, columns: Sequence[str]
) -> DataFrame:
    silver_df = layers.read_layer(records.sparkSession, silver, SILVER)
    return changes.new_vehicle_sales(get_valid_sales(records), silver_df, columns)


def _add_to_series(new_sales: DataFrame, silver: str, series: str) -> DataFrame:
    spark = new_sales.sparkSession
    if not layers.is_built_from(spark, series, layers.get_layer_version(spark, silver)):
        silver_to_daily_series(spark, silver, series)
    series_df = layers.read_layer(spark, series, DAILY_SERIES)
    restated = checkpoint(changes.add_sales_to_series(series_df, new_sales))
    changed_days = restated.filter(col("added_sales") > 0).select(
        *DAILY_SERIES.fieldNames()
    )
    layers.upsert_layer(changed_days, series, ["sale_date"])
    return restated.drop("row_count")
