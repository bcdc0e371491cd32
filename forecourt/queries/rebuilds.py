"""Queries that fully rebuild Silver and Gold and publish or export the results."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import audit, cleaning
from forecourt.plans import dashboard, maintenance, rebuild
from forecourt.queries.places import scratch_lake, scratch_path, get_serving_table
from forecourt.schemas import (
    COUNT,
    FLAG,
    GOLD,
    NEW_FIELDS,
    SALE_FIELDS,
    SILVER,
    TEXT,
    build_schema,
)
from forecourt.sources import layers
from forecourt.sources.json_records import read_json_records, write_json_records
from forecourt.sources.tables import read_table, table_path
from forecourt.workspace import checkpoint

log = logging.getLogger(__name__)

_PHASE_SCHEMA = build_schema(
    phase=TEXT,
    files_read=COUNT,
    corrupt_count=COUNT,
    input_count=COUNT,
    cars_sold=COUNT,
)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the raw files, keeping one valid sale per vehicle.

    Malformed files and invalid records are dropped and their counts logged. All rows share the
    run's processing timestamp.
    """
    lake = scratch_lake(spark, data_dir)
    silver, _ = rebuild.bronze_to_silver(spark, lake.bronze, lake.silver)
    return silver


def silver_with_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the raw files, preserving unknown fields in ``new_fields``.

    New and nested fields reach Silver with their JSON types intact and require no code change.
    The schema stays fixed regardless of how many fields senders add.
    """
    lake = scratch_lake(spark, data_dir)
    silver, _ = rebuild.bronze_to_silver(
        spark, lake.bronze, lake.silver, keep_unknown_fields=True
    )
    return silver


def first_sale_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the feed, keeping each vehicle's earliest valid sale.

    Ties are broken by the remaining fields, so the result is deterministic.
    """
    records = read_table(spark, data_dir, "bronze_records")
    silver, _ = rebuild.feed_to_silver(records, scratch_path(spark, "silver"))
    return silver.select(*SALE_FIELDS)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from stored Silver by aggregating revenue and cars sold per model.

    Only rows missing a price, sale ID or model are excluded. Deduplication belongs in Silver, so
    any remaining duplicate VINs are all counted.
    """
    silver_path = table_path(data_dir, "silver_sales")
    gold, _ = rebuild.silver_to_gold(spark, silver_path, scratch_path(spark, "gold"))
    return gold


def gold_from_legacy_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from the legacy Silver layout, which stores prices as integers.

    Silver is read with its stored schema, so legacy files do not need to be migrated first.
    """
    silver_path = table_path(data_dir, "silver_legacy")
    gold, _ = rebuild.silver_to_gold(spark, silver_path, scratch_path(spark, "gold"))
    return gold


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-model drift between Silver and stored Gold, and between Gold and the serving table.

    A failed publish does not fail the run, so only this check reveals stale or partial copies.
    """
    table_names = "silver_sales", "gold_models", "serving_models"
    return maintenance.check_serving_drift(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and return the serving table, or an empty DataFrame if it was not published.

    The table is fully overwritten. NaN and infinite revenue values are stored as null.
    """
    gold_path = scratch_path(spark, "gold")
    serving_table = get_serving_table(spark)
    rebuild.silver_to_gold(spark, table_path(data_dir, "silver_sales"), gold_path)
    if not rebuild.publish_gold(spark, gold_path, serving_table):
        return layers.create_empty_layer(spark, GOLD)
    return checkpoint(serving_table.read(spark))


def bronze_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the raw files to the serving table and return its record counts.

    This is the scheduled batch job. The summary row accounts for every record and reports whether
    Gold was published.
    """
    run = rebuild.run_pipeline(
        spark, scratch_lake(spark, data_dir), get_serving_table(spark)
    )
    counts = {
        **asdict(run.cleaning),
        "cars_sold": run.aggregation.cars_sold,
        "gold_count": run.aggregation.gold_count,
    }
    schema = build_schema(**dict.fromkeys(counts, COUNT), published=FLAG)
    return layers.create_literal_table(
        spark, schema, [{**counts, "published": run.published}]
    )


def upload_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input counts and reported cars sold before and after uploading the staged files.

    Each phase rebuilds Silver and Gold from stored Bronze, which propagates late and corrected
    files to the report.
    """
    lake = scratch_lake(spark, data_dir)
    phase_rows = []
    for phase, staging_path in (
        ("before", None),
        ("after", table_path(data_dir, "staged_files")),
    ):
        run, report = dashboard.refresh(spark, lake, staging_path)
        kpi_row = report["kpi"].first()
        cars_sold = kpi_row.cars_sold if kpi_row else 0
        phase_rows.append(
            dict(
                asdict(run.cleaning),
                phase=phase,
                files_read=run.files_read,
                cars_sold=cars_sold,
            )
        )
    return layers.create_literal_table(spark, _PHASE_SCHEMA, phase_rows)


def refresh_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from staging to the report, preserving unknown fields, and return Silver.

    ``new_fields`` is a JSON object containing any fields beyond the eight standard sale fields.
    """
    lake = scratch_lake(spark, data_dir)
    staging_path = table_path(data_dir, "staged_files")
    _, report = dashboard.refresh(spark, lake, staging_path, keep_unknown_fields=True)
    log.info("The refreshed report shows %s.", report["kpi"].first())
    silver = layers.read_layer_or_empty(
        spark, lake.silver, build_schema(SILVER, **{NEW_FIELDS: TEXT})
    )
    return silver.select("vin_number", "sale_id", "model_name", "price", NEW_FIELDS)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the well-formed feed and the Silver and Gold layers rebuilt from it.

    Use this as a sanity check that no stage unexpectedly dropped or duplicated rows.
    """
    lake = scratch_lake(spark, data_dir)
    records = read_table(spark, data_dir, "bronze_records")
    silver, _ = rebuild.feed_to_silver(records, lake.silver)
    gold, _ = rebuild.silver_to_gold(spark, lake.silver, lake.gold)
    bronze = cleaning.drop_corrupt(records)
    return audit.layer_counts({"bronze": bronze, "silver": silver, "gold": gold})


def export_sale_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored Silver to JSON files and read them back.

    The result matches Silver's sale fields, showing that the round trip is lossless, including for
    nulls and NaN.
    """
    export_path = scratch_path(spark, "export")
    write_json_records(read_table(spark, data_dir, "silver_sales"), export_path)
    return read_json_records(spark, export_path)
