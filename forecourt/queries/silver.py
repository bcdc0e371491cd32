"""Queries that read, validate and repair stored Silver across its current and legacy layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import audit, catalog, identity, layouts, metrics, pricing
from forecourt.plans.maintenance import repair_silver
from forecourt.queries.places import scratch_path
from forecourt.schemas import SILVER
from forecourt.sources.containers import read_parquet_tree
from forecourt.sources.tables import read_table, silver_layout_paths


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_sales")


def read_silver_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current and legacy Silver files into a single DataFrame.

    Columns are matched by name, missing columns are filled with null and integer prices are cast to
    double. No rows are dropped.
    """
    return read_parquet_tree(
        spark, list(silver_layout_paths(data_dir).values()), SILVER
    )


def silver_container_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate both Silver layouts, keeping the most recently written valid row per vehicle.

    Removes duplicates and invalid rows left by interrupted runs and writers with weaker validation.
    The result satisfies Silver's constraints and is written to a separate path.
    """
    repaired = repair_silver(
        spark, silver_layout_paths(data_dir), scratch_path(spark, "silver")
    )
    return repaired.select(
        "vin_number",
        "sale_id",
        "model_name",
        "price",
        "processed_timestamp",
        "origin",
        "copies",
    )


def silver_layout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales present in both Silver layouts, which the report's charts double-count.

    Different minimum and maximum prices indicate that the layouts also conflict on the sale.
    """
    layout_dfs = {
        name: read_table(spark, data_dir, name)
        for name in silver_layout_paths(data_dir)
    }
    return layouts.find_overlapping_sales(layout_dfs)


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows, rows excluded from aggregation and resulting Gold rows.

    A rebuilt Silver has no excluded rows, so any that appear came from another writer.
    """
    return audit.gold_audit(_read_silver(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across dashboard views to explain differences in their totals.

    Each view is compared with Gold and reported with its extra and missing row counts.
    """
    return audit.report_reconciliation(_read_silver(spark, data_dir))


def reused_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs associated with more than one vehicle in Silver.

    Silver is deduplicated by VIN rather than sale ID, so an order rebooked to another vehicle is
    double-counted.
    """
    return identity.find_reused_sale_ids(_read_silver(spark, data_dir))


def vin_spelling_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles stored in Silver under multiple spellings of the same VIN.

    Deduplication matches VINs exactly, so variants that differ in case, padding or separators count
    as separate vehicles.
    """
    return identity.find_vin_spelling_duplicates(_read_silver(spark, data_dir))


def catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Silver against the catalog for unknown or unsold models and mismatched electric flags.

    Unknown names split a model across Gold rows, and wrong or missing flags skew the electric share.
    """
    model_catalog = read_table(spark, data_dir, "model_catalog")
    return catalog.check_against_catalog(_read_silver(spark, data_dir), model_catalog)


def model_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog match for each unknown model name.

    Names with no match within an edit distance of two get no suggestion. Silver is not modified.
    """
    model_catalog = read_table(spark, data_dir, "model_catalog")
    return catalog.suggest_model_names(_read_silver(spark, data_dir), model_catalog)


def repaired_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and cars sold per model after mapping misspelled names to the catalog.

    Previews Gold with the suggested corrections applied. The overall totals still match Gold.
    """
    model_catalog = read_table(spark, data_dir, "model_catalog")
    return catalog.repaired_model_metrics(
        metrics.compute_model_metrics(_read_silver(spark, data_dir)), model_catalog
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced below half or above twice their model's median.

    A mistyped price can pass validation and still distort revenue. The median is exact.
    """
    return pricing.find_price_outliers(_read_silver(spark, data_dir))
