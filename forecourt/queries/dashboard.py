"""Queries for the full dashboard report and its individual components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from forecourt.operators import metrics, report
from forecourt.plans.dashboard import load_report
from forecourt.plans.rebuild import silver_to_gold
from forecourt.queries.places import scratch_path
from forecourt.schemas import GOLD, SILVER
from forecourt.sources.containers import read_parquet_tree
from forecourt.sources.tables import read_table, silver_layout_paths, table_path


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_sales")


def _compute_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_model_metrics(_read_silver(spark, data_dir))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs and four chart series from stored Gold and all of Silver.

    Each value is a ``(section, label, figure)`` row, in dashboard display order.
    """
    gold = scratch_path(spark, "gold")
    silver_to_gold(spark, table_path(data_dir, "silver_sales"), gold)
    return report.flatten_report(
        load_report(spark, gold, list(silver_layout_paths(data_dir).values()))
    )


def gold_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback model metrics that the report uses until Gold is written.

    They are aggregated from both Silver layouts and never stored. Unlike Gold, they exclude NaN
    prices and whitespace-only model names.
    """
    gold = read_parquet_tree(spark, scratch_path(spark, "gold"), GOLD)
    silver = read_parquet_tree(
        spark, list(silver_layout_paths(data_dir).values()), SILVER
    )
    return metrics.get_gold_or_fallback(gold, silver)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cars sold, model count and electric share, with their display labels.

    These are the dashboard's four KPI cards. The first three come from Gold and the share from all
    of Silver.
    """
    return report.with_kpi_labels(
        report.compute_kpis(
            _compute_gold(spark, data_dir), _read_silver(spark, data_dir)
        )
    )


def model_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every model by revenue and by cars sold.

    The ranks order the two model charts. Tied models share a rank, and NaN revenue ranks last.
    """
    return metrics.rank_models(_compute_gold(spark, data_dir)).orderBy(
        "revenue_rank", "model_name"
    )


def models_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per model in descending order, for the revenue chart."""
    return report.models_by_revenue(_compute_gold(spark, data_dir))


def models_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars sold per model in descending order, for the units chart."""
    return report.models_by_units(_compute_gold(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sale date, for the trend chart.

    The date is taken from the timestamp as written, without time zone conversion. Sales without a
    parseable timestamp or a price are excluded.
    """
    return metrics.daily_revenue(_read_silver(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's sales count and rank, highest count first, for the market chart.

    Sales without a country or sale ID are excluded. Country names are not normalized, so
    inconsistent spellings remain visible.
    """
    return metrics.rank_countries(_read_silver(spark, data_dir)).orderBy(
        "sales_rank", "country"
    )


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows of stored Silver.

    Intended for quick inspection, so the scan stops as soon as it reaches the limit.
    """
    return report.preview(_read_silver(spark, data_dir))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 Gold rows by cars sold."""
    return report.preview(
        _compute_gold(spark, data_dir), order_by=[desc("cars_sold"), "model_name"]
    )
