"""Analytical queries that supplement the dashboard: Silver by currency, country, day and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import breakdowns, trends
from forecourt.sources.tables import read_table


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_sales")


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per model and currency.

    The report sums currencies without conversion and labels the total EUR; this shows how much is
    in other currencies. Currency codes are trimmed and compared case-insensitively.
    """
    return breakdowns.revenue_by_currency(_read_silver(spark, data_dir))


def model_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cars sold and electric share by model and country, with subtotals.

    Lets a dashboard filter on either dimension without reading Silver. ``grain`` distinguishes
    subtotals from model-country rows.
    """
    return breakdowns.model_country_totals(_read_silver(spark, data_dir))


def top_models_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling models per country, including ties.

    Shows where a market differs from the overall ranking.
    """
    return breakdowns.top_models_per_country(_read_silver(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a 7-day moving average and a running total.

    Days without sales are filled with 0, so the average spans one calendar week and smooths out
    weekly seasonality.
    """
    return trends.compute_daily_revenue_trend(_read_silver(spark, data_dir))


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly Gold metrics with each model's unit share and previous-month revenue.

    Shows which models are growing or declining, which Gold's all-time totals hide.
    """
    return trends.compute_monthly_model_metrics(_read_silver(spark, data_dir))


def electric_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric share per country and month.

    Includes the underlying counts because the share excludes sales with a null ``is_electric``.
    """
    return trends.compute_electric_share_trend(_read_silver(spark, data_dir))
