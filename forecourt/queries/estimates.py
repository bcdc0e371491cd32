"""Approximate queries based on sketches, ML models and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.rules import has_regular_price
from forecourt.operators import cleaning, estimation, pricing, profiling, trends
from forecourt.operators.layouts import union_with_origin
from forecourt.schemas import KEY_FIELDS
from forecourt.sources.tables import read_table, silver_layout_paths


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct vehicle counts by ingestion date.

    The cumulative count predicts Silver's row count without the shuffle needed to build it. The
    error is typically under 1%.
    """
    return profiling.approx_distinct_vehicles(
        read_table(spark, data_dir, "bronze_records")
    )


def approx_frequent_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's frequent VINs (placeholders and demo vehicles) with approximate counts.

    Silver keeps one sale per VIN, so the rest never reach Gold. Every VIN that accounts for at
    least 0.5% of valid records is reported.
    """
    return profiling.approx_frequent_vins(read_table(spark, data_dir, "bronze_records"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles for each model.

    Unlike the mean, these percentiles are robust to outliers from mistyped
    prices.
    """
    return pricing.approx_price_quantiles(read_table(spark, data_dir, "silver_sales"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular prices into entry, middle and top tiers.

    Tiers are fitted to actual sale prices, so their boundaries track the market.
    """
    return pricing.cluster_price_tiers(read_table(spark, data_dir, "silver_sales"))


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the next 30 days and backtest on the last 30.

    The backtest period is held out from training, so it measures out-of-sample forecast
    accuracy.
    """
    return trends.forecast_daily_revenue(read_table(spark, data_dir, "silver_sales"))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every well-formed feed record using a model trained on Silver.

    This imputes values for sales rejected for an invalid price. Records with a regular price also
    return it as ``known_price``, so the estimates can be evaluated.
    """
    sales = cleaning.typed_sales(read_table(spark, data_dir, "bronze_records"))
    estimated = estimation.estimate_prices(
        read_table(spark, data_dir, "silver_sales"), sales
    )
    known_price = when(has_regular_price(), col("price")).alias("known_price")
    return estimated.select(*KEY_FIELDS, known_price, "estimated_price")


def fill_electric_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the electric flag for every row in the current and legacy Silver layouts.

    The legacy schema lacks this column, so its sales are otherwise excluded from the electric share.
    """
    layout_dfs = {
        name: read_table(spark, data_dir, name)
        for name in silver_layout_paths(data_dir)
    }
    predicted = estimation.predict_electric(
        layout_dfs["silver_sales"], union_with_origin(layout_dfs)
    )
    return predicted.select(
        "origin",
        *KEY_FIELDS,
        "is_electric",
        "electric_probability",
        "predicted_electric",
    )
