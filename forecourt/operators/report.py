"""Build the dashboard's KPIs, chart series and previews as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_number,
    lit,
    lower,
    replace,
    when,
)

from forecourt.functions.measures import nan_to_null, percentage, sum_or_zero
from forecourt.operators import metrics
from forecourt.operators.cleaning import coerce_column, conform_to_schema
from forecourt.schemas import FLAG, GOLD, SALE

PREVIEW_ROWS = 20
REPORT_CURRENCY = "EUR"

KPI_NAMES = ("total_revenue", "cars_sold", "models_count", "electric_share")
SERIES_NAMES = (
    "revenue_by_model",
    "cars_by_model",
    "daily_revenue",
    "sales_by_country",
)


def kpi_total_revenue() -> Column:
    """Sum revenue in Gold, excluding any model whose total is NaN."""
    return sum_or_zero(nan_to_null("total_revenue")).alias("total_revenue")


def kpi_cars_sold() -> Column:
    """Sum cars sold in Gold."""
    return sum_or_zero("cars_sold").alias("cars_sold")


def kpi_models_count() -> Column:
    """Count distinct models in Gold."""
    return count_distinct("model_name").alias("models_count")


def kpi_electric_share() -> Column:
    """Compute the percentage of electric cars among Silver rows with a non-null ``is_electric``."""
    return percentage(count_if("is_electric"), count("is_electric")).alias(
        "electric_share"
    )


def compute_kpis(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the four KPIs as a single row. Each is 0 if its input rows or column are missing."""
    gold_kpis = conform_to_schema(gold, GOLD).agg(
        kpi_total_revenue(), kpi_cars_sold(), kpi_models_count()
    )
    silver_kpis = coerce_column(silver, "is_electric", FLAG).agg(kpi_electric_share())
    combined = gold_kpis.unionByName(silver_kpis, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in KPI_NAMES))


def with_kpi_labels(kpis: DataFrame, currency: str = REPORT_CURRENCY) -> DataFrame:
    """Add KPI card labels such as ``EUR 1,234`` and ``14.3%``, using half-even rounding."""
    revenue = replace(lower(format_number("total_revenue", 0)), lit("∞"), lit("inf"))
    return kpis.withColumns(
        {
            "revenue_label": concat(lit(f"{currency} "), revenue),
            "cars_label": format_number("cars_sold", 0),
            "models_label": col("models_count").cast("string"),
            "share_label": concat(format_number("electric_share", 1), lit("%")),
        }
    )


def project_series(
    df: DataFrame, key: str, value: str, alias: str | None = None
) -> DataFrame:
    """Select the key and value columns for a chart series."""
    return df.select(key, col(value).alias(alias or value))


def _sort_series_desc(df: DataFrame, key: str, value: str) -> DataFrame:
    return project_series(df, key, value).orderBy(
        nan_to_null(value).desc_nulls_last(), key
    )


def _build_model_series(gold: DataFrame, value: str) -> DataFrame:
    series = _sort_series_desc(conform_to_schema(gold, GOLD), "model_name", value)
    return (
        series
        if {"model_name", value} <= set(gold.columns)
        else series.filter(lit(False))
    )


def models_by_revenue(gold: DataFrame) -> DataFrame:
    """Return revenue per model, descending with NaN last; empty if Gold lacks the columns."""
    return _build_model_series(gold, "total_revenue")


def models_by_units(gold: DataFrame) -> DataFrame:
    """Return cars sold per model in descending order; empty if Gold lacks the columns."""
    return _build_model_series(gold, "cars_sold")


def countries_by_sales(country_sales: DataFrame) -> DataFrame:
    """Return sales per country in descending order."""
    return _sort_series_desc(country_sales, "country", "sales")


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows. Without ``order_by``, the scan stops once it has enough rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def build_report(gold: DataFrame, silver: DataFrame) -> dict[str, DataFrame]:
    """Build all dashboard tables, keyed by section. All are empty if there is no input data.

    The inputs may have any schema. If Gold is empty, fall back to metrics computed from Silver.
    """
    effective_gold = metrics.get_gold_or_fallback(gold, silver)
    has_data = effective_gold is gold or not silver.isEmpty()
    sales = conform_to_schema(silver, SALE)
    return {
        "kpi": with_kpi_labels(compute_kpis(effective_gold, sales)).filter(
            lit(has_data)
        ),
        "revenue_by_model": models_by_revenue(effective_gold),
        "cars_by_model": models_by_units(effective_gold),
        "daily_revenue": metrics.daily_revenue(sales),
        "sales_by_country": countries_by_sales(metrics.sales_by_country(sales)),
        "gold_preview": preview(effective_gold),
        "silver_preview": preview(silver),
    }


def flatten_report(report: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten the KPIs and chart series into ``(section, label, figure)`` rows in display order."""
    kpis = report["kpi"].select(*(col(name).cast("double") for name in KPI_NAMES))
    sections = {"kpi": kpis.unpivot([], list(KPI_NAMES), "label", "figure")}
    sections.update(
        (name, report[name].toDF("label", "figure")) for name in SERIES_NAMES
    )
    combined = reduce(
        DataFrame.unionByName,
        (
            df.select(
                lit(name).alias("section"),
                col("label").cast("string"),
                col("figure").cast("double"),
            )
            for name, df in sections.items()
        ),
    )
    section = col("section")
    return combined.orderBy(
        array_position(lit(list(sections)), section),
        when(section == "kpi", array_position(lit(list(KPI_NAMES)), col("label"))),
        when(section != "daily_revenue", nan_to_null("figure")).desc_nulls_last(),
        "label",
    )
