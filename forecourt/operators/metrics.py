"""Gold metrics and other dashboard aggregates.

All of them use partial aggregation before the shuffle, so skew in model, country or date adds no
extra cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.functions.measures import revenue_and_cars
from forecourt.operators import cleaning
from forecourt.operators.dedup import METRIC_FIELDS, get_earliest_sales
from forecourt.operators.ranking import with_ranks
from forecourt.schemas import SALE


def compute_model_metrics(silver: DataFrame) -> DataFrame:
    """Compute Gold's ``total_revenue`` and ``cars_sold`` per model.

    A single NaN price makes that model's revenue NaN.
    """
    return (
        cleaning.filter_aggregatable(silver)
        .groupBy("model_name")
        .agg(*revenue_and_cars())
    )


def model_metrics_from_feed(records: DataFrame) -> DataFrame:
    """Compute Gold metrics directly from raw records, using the earliest valid sale per VIN."""
    return compute_model_metrics(
        get_earliest_sales(cleaning.get_valid_sales(records), METRIC_FIELDS)
    )


def compute_fallback_metrics(silver: DataFrame) -> DataFrame:
    """Compute the report's fallback for Gold from a Silver table with any schema.

    Filtering is stricter than for Gold: NaN prices and whitespace-only model names are also
    excluded. Returns no rows if Silver lacks the model, price or sale ID column.
    """
    sales = cleaning.drop_missing(
        cleaning.conform_to_schema(silver, SALE), ["price", "sale_id"]
    )
    valid_sales = cleaning.filter_non_whitespace(sales, "model_name")
    return valid_sales.groupBy("model_name").agg(*revenue_and_cars())


def get_gold_or_fallback(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Return ``gold``, falling back to :func:`compute_fallback_metrics` if it is empty."""
    return compute_fallback_metrics(silver) if gold.isEmpty() else gold


def rank_models(gold: DataFrame) -> DataFrame:
    """Add each model's ``revenue_rank`` and ``units_rank`` to Gold."""
    return with_ranks(
        gold, {"revenue_rank": "total_revenue", "units_rank": "cars_sold"}
    )


def compute_daily_series(sales: DataFrame) -> DataFrame:
    """Compute ``daily_revenue`` and ``row_count`` per date, skipping undated or unpriced sales."""
    dated_sales = cleaning.drop_missing(
        cleaning.with_sale_date(sales), ["price", "sale_date"]
    )
    return dated_sales.groupBy("sale_date").agg(
        F.sum("price").alias("daily_revenue"), count("*").alias("row_count")
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue per sale date, sorted by date. Days without sales are omitted."""
    return compute_daily_series(sales).drop("row_count").orderBy("sale_date")


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Count sales with a sale ID per non-null country. A blank country forms its own group."""
    valid_sales = cleaning.drop_missing(sales, ["country", "sale_id"])
    return valid_sales.groupBy("country").agg(count("*").alias("sales"))


def rank_countries(sales: DataFrame) -> DataFrame:
    """Add each country's ``sales_rank`` to the result of :func:`sales_by_country`."""
    return with_ranks(sales_by_country(sales), {"sales_rank": "sales"})
