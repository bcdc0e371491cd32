"""Break down per-model Gold metrics by currency and by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    rank,
    trim,
    upper,
    when,
)

from forecourt.functions.measures import (
    flag_counts,
    percentage,
    revenue_and_cars,
    sum_or_zero,
)
from forecourt.functions.rules import has_amount
from forecourt.operators.cleaning import filter_aggregatable


def revenue_by_currency(silver: DataFrame) -> DataFrame:
    """Aggregate Gold metrics by model and currency code, without currency conversion.

    A missing currency is reported as an empty string.
    """
    return (
        filter_aggregatable(silver)
        .withColumn("currency_code", upper(trim(coalesce("currency", lit("")))))
        .groupBy("model_name", "currency_code")
        .agg(*revenue_and_cars())
    )


def model_country_totals(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, cars sold and electric share by model and country, by each, and overall.

    ``grain`` identifies each row's aggregation level. Subtotals are rolled up from the model-country
    aggregates rather than from Silver rows. The grand total is present even when there are no sales.
    """
    base_totals = (
        filter_aggregatable(silver)
        .filter(has_amount())
        .groupBy("model_name", "country")
        .agg(*revenue_and_cars(), *flag_counts())
    )
    grain = col("grain")
    exploded_by_grain = base_totals.withColumn(
        "grain", explode(lit(["model_country", "model", "country", "total"]))
    ).withColumns(
        {
            "model_name": when(grain.isin("model_country", "model"), col("model_name")),
            "country": when(grain.isin("model_country", "country"), col("country")),
        }
    )
    total_placeholder = silver.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("grain")
    )
    return (
        exploded_by_grain.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("grain", "model_name", "country")
        .agg(
            sum_or_zero("total_revenue").alias("total_revenue"),
            sum_or_zero("cars_sold").alias("cars_sold"),
            percentage(F.sum("electric_rows"), F.sum("flagged_rows")).alias(
                "electric_share"
            ),
        )
    )


def top_models_per_country(silver: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each country's best-selling models up to ``max_rank``, keeping all ties.

    Spark also applies the rank limit before the window shuffle, so each country's task receives
    only the top-ranked rows from each partition.
    """
    rank_window = Window.partitionBy("country").orderBy(desc("cars_sold"))
    return (
        filter_aggregatable(silver)
        .filter(has_amount() & isnotnull("country"))
        .groupBy("country", "model_name")
        .agg(*revenue_and_cars())
        .withColumn("units_rank", rank().over(rank_window))
        .filter(col("units_rank") <= max_rank)
        .select(
            "country",
            "model_name",
            "cars_sold",
            "total_revenue",
            col("units_rank").cast("long"),
        )
    )
