"""Impute missing sale values using statistics from complete records.

The estimators are lookup tables of group statistics, fitted with one aggregation and applied
with joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from forecourt.functions.measures import clamp, flag_counts
from forecourt.functions.rules import (
    MAX_REGULAR_PRICE,
    MIN_REGULAR_PRICE,
    has_regular_price,
)
from forecourt.functions.text import normalize_name
from forecourt.operators.cleaning import with_sale_date
from forecourt.operators.joins import Lookup
from forecourt.workspace import checkpoint_and_measure

# Pseudo-count of average sales that shrinks the market factors and the trend towards neutral.
PRIOR_SALES_COUNT = 10
# The price trend is extrapolated this many months beyond the training data, then held constant.
MAX_EXTRAPOLATED_MONTHS = 6
# Smoothing weight of a model's other spellings. Below 1, so it never outweighs an exact match.
OTHER_SPELLINGS_WEIGHT = 0.5


def _with_price_features(sales: DataFrame) -> DataFrame:
    month = (year("sale_date") - 2000) * 12.0 + F.month("sale_date")
    return with_sale_date(sales).withColumns(
        {
            "model": normalize_name("model_name"),
            "market": normalize_name("country"),
            "month": month,
        }
    )


def estimate_prices(training: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``estimated_price``, the product of the model's mean price, a market factor and a trend.

    Fits on regular training prices only and ignores the price of the sale being scored. Unseen
    models fall back to the overall mean; unseen markets and unparseable dates get a factor of 1.
    """
    mean_price = F.sum("revenue") / F.sum("cars")
    group_stats, global_stats = checkpoint_and_measure(
        _with_price_features(training.filter(has_regular_price()))
        .groupBy("model", "market", "month")
        .agg(count("*").alias("cars"), F.sum("price").alias("revenue")),
        price=coalesce(mean_price, lit((MIN_REGULAR_PRICE + MAX_REGULAR_PRICE) / 2)),
    )
    named_groups = group_stats.filter(col("model") != "")
    models = Lookup(
        named_groups.groupBy("model").agg(mean_price.alias("model_price")), "model"
    )

    # Fit each subsequent factor to the ratio of actual prices to the prediction so far.
    ratios = models.join(named_groups, "inner").withColumn(
        "ratio_sum", col("revenue") / col("model_price")
    )
    market_factor = (F.sum("ratio_sum") + PRIOR_SALES_COUNT) / (
        F.sum("cars") + PRIOR_SALES_COUNT
    )
    markets = Lookup(
        ratios.groupBy("market").agg(market_factor.alias("factor")), "market"
    )
    trend = _fit_trend(
        markets.join(ratios).withColumn("ratio_sum", col("ratio_sum") / col("factor"))
    )

    estimate = (
        coalesce("model_price", lit(global_stats["price"]))
        * coalesce("factor", lit(1.0))
        * trend
    )
    return markets.join(models.join(_with_price_features(sales))).select(
        *sales.columns,
        clamp(estimate, MIN_REGULAR_PRICE, MAX_REGULAR_PRICE).alias("estimated_price"),
    )


def _fit_trend(group_stats: DataFrame) -> Column:
    """Fit a ridge regression of the price ratios on ``month`` and return the trend factor."""
    month, cars = col("month"), col("cars")
    sums = (
        group_stats.filter(month.isNotNull())
        .agg(
            F.sum(cars).alias("n"),
            F.sum(cars * month).alias("x"),
            F.sum(cars * month * month).alias("xx"),
            F.sum("ratio_sum").alias("y"),
            F.sum(month * col("ratio_sum")).alias("xy"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
        .first()
    )
    if not sums.n:
        return lit(1.0)
    mean_month = sums.x / sums.n
    penalty = PRIOR_SALES_COUNT * MAX_EXTRAPOLATED_MONTHS**2
    slope = (sums.xy - mean_month * sums.y) / (sums.xx - mean_month * sums.x + penalty)
    clamped_month = clamp(
        month, sums.first_month, sums.last_month + MAX_EXTRAPOLATED_MONTHS
    )
    return when(month.isNull(), 1.0).otherwise(1 + slope * (clamped_month - mean_month))


def predict_electric(training: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``electric_probability`` and ``predicted_electric``, based only on the model name.

    A known spelling uses its own share of electric sales. An unseen one falls back to the share
    for its normalized name (ignoring case and padding), then to the overall share.
    """
    electric_share = F.sum("electric_rows") / F.sum("flagged_rows")
    features = {"model": normalize_name("model_name")}
    counts, global_stats = checkpoint_and_measure(
        training.filter(isnotnull("is_electric"))
        .groupBy("model_name")
        .agg(*flag_counts())
        .withColumns(features),
        share=coalesce(electric_share, lit(0.0)),
    )
    models = Lookup(
        counts.groupBy("model").agg(electric_share.alias("model_share")), "model"
    )
    smoothed_share = (
        col("electric_rows") + OTHER_SPELLINGS_WEIGHT * col("model_share")
    ) / (col("flagged_rows") + OTHER_SPELLINGS_WEIGHT)
    spellings = Lookup(
        models.join(counts).select("model_name", smoothed_share.alias("own_share")),
        "model_name",
    )
    fallback_key = when(isnull("own_share"), features["model"])
    probability = coalesce("own_share", "model_share", lit(global_stats["share"]))
    return models.join(spellings.join(sales).withColumn("model", fallback_key)).select(
        *sales.columns,
        probability.alias("electric_probability"),
        (probability > 0.5).alias("predicted_electric"),
    )
