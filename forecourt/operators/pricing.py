"""Price distribution analysis: quantiles, outliers and tiers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    element_at,
    isnotnull,
    lit,
    when,
)

from forecourt.functions.columns import with_pushdown_barrier
from forecourt.functions.rules import has_real_price, has_regular_price
from forecourt.functions.text import is_filled
from forecourt.operators.joins import Lookup
from forecourt.operators.medians import compute_lower_medians
from forecourt.operators.sketches import approx_quantiles
from forecourt.workspace import checkpoint_and_measure

QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}

OUTLIER_FACTOR = 2.0

# Midpoints of three equal-width bins over the regular price range.
INITIAL_TIER_CENTERS = (100_000.0, 160_000.0, 220_000.0)
MAX_TIER_ITERATIONS = 20
_PRICES_PER_TASK = 100_000


def _filter_priced_sales(silver: DataFrame) -> DataFrame:
    return silver.filter(has_real_price() & is_filled("model_name"))


def approx_price_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per model in a single pass."""
    estimates = approx_quantiles(
        _filter_priced_sales(silver), "model_name", "price", QUANTILES
    )
    return estimates.withColumnRenamed("rows", "priced_rows")


def find_price_outliers(silver: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return sales priced more than ``factor`` times below or above their model's exact median."""
    sales = _filter_priced_sales(silver).select(
        "sale_id", "vin_number", "model_name", "price"
    )
    price = col("price")
    median = col("median_price")
    direction = when(price < median / factor, "low").when(
        price > median * factor, "high"
    )
    return (
        Lookup(compute_lower_medians(sales, "model_name", "price"), "model_name")
        .join(sales, "inner")
        .withColumnRenamed("median", "median_price")
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )


def cluster_price_tiers(
    silver: DataFrame,
    centers: Sequence[float] = INITIAL_TIER_CENTERS,
    max_iterations: int = MAX_TIER_ITERATIONS,
) -> DataFrame:
    """Cluster regular prices into tiers with k-means, starting from the ascending ``centers``.

    Silver is scanned once to count sales per price. Each iteration aggregates those counts and
    collects one row per tier to the driver.
    """
    price_counts, stats = checkpoint_and_measure(
        silver.filter(has_regular_price()).groupBy("price").count(), prices=count("*")
    )
    price_counts = price_counts.coalesce(
        max(1, math.ceil(stats["prices"] / _PRICES_PER_TASK))
    )
    agg_exprs = [
        (F.sum(col("price") * col("count")) / F.sum("count")).alias("mean_price"),
        F.sum("count").alias("cars_sold"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    nearest_tier = _nearest_tier(len(centers)).alias("tier")
    sizes = None
    for _ in range(max_iterations):
        # Pass the centers as a column so they aren't inlined and iterations reuse generated code.
        with_centers = price_counts.withColumn(
            "centers", with_pushdown_barrier(lit(list(centers)))
        )
        tiers = with_centers.groupBy(nearest_tier).agg(*agg_exprs)
        tier_rows = tiers.collect()
        means = {row.tier: row.mean_price for row in tier_rows}
        centers = [
            means.get(tier, center) for tier, center in enumerate(centers, start=1)
        ]
        # Tiers are contiguous price ranges, so unchanged sizes mean that no sale was reassigned.
        sizes, previous_sizes = {row.tier: row.cars_sold for row in tier_rows}, sizes
        if sizes == previous_sizes:
            break

    tier = col("id").cast("int")
    all_tiers = silver.sparkSession.range(1, len(centers) + 1, 1, 1).select(
        tier.alias("tier"), element_at(lit(centers), tier).alias("center_price")
    )
    return all_tiers.join(tiers.drop("mean_price"), "tier", "left").fillna(
        {"cars_sold": 0}
    )


def _nearest_tier(num_tiers: int) -> Column:
    """Return the 1-based index of the center nearest to ``price``; ties go to the lower tier."""
    distances = array(
        *(F.abs(col("price") - col("centers")[i]) for i in range(num_tiers))
    )
    return array_position(distances, array_min(distances)).cast("int")
