"""Single-pass estimates from mergeable sketches. Only the sketches are shuffled, not the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

# 2^14 registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# With this many counters, the frequency error is below 0.03% of the total row count.
_MAX_TRACKED_VALUES = 10_000
# At this size, the quantile rank error is below 0.15% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2_048
_MERGE_GROUPS = 512


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group for the first of two merge stages, so no task gets a sketch from every input split."""
    return df.groupBy(*keys, spark_partition_id() % _MERGE_GROUPS)


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the non-null values estimated to occur in at least ``min_share`` of the non-null rows.

    Returns the column, ``estimated_rows`` and the exact ``total_rows``. At most ``1 / min_share``
    values can qualify.
    """
    max_tracked = lit(_MAX_TRACKED_VALUES)
    partial_sketches = _group_for_partial_merge(df.filter(isnotnull(column))).agg(
        call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
            "sketch"
        ),
        count("*").alias("total_rows"),
    )
    # Group by a constant so that empty input yields no groups; merging zero sketches is an error.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / min_share))
    )
    return merged.select(
        inline(top_k).alias(column, "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * min_share)


def approx_quantiles(
    df: DataFrame, key: str, column: str, ranks: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of a double column per key, with the exact count as ``rows``."""
    partial_sketches = _group_for_partial_merge(df, key).agg(
        kll_sketch_agg_double(column, _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged = partial_sketches.groupBy(key).agg(
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in ranks.items()
    )
    return merged.select(
        key, kll_sketch_get_n_double("sketch").alias("rows"), *estimates
    )


def approx_running_distinct(df: DataFrame, date_column: str, column: str) -> DataFrame:
    """Return exact ``rows`` and estimated ``distinct_values`` and ``distinct_to_date`` per date.

    The cumulative union processes one sketch per date, so its cost is bounded by the date range.
    """
    partial_sketches = _group_for_partial_merge(df, date_column).agg(
        count("*").alias("rows"),
        hll_sketch_agg(column, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    daily_sketches = partial_sketches.groupBy(date_column).agg(
        F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch")
    )
    window = Window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        date_column,
        "rows",
        hll_sketch_estimate("sketch").alias("distinct_values"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "distinct_to_date"
        ),
    )
