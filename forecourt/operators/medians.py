"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

from forecourt.functions.measures import magnitude_bucket
from forecourt.operators.joins import Lookup


def compute_lower_medians(
    df: DataFrame, key: str, column: str, max_buckets: int = 65_536
) -> DataFrame:
    """Compute the exact lower ``median`` of a finite double column for each key.

    Groups are never sorted. Each pass builds a histogram with a bounded number of buckets and keeps
    the one containing the median, which the next pass subdivides. Two passes are enough for groups
    with millions of rows, and each further pass narrows the range by a factor of ``max_buckets``.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    values = df.select(key, col(column).alias("value"))
    null_rank = lit(None).cast("long")
    bucketed = values.withColumns(
        {"slice": magnitude_bucket(value), "wanted": null_rank}
    )
    refined_bucket = when(
        (col("rows") <= max_buckets) | (low == high), value
    ).otherwise(floor((value - low) / (high - low) * max_buckets))
    while True:
        median_buckets = Lookup(_find_median_buckets(bucketed, key), key)
        if median_buckets.table.filter(low < high).isEmpty():
            return median_buckets.table.select(key, low.alias("median"))
        bucketed = median_buckets.join(values, "inner").filter(value.between(low, high))
        bucketed = bucketed.withColumn("slice", refined_bucket)


def _find_median_buckets(bucketed: DataFrame, key: str) -> DataFrame:
    """Return each key's bucket containing the target rank, and the rank within that bucket.

    The target rank is read from ``wanted`` and defaults to the middle rank on the first pass.
    """
    histogram = bucketed.groupBy(key, "slice").agg(
        count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max("wanted").alias("wanted"),
    )
    key_window = Window.partitionBy(key)
    target_rank = coalesce("wanted", ceil(F.sum("rows").over(key_window) / 2))
    offset = F.sum("rows").over(key_window.orderBy("low")) - col("rows")
    return histogram.select(
        key, "rows", "low", "high", (target_rank - offset).alias("wanted")
    ).filter(col("wanted").between(1, col("rows")))
