"""Global ranking for tables of any size, in descending order with NaN last.

A rank is 1 plus the number of rows with a larger value, so ties share the same rank.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, rank

from forecourt.functions.measures import magnitude_bucket, nan_to_null
from forecourt.operators.joins import Lookup
from forecourt.workspace import checkpoint_and_measure

# Tables with at most this many rows are ranked with an unpartitioned window.
MAX_GLOBAL_WINDOW_ROWS = 10_000


def with_ranks(
    df: DataFrame,
    rank_columns: Mapping[str, str],
    max_window_rows: int = MAX_GLOBAL_WINDOW_ROWS,
) -> DataFrame:
    """Add ranks using ``rank_columns``, which maps output names to the numeric columns to rank."""
    ranked, stats = checkpoint_and_measure(df, rows=count("*"))
    add_rank = (
        _rank_with_global_window
        if stats["rows"] <= max_window_rows
        else _rank_in_buckets
    )
    for name, column in rank_columns.items():
        ranked = add_rank(ranked.withColumn("_amount", nan_to_null(column)), name).drop(
            "_amount"
        )
    return ranked


def _rank_with_global_window(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(
        name, rank().over(Window.orderBy(desc("_amount"))).cast("long")
    )


def _rank_in_buckets(df: DataFrame, name: str) -> DataFrame:
    """Compute global ranks by ranking distinct amounts in parallel within narrow buckets.

    Only the bucket totals, which are bounded in number, go through an unpartitioned window and are
    broadcast.
    """
    value_counts = (
        df.groupBy("_amount").count().withColumn("band", magnitude_bucket("_amount"))
    )
    offsets = (
        value_counts.groupBy(col("band").alias("totalled_band"))
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "in_higher_bands",
            _count_preceding_rows(Window.orderBy(desc("totalled_band"))),
        )
        .drop("count")
    )
    offset_in_bucket = _count_preceding_rows(
        Window.partitionBy("band").orderBy(desc("_amount"))
    )
    ranks = value_counts.join(
        broadcast(offsets), col("band").eqNullSafe(col("totalled_band"))
    ).select("_amount", (col("in_higher_bands") + offset_in_bucket + 1).alias(name))
    return Lookup(ranks, "_amount").join(df)


def _count_preceding_rows(window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum("count").over(preceding_window), lit(0))
