"""Detect hot keys that would skew a shuffle and overload a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from forecourt.functions.measures import sum_or_zero
from forecourt.workspace import checkpoint_and_measure

_BUCKETS_PER_PARTITION = 64
# A bucket is hot if it exceeds both this share of an average shuffle partition and the row threshold.
_HOT_KEY_SHARE = 1 / 16
_HOT_KEY_ROW_THRESHOLD = 1_000


def build_hot_key_filter(df: DataFrame, key: str) -> Column:
    """Build a non-nullable predicate on ``key`` that matches every hot key in ``df``.

    The key column is scanned eagerly and counted by hash bucket, so tasks shuffle counts rather
    than keys. Only the hot bucket IDs are collected. Rare keys in those buckets also match, so use
    the predicate only to choose an execution strategy; it must not affect the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(key), lit(num_partitions * _BUCKETS_PER_PARTITION))
    counts, stats = checkpoint_and_measure(
        df.groupBy(bucket.alias("bucket")).count(), rows=sum_or_zero("count")
    )
    threshold = max(
        _HOT_KEY_ROW_THRESHOLD, _HOT_KEY_SHARE * stats["rows"] / num_partitions
    )
    return bucket.isin(
        [row.bucket for row in counts.filter(col("count") > threshold).collect()]
    )
