"""Deterministic row selection: held-out folds, bounded samples and top rows by count."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, floor, lit, log2, pmod, xxhash64

_HASH_RANGE = 1 << 62
_BANDS_PER_DOUBLING = 8


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    The result is false for a null ``doc_id``.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, or all rows if there are fewer.

    The result is independent of partitioning. Rows are prefiltered by hash on the map side, so
    little more than the sample itself is shuffled.
    """
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(_HASH_RANGE))
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash <= int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows above the lowest ``count`` threshold that keeps at most ``max_rows``.

    The threshold comes from a histogram of a few hundred log-scale buckets. A sort with a limit
    would instead shuffle ``max_rows`` rows from every task to a single partition.
    """
    bucket = floor(_BANDS_PER_DOUBLING * log2("count"))
    cumulative_rows = 0
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) > max_rows:
            return counts.filter(bucket > bucket_id).toArrow()
    return counts.toArrow()
