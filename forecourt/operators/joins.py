"""Join a large, possibly skewed DataFrame to a lookup table with one row per key."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from forecourt.functions.measures import sum_or_zero
from forecourt.workspace import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.forecourt.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_KEY = "_lookup_key"

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8

JoinType = Literal["inner", "left", "semi", "anti"]


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or -1 if Spark's automatic broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the hash table size for rows of scalars and arrays."""
    row_size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, StructType):
            row_size += _BYTES_PER_FIELD * (1 + len(field.dataType))
        elif isinstance(field.dataType, ArrayType):
            elements = col(field.name).cast("array<string>")
            row_size += octet_length(concat_ws(" " * _BYTES_PER_FIELD, elements))
    return sum_or_zero(row_size)


class Lookup:
    """A checkpointed lookup table of scalar and array columns, with one row per key.

    Per-model and per-vehicle tables grow with the data, so the join strategy depends on their
    measured size. A table within the broadcast limit is broadcast. A larger one uses a sort-merge
    join, where adaptive query execution splits skewed partitions across tasks. Either way, the
    other side is read once. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        self.key = key
        self.table, sizes = checkpoint_and_measure(
            table,
            whole=_estimate_size_bytes(table),
            keys=_estimate_size_bytes(table.select(key)),
        )
        limit = _get_broadcast_limit(table.sparkSession)
        self.fits_broadcast = sizes["whole"] <= limit
        self.keys_fit_broadcast = sizes["keys"] <= limit

    def join(
        self, df: DataFrame, how: JoinType = "left", on: str | None = None
    ) -> DataFrame:
        """Join ``df`` (left side) to the table using its column ``on`` (default: the key name)."""
        use_broadcast = (
            self.keys_fit_broadcast if how in ("semi", "anti") else self.fits_broadcast
        )
        return self._join(df, on or self.key, self.table, how, use_broadcast)

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column to ``df`` indicating whether each row's key is in the table."""
        keys = self.table.select(self.key, lit(True).alias(flag_column))
        joined = self._join(df, self.key, keys, "left", self.keys_fit_broadcast)
        return joined.withColumn(flag_column, isnotnull(flag_column))

    def keys_among(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return the table's keys found in ``df``, once per combination of ``extra_columns``.

        Rows are deduplicated before a shuffle join to avoid skew.
        """
        keys = df.select(self.key, *extra_columns)
        if self.keys_fit_broadcast:
            return self.join(keys, "semi").distinct()
        return self.join(keys.distinct(), "semi")

    def _join(
        self,
        df: DataFrame,
        on: str,
        table: DataFrame,
        how: JoinType,
        use_broadcast: bool,
    ) -> DataFrame:
        table = table.withColumnRenamed(self.key, _KEY)
        # The merge hint stops Spark from broadcasting based on its own, rougher size estimate.
        hinted = broadcast(table) if use_broadcast else table.hint("merge")
        return df.join(hinted, col(on).eqNullSafe(col(_KEY)), how).drop(_KEY)
