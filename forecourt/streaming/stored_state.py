"""Parquet-backed state tables for looking up the keys of a micro-batch.

Files are sorted by key and use small pages, so Parquet's page index can locate a few keys without a
full scan. A batch with many keys scans the table, but shuffles only the matching rows as long as
the keys are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from forecourt.operators.dedup import dedup_by_key
from forecourt.operators.joins import Lookup
from forecourt.schemas import COUNT, build_schema
from forecourt.sources import layers
from forecourt.sources.storage import Location

# Maximum number of keys pushed down to the Parquet reader as a filter.
MAX_PUSHDOWN_KEYS = 500
ROWS_PER_PAGE = 500
# Write a full snapshot at this interval to bound the number of directories per read.
BATCHES_PER_SNAPSHOT = 64

_BATCH_COLUMN = "_batch"


def data_skipping_writer(df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Return a writer of key-sorted files with small pages, so :class:`BatchKeys` can skip data."""
    page_options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
    return df.sortWithinPartitions(*keys).write.options(**page_options)


class BatchKeys:
    """The keys of one micro-batch, given as a DataFrame of key columns."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys

    def narrow(self, table: DataFrame) -> DataFrame:
        """Pre-filter ``table`` to the batch's keys. Some non-matching rows may remain."""
        if len(self._sample) <= MAX_PUSHDOWN_KEYS:
            for key in set(self._keys.columns) & set(table.columns):
                table = table.filter(
                    col(key).isin(list({row[key] for row in self._sample}))
                )
            return table
        return (
            self._leading.join(table, "semi")
            if self._leading.keys_fit_broadcast
            else table
        )

    @cached_property
    def _sample(self) -> list:
        return self._keys.take(MAX_PUSHDOWN_KEYS + 1)

    @cached_property
    def _leading(self) -> Lookup:
        key = self._keys.columns[0]
        return Lookup(self._keys.select(key).distinct(), key)


@dataclass(frozen=True)
class BatchedTable:
    """A keyed table that stores each batch's changed rows in a directory named by batch ID.

    Each batch reads the table as of the previous batch and overwrites its own directory, so
    replaying a batch after a restart is idempotent.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]

    def after(self, batch_id: int, among: BatchKeys | None = None) -> DataFrame:
        """Return the latest row per key as of ``batch_id``; keys not in ``among`` may be skipped."""
        if batch_id < 0:
            return layers.create_empty_layer(self.spark, self.schema)
        batch_ids = range(batch_id - batch_id % BATCHES_PER_SNAPSHOT, batch_id + 1)
        rows = (
            self._read(batch_ids)
            if among is None
            else among.narrow(self._read(batch_ids))
        )
        return self._newest(rows) if len(batch_ids) > 1 else rows.drop(_BATCH_COLUMN)

    def latest(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        batch_dirs = Location(self.spark, self.folder).find("[0-9]*")
        return self.after(
            max((int(path.rsplit("/", 1)[1]) for path in batch_dirs), default=-1)
        )

    def commit(self, batch_id: int, changed: DataFrame) -> DataFrame:
        """Write a batch's new and changed rows, and return them as read back from storage."""
        if Location(self.spark, f"{self.folder}/{batch_id + 1}").exists():
            raise layers.MixedWritersError(
                f"{self.folder} belongs to another checkpoint."
            )
        rows = changed.select(
            *self.schema.names, lit(batch_id).cast(COUNT).alias(_BATCH_COLUMN)
        )
        if batch_id and not batch_id % BATCHES_PER_SNAPSHOT:
            prev_state = self.after(batch_id - 1).withColumn(
                _BATCH_COLUMN, lit(batch_id - 1)
            )
            rows = dedup_by_key(
                rows.unionByName(prev_state), self.keys, [-col(_BATCH_COLUMN)]
            )
        with layers.replacing(self.spark, f"{self.folder}/{batch_id}") as tmp_dir:
            data_skipping_writer(rows, self.keys).parquet(tmp_dir)
        return (
            self._read([batch_id])
            .filter(col(_BATCH_COLUMN) == batch_id)
            .drop(_BATCH_COLUMN)
        )

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            build_schema(self.schema, **{_BATCH_COLUMN: COUNT})
        )
        return reader.parquet(*(f"{self.folder}/{batch_id}" for batch_id in batch_ids))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return dedup_by_key(
            rows, self.keys, [-col(_BATCH_COLUMN)], columns=self.schema.names
        )
