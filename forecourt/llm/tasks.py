"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.storage import Location
from forecourt.workspace import new_workspace_path

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20
# Several copies of each batch are held outside the JVM heap. Spark's default is 64 MiB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# On-disk size thresholds that determine whether a table is repartitioned before processing.
_LEAST_BYTES_PER_TASK = 1 << 20
_WELL_SPLIT_BYTES_PER_CORE = 4 << 20

_PACKAGE_NAME = __name__.partition(".")[0]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text``, followed by any ``extra_columns``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text(), *extra_columns)


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table by its first column. Large tables already have enough splits.

    Parquet splits only at row group boundaries, and one row group can hold an entire small corpus.
    """
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _LEAST_BYTES_PER_TASK)
    if size_bytes > n_cores * _WELL_SPLIT_BYTES_PER_CORE or n_partitions <= len(
        table.inputFiles()
    ):
        return table
    return table.repartition(n_partitions, table[0])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    prepare_tasks(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: StructType | str,
    size_column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice of about ``size`` bytes or elements of ``size_column``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, size_column, size)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    size_column: str = "text",
    size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into non-empty slices that exceed ``size`` by at most one row."""
    for batch in batches:
        column = batch[size_column]
        length_func = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy())[
            :-1
        ]
        boundaries = [*np.unique(row_offsets // size, return_index=True)[1], len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting the buffer of ``values`` at the given element offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        _ship_package(spark)
        _prepared_contexts.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    """Ship the zipped source via the shared workspace so executors added later can fetch it too."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [(_PACKAGE_NAME, files(_PACKAGE_NAME))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    target = Location(spark, f"{new_workspace_path(spark, _PACKAGE_NAME)}.zip")
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
