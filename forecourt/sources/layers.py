"""Read and write layers: plain Parquet directories with atomic overwrites.

Spark's overwrite mode clears the target before writing, so a failed job loses the data and a job
cannot read the directory it overwrites. This module writes to a staging directory and then renames
it into place. Nothing is deleted: the previous contents of ``<parent>/<name>`` are archived in
``<parent>/_history/<name>/<time>/old``, which Spark's readers ignore.

A merge swaps individual files instead and archives only the files it replaces.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from forecourt.operators.dedup import dedup_by_key
from forecourt.sources.storage import Location
from forecourt.workspace import observe_row_count

_SWAP_MARKER_PREFIX = "_exchanging_"


class MixedWritersError(RuntimeError):
    """Streaming and batch writers share a directory; Spark would read only the stream's files."""


def create_literal_table(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as job metrics, without a Python worker."""
    structs = (
        struct(*(lit(row[field.name]).cast(field.dataType) for field in schema))
        for row in rows
    )
    rows_array = array(*structs).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def create_empty_layer(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer can prune from any plan."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _history_path(layer: Location) -> str:
    parent, name = layer.uri.rsplit("/", 1)
    if not name:
        raise ValueError(
            f"A layer must lie inside its container, not be its root: {layer.uri}"
        )
    return f"{parent}/_history/{name}"


def _generate_version_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def layer_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the layer exists, first recovering any interrupted overwrite or file swap."""
    layer = Location(spark, path)
    if layer.exists():
        for marker_path in layer.find(f"{_SWAP_MARKER_PREFIX}*"):
            _finish_swap(spark, layer, marker_path.rsplit(_SWAP_MARKER_PREFIX, 1)[1])
        return True
    for archived_path in Location(spark, _history_path(layer)).find("*/old")[-1:]:
        staging_dir = Location(spark, archived_path.removesuffix("old") + "new")
        if staging_dir.exists():
            staging_dir.rename_to(layer.uri)
    return layer.exists()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds.

    Concurrent writers to the same layer are not supported.
    """
    layer = Location(spark, path)
    version = f"{_history_path(layer)}/{_generate_version_id()}"
    staging_dir = Location(spark, f"{version}/new")
    yield staging_dir.uri
    if layer_exists(spark, path):
        layer.rename_to(f"{version}/old")
    # A concurrent reader may have already completed the second rename during recovery.
    if not layer.exists():
        staging_dir.rename_to(layer.uri)
    spark.catalog.refreshByPath(path)


def write_layer(df: DataFrame, path: str) -> int:
    """Overwrite the layer with ``df`` and return the number of rows written.

    ``df`` may be derived from the same layer. The schema is written even if there are no rows.
    """
    observed_df, observation = observe_row_count(df)
    with replacing(df.sparkSession, path) as staging_path:
        observed_df.write.parquet(staging_path)
    return observation.get["rows"]


def swap_files(df: DataFrame, path: str, files_to_replace: Sequence[str]) -> int:
    """Replace the given files of an unpartitioned layer with ``df`` and return its row count.

    The new files and a manifest of the old ones are staged first. A marker file in the layer then
    commits the swap; after an interruption, the next job to find the marker completes it. New files
    are added before old ones are removed, so even readers that ignore the marker never miss a row.
    """
    spark = df.sparkSession
    layer = Location(df.sparkSession, path)
    version = _generate_version_id()
    version_dir = Location(spark, f"{_history_path(layer)}/{version}")
    for name in files_to_replace:
        layer.child(name).require("file to replace")
    observed_df, observation = observe_row_count(df)
    observed_df.write.parquet(version_dir.child("arriving").uri)
    version_dir.child("retired/_names.json").write_bytes(
        json.dumps(list(files_to_replace)).encode()
    )
    layer.child(_SWAP_MARKER_PREFIX + version).touch()
    _finish_swap(spark, layer, version)
    return observation.get["rows"]


def _finish_swap(spark: SparkSession, layer: Location, version: str) -> None:
    version_dir = Location(spark, f"{_history_path(layer)}/{version}")
    for file in version_dir.find("arriving/*.parquet"):
        _move_idempotently(
            Location(spark, file), f"{layer.uri}/{file.rsplit('/', 1)[1]}"
        )
    for name in json.loads(version_dir.child("retired/_names.json").read_bytes()):
        _move_idempotently(layer.child(name), f"{version_dir.uri}/retired/{name}")
    _move_idempotently(
        layer.child(_SWAP_MARKER_PREFIX + version), f"{version_dir.uri}/_done"
    )
    spark.catalog.refreshByPath(layer.uri)


def _move_idempotently(file: Location, target: str) -> None:
    """Move the file unless an earlier attempt or a reader recovering the same swap already has."""
    try:
        file.rename_to(target)
    except (OSError, Py4JJavaError):
        if file.exists():
            raise


def require_layer(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the layer has never been written."""
    if not layer_exists(spark, path):
        raise FileNotFoundError(f"The layer does not exist: {path}")


def read_layer(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an existing layer. Pass ``schema`` to skip schema inference."""
    require_layer(spark, path)
    return spark.read.load(path, format="parquet", schema=schema)


def read_layer_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the layer, or return an empty DataFrame if it has never been written."""
    if not layer_exists(spark, path):
        return create_empty_layer(spark, schema)
    return spark.read.schema(schema).parquet(path)


def upsert_layer(updates_df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Upsert ``updates_df`` into the layer by ``keys``. The operation is idempotent.

    The whole layer is rewritten, which suits aggregates such as a daily series.
    """
    existing_df = read_layer_or_empty(updates_df.sparkSession, path, updates_df.schema)
    combined_df = updates_df.withColumn("_age", lit(0)).unionByName(
        existing_df.withColumn("_age", lit(1))
    )
    write_layer(
        dedup_by_key(combined_df, keys, ["_age"], columns=updates_df.columns), path
    )


def _is_streaming_layer(spark: SparkSession, path: str) -> bool:
    return Location(spark, f"{path}/_spark_metadata").exists()


def require_batch_layer(spark: SparkSession, path: str) -> None:
    """Raise :class:`MixedWritersError` for a streaming sink, whose readers ignore batch appends."""
    if _is_streaming_layer(spark, path):
        raise MixedWritersError(
            f"A stream writes {path}, so nothing else can append to it."
        )


def append_to_layer(df: DataFrame, path: str) -> None:
    """Append rows to a layer written by batch jobs."""
    require_batch_layer(df.sparkSession, path)
    df.write.mode("append").parquet(path)


def stream_to_layer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return an exactly-once append writer. This stream must be the layer's only writer."""
    spark = stream_df.sparkSession
    if not _is_streaming_layer(spark, path):
        if not read_layer_or_empty(spark, path, stream_df.schema).isEmpty():
            raise MixedWritersError(
                f"A stream would hide the rows that {path} holds already."
            )
    return stream_df.writeStream.format("parquet").option("path", path)


def get_layer_version(spark: SparkSession, path: str) -> str:
    """Return a version token that changes whenever the layer is overwritten or appended to."""
    layer = Location(spark, path)
    return hashlib.sha256(repr((layer.uri, layer.state())).encode()).hexdigest()[:32]


def _source_version_marker(spark: SparkSession, path: str, version: str) -> Location:
    return Location(spark, f"{path}/_built_from_{version}")


def mark_built_from(spark: SparkSession, path: str, version: str) -> None:
    """Record the layer's source version in a marker file. Overwriting the layer clears it."""
    _source_version_marker(spark, path, version).touch()


def is_built_from(spark: SparkSession, path: str, version: str) -> bool:
    """Return whether the layer is marked as built from exactly this source version."""
    return _source_version_marker(spark, path, version).exists()
