"""Read raw files into a DataFrame with one row per file.

A location ending in ``.parquet`` is a packed table that already has this shape. Any other location
is a directory of raw files. Spark reads these directly but skips empty and hidden files, so those
are listed separately and written to a scratch table one page at a time. For mounted directories
this runs on the executors. Other file systems require the Hadoop client, which is unavailable in
Python workers, so they are listed on the driver.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import BRONZE_FILES, COUNT, build_schema
from forecourt.sources.storage import WORKING_FOLDER, Location, is_working_folder
from forecourt.sources.tables import file_stream_reader, stream_parquet
from forecourt.workspace import (
    checkpoint_and_measure,
    new_workspace_path,
    write_scratch_table,
)

PAGE_FILES = 10_000
PAGE_BYTES = 16 * 1024**2

# Matches relative paths that Spark's file listing may skip.
_HIDDEN_PATH = r"(^|/)[_.]|\._COPYING_(/|$)"
_SIZED_FILES_SCHEMA = build_schema(BRONZE_FILES, size_bytes=COUNT)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"


def is_packed(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_files(
    spark: SparkSession,
    location: str,
    packed_schema: StructType = BRONZE_FILES,
    *,
    streaming: bool = False,
    every_payload: bool = False,
) -> DataFrame:
    """Recursively read all files at the location as a batch or streaming DataFrame.

    Each row has ``file_name``, the full text as ``payload`` and ``size_bytes``. A packed table
    adds the other columns of its schema; raw files add their modification time as ``landed_at``
    and are opened only if the payload is used.

    Payloads of hidden raw files are loaded only for uploadable files, unless ``every_payload`` is
    set. Streaming reads skip hidden and empty raw files, which cleaning would drop anyway.
    """
    if is_packed(location):
        packed_df = (
            stream_parquet(spark, location, packed_schema)
            if streaming
            else spark.read.schema(packed_schema).parquet(location)
        )
        return packed_df.withColumn("size_bytes", octet_length("payload").cast("long"))

    root = Location(spark, location)
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA) if streaming else spark.read
    files_df = reader.load(
        location, format="binaryFile", recursiveFileLookup=True
    ).select(
        _relative_path(root).alias("file_name"),
        col("content").cast("string").alias("payload"),
        col("modificationTime").alias("landed_at"),
        col("length").alias("size_bytes"),
    )
    visible_df = files_df.where(~col("file_name").rlike(_HIDDEN_PATH))
    skipped_df = None if streaming else _read_skipped_files(spark, root, every_payload)
    return visible_df if skipped_df is None else visible_df.unionByName(skipped_df)


def _read_skipped_files(
    spark: SparkSession, root: Location, every_payload: bool
) -> DataFrame | None:
    """Load empty and hidden files into a scratch table, or return None if there are none."""
    if root.uri.startswith("file:") and not root.is_file():
        mount = re.sub(_SCHEME_AND_HOST, "", root.uri)
        files = _list_on_executors(spark, mount)
        return (
            None if files is None else _read_on_executors(files, mount, every_payload)
        )
    scratch_path = None
    for page in _paginate_files(_iter_skipped_files(root, "", every_payload)):
        scratch_path = scratch_path or new_workspace_path(spark, "overlooked-files")
        arrow_table = pa.Table.from_pylist(page, to_arrow_schema(_SIZED_FILES_SCHEMA))
        spark.createDataFrame(arrow_table).coalesce(1).write.mode("append").parquet(
            scratch_path
        )
    return scratch_path and spark.read.schema(_SIZED_FILES_SCHEMA).parquet(scratch_path)


def _list_on_executors(spark: SparkSession, mount: str) -> DataFrame | None:
    """List any empty and hidden files under a mount, running one job per directory level."""
    schema = StructType.fromDDL(
        "file_name string, is_folder boolean, size_bytes long, millis long"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_dir(directory: str) -> Iterator[dict]:
        for entry in os.scandir(Path(mount, directory)):
            name = f"{directory}/{entry.name}".lstrip("/")
            is_folder = entry.is_dir()
            # Skip checksum files and broken symlinks, as Hadoop does.
            if re.fullmatch(r"(?s)(\..*)?\.crc", entry.name) or not (
                is_folder or entry.is_file()
            ):
                continue
            status = entry.stat()
            size = status.st_size
            mtime_ms = status.st_mtime_ns // 10**6
            is_empty_or_hidden = not size or re.search(_HIDDEN_PATH, name)
            if (
                not re.match(WORKING_FOLDER, entry.name)
                if is_folder
                else is_empty_or_hidden
            ):
                yield dict(
                    file_name=name,
                    is_folder=is_folder,
                    size_bytes=size,
                    millis=mtime_ms,
                )

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for name in batch[0].to_pylist()
            for row in scan_dir(name)
        )
        while page := list(islice(rows, PAGE_FILES)):
            yield pa.RecordBatch.from_pylist(page, arrow_schema)

    dirs_df = spark.range(1, numPartitions=1).select(lit(""))
    is_folder = col("is_folder")
    count_exprs = {"folders": count_if(is_folder), "files": count_if(~is_folder)}
    file_dfs = []
    while True:
        level_df, counts = checkpoint_and_measure(
            dirs_df.mapInArrow(list_dirs, schema), **count_exprs
        )
        if counts["files"]:
            file_dfs.append(level_df.where(~is_folder))
        if not counts["folders"]:
            return reduce(DataFrame.union, file_dfs) if file_dfs else None
        dirs_df = _repartition_by_file_name(
            level_df.where(is_folder).select("file_name")
        )


def _read_on_executors(files: DataFrame, mount: str, every_payload: bool) -> DataFrame:
    """Load the listed files into a scratch table, reading payloads only where needed."""
    arrow_schema = to_arrow_schema(_SIZED_FILES_SCHEMA)

    def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, page_bytes = [], 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            name, size = file["file_name"], file["size_bytes"]
            if (
                every_payload
                or not size
                or ("/" not in name and name.endswith(".json"))
            ):
                file["payload"] = (
                    Path(mount, name).read_bytes().decode(errors="replace")
                )
                page_bytes += size
            page.append({**file, "landed_at": 1000 * file["millis"]})
            if len(page) == PAGE_FILES or page_bytes >= PAGE_BYTES:
                yield pa.RecordBatch.from_pylist(page, arrow_schema)
                page, page_bytes = [], 0
        if page:
            yield pa.RecordBatch.from_pylist(page, arrow_schema)

    payloads_df = _repartition_by_file_name(files).mapInArrow(
        read_payloads, _SIZED_FILES_SCHEMA
    )
    return write_scratch_table(payloads_df, "overlooked-files")[0]


def _repartition_by_file_name(paths: DataFrame) -> DataFrame:
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "file_name"
    )


def _iter_skipped_files(
    directory: Location, prefix: str, every_payload: bool
) -> Iterator[dict]:
    for name, is_folder, size in directory.entries():
        if is_folder:
            if not is_working_folder(name):
                yield from _iter_skipped_files(
                    directory.child(name), f"{prefix}{name}/", every_payload
                )
        elif not size or re.search(_HIDDEN_PATH, prefix + name):
            file = directory.child(name)
            needs_payload = (
                every_payload or not size or (not prefix and name.endswith(".json"))
            )
            yield {
                "file_name": prefix + name,
                "payload": (
                    file.read_bytes().decode(errors="replace")
                    if needs_payload
                    else None
                ),
                "landed_at": 1000 * file.modified_millis(),
                "size_bytes": size,
            }


def _paginate_files(files: Iterator[dict]) -> Iterator[list[dict]]:
    page, payload_size = [], 0
    for file in files:
        page.append(file)
        payload_size += len(file["payload"] or "")
        if len(page) == PAGE_FILES or payload_size >= PAGE_BYTES:
            yield page
            page, payload_size = [], 0
    if page:
        yield page


def _relative_path(root: Location) -> Column:
    """Return a column with each file's path relative to the root.

    The path comes from the ``_metadata`` column, so filters on it are pushed down to the file
    listing and excluded files are never opened.
    """
    root_path = re.sub(_SCHEME_AND_HOST, "", root.uri).rstrip("/") + "/"
    encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root_path) + 1))
