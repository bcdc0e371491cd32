"""Read and write sharded WARC archives with byte-for-byte deterministic output.

Pages are range-partitioned and sorted by ``page_id``. Each task writes one shard, with one gzip
member per record, and rolls over to a new file before exceeding the size limit. Files use a
temporary name until complete, and become part of the archive only when listed in the manifest,
which is written last. Task retries are idempotent: they replace files with identical ones.

Tasks access storage through ``pyarrow.fs``, which supports mounted paths, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    first,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from forecourt.llm.tasks import SLICE_BYTES, map_partitions, slice_batches
from forecourt.llm.warc_format import Capture, Record, format_record, parse_records
from forecourt.sources.storage import Location, escape_glob
from forecourt.workspace import write_scratch_table

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, records long, bytes long, sha256 string, "
    "first_page_id long, last_page_id long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, refers_to_record string"
)

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_MAX_SORT_KEY = (1 << 63) - 1


@dataclass(frozen=True)
class ArchiveLayout:
    """Writer settings that, together with the input pages, fully determine an archive's bytes.

    Each shard targets ``shard_bytes`` of uncompressed records. Small inputs are still split into up
    to ``min_shards`` shards of at least 1 MiB. The shard count is capped at ``max_shards``.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 8 << 30
    min_shards: int = 24
    max_shards: int = 50_000
    compression_level: int = 3

    def shard_count(self, total_bytes: int) -> int:
        min_parallelism = min(self.min_shards, total_bytes >> 20)
        return min(
            self.max_shards,
            max(1, min_parallelism, math.ceil(total_bytes / self.shard_bytes)),
        )


def write_warc(
    pages: DataFrame, directory: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to an archive in ``directory`` and return the manifest.

    The payload is the UTF-8 HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets the response record and the
    rest get revisit records. Null IDs sort last and null URLs are written as ``about:blank``.
    A duplicate row counts as another copy of its payload. A record above the file size limit gets
    its own file, and empty input produces an empty manifest. Other columns are ignored.

    Raises ``FileExistsError`` if a manifest exists. A failed run can be retried in the same directory.
    """
    spark = pages.sparkSession
    target_uri = Location(spark, directory).uri
    if Location(spark, f"{target_uri}/{MANIFEST}").exists():
        raise FileExistsError(f"There is an archive already: {target_uri}")

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    metadata = records.select(
        "page_id", "url", "digest", length("payload").alias("size")
    )
    index, row_count = write_scratch_table(metadata, "warc-index")
    boundaries = _compute_shard_boundaries(index, row_count, layout)

    # Union duplicate markers with their pages and sort them first, so payloads shuffle only once.
    page_window = Window.partitionBy("shard", "key", "anonymous", "digest")
    marker_first_window = page_window.orderBy(col("payload").isNotNull(), "url")
    running_window = marker_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sorted_records = (
        records.unionByName(
            _find_duplicate_payloads(index, layout), allowMissingColumns=True
        )
        .withColumns({"key": _sort_key(), "anonymous": col("page_id").isNull()})
        .withColumn("shard", _shard_index(col("key"), boundaries))
        .repartitionById(len(boundaries) + 1, col("shard"))
        .select(
            *("shard", "page_id", "url", "payload", "digest"),
            F.count("payload").over(running_window).alias("copy"),
            first("original").over(running_window).alias("original"),
        )
        .filter(col("payload").isNotNull())
    )
    manifest = map_partitions(
        sorted_records,
        lambda batches: _write_shards(batches, target_uri, layout),
        MANIFEST_SCHEMA,
    )

    staging_uri = f"{target_uri}/_{MANIFEST}-{uuid.uuid4().hex}"
    manifest.write.json(staging_uri)
    Location(spark, staging_uri).rename_to(f"{target_uri}/{MANIFEST}")
    return read_manifest(spark, target_uri)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a committed archive's manifest, which has one row per file."""
    manifest = Location(spark, f"{directory}/{MANIFEST}")
    manifest.require("archive's manifest")
    return spark.read.json(escape_glob(manifest.uri), MANIFEST_SCHEMA, mode="FAILFAST")


def read_warc(
    spark: SparkSession, directory: str, with_payloads: bool = True
) -> DataFrame:
    """Read the files listed in the manifest as one row per record, with the fields of ``Record``.

    Files are streamed. Digests and record counts are verified even when ``with_payloads`` is
    false. A corrupt archive fails the job.
    """
    source_uri = Location(spark, directory).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(source_uri, entry["file"], entry["records"]):
                buffer.append(
                    record if with_payloads else record._replace(payload=None)
                )
                buffered_bytes += _HEADER_BYTES + len(buffer[-1].payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield dict(zip(Record._fields, zip(*buffer)))
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield dict(zip(Record._fields, zip(*buffer)))

    manifest = read_manifest(spark, source_uri)
    shard_count = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return map_partitions(
        manifest.repartitionById(shard_count, col("shard")),
        read_partition,
        RECORD_SCHEMA,
    )


def _sort_key() -> Column:
    return coalesce("page_id", lit(_MAX_SORT_KEY))


def _compute_shard_boundaries(
    index: DataFrame, row_count: int, layout: ArchiveLayout
) -> list[int]:
    """Return the lower bound of each shard after the first, roughly balancing bytes per shard.

    Spark's range partitioner samples randomly. To stay deterministic, this picks boundaries from a
    hash-based sample of a few keys per shard, weighted by record size.
    """
    total_bytes = row_count * _HEADER_BYTES + (index.agg(F.sum("size")).first()[0] or 0)
    shard_count = layout.shard_count(total_bytes)
    sample_size = shard_count * _SAMPLES_PER_SHARD
    sample_hash = pmod(
        xxhash64("page_id", "digest"), lit(max(1, total_bytes // sample_size))
    )
    sample = index.filter(sample_hash < col("size") + _HEADER_BYTES).select(
        _sort_key().alias("key")
    )
    capped_sample = sample.distinct().orderBy(xxhash64("key")).limit(2 * sample_size)
    keys = sorted(capped_sample.toArrow()["key"].to_pylist())
    return sorted(
        {
            keys[len(keys) * shard // shard_count]
            for shard in range(1, shard_count)
            if keys
        }
    )


def _shard_index(key: Column, boundaries: list[int]) -> Column:
    """Return the shard index: the number of sorted boundaries <= ``key``, found by binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<long>")
    strides = array(
        *(lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1))
    )

    def advance(acc: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc)

    return aggregate(strides, lit(0), advance)


def _find_duplicate_payloads(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return ``page_id``, ``digest`` and the ``original`` page for pages with duplicate payloads."""
    eligible = index.filter(col("size") >= layout.min_revisit_bytes)
    original = F.min(
        struct(col("page_id").isNull().alias("anonymous"), "page_id", "url")
    )
    payloads = eligible.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    # Materialise before joining so Spark can split partitions skewed by heavily duplicated payloads.
    duplicates, _ = write_scratch_table(
        payloads.filter("copies > 1").drop("copies"), "warc-copies"
    )
    return eligible.select("page_id", "digest").join(duplicates, "digest").distinct()


def _write_shards(
    batches: Iterator[pa.RecordBatch], directory: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write sorted rows to their shard files and yield a manifest entry for each file."""
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        file = _ArchiveFile(directory, shard, 0)
        for row in shard_rows:
            gzip_member = gzip.compress(
                _serialize_row(row, layout.date), layout.compression_level, mtime=0
            )
            if file.size and file.size + len(gzip_member) > layout.max_file_bytes:
                yield file.commit()
                file = _ArchiveFile(directory, shard, file.serial + 1)
            file.append(row["page_id"], gzip_member)
        yield file.commit()


def _serialize_row(row: dict, date: str) -> bytes:
    capture = Capture(row["page_id"], row["url"], row["copy"])
    original_page = row["original"]
    is_revisit = original_page is not None and (
        original_page["page_id"] != capture.page_id or capture.copy > 1
    )
    original = (
        Capture(original_page["page_id"], original_page["url"]) if is_revisit else None
    )
    return format_record(capture, row["payload"], row["digest"], date, original)


class _ArchiveFile:
    """Write a WARC file to a temporary path unique to this attempt, and rename it on commit."""

    def __init__(self, directory: str, shard: int, serial: int) -> None:
        self.serial, self.size = serial, 0
        self._files, path = _resolve_file_system(directory)
        self._entry = {
            "file": f"{shard:05}-{serial:05}.warc.gz",
            "shard": shard,
            "records": 0,
        }
        self._path = f"{path}/{self._entry['file']}"
        self._draft = f"{self._path}.{uuid.uuid4().hex}.open"
        self._files.create_dir(path)
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()

    def append(self, page_id: int | None, gzip_member: bytes) -> None:
        self._stream.write(gzip_member)
        self._digest.update(gzip_member)
        self.size += len(gzip_member)
        self._entry.setdefault("first_page_id", page_id)
        self._entry.update(last_page_id=page_id, records=self._entry["records"] + 1)

    def commit(self) -> dict[str, list]:
        self._stream.close()
        self._files.move(self._draft, self._path)
        entry = self._entry | {"bytes": self.size, "sha256": self._digest.hexdigest()}
        return {column: [value] for column, value in entry.items()}


def _read_file(directory: str, name: str, expected_records: int) -> Iterator[Record]:
    fs, path = _resolve_file_system(directory)
    count = 0
    with fs.open_input_stream(f"{path}/{name}", "gzip") as stream:
        for count, record in enumerate(
            parse_records(io.BufferedReader(stream, 1 << 20)), 1
        ):
            yield record
    if count != expected_records:
        raise ValueError(
            f"{name} holds {count} records, but the manifest says {expected_records}."
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))
