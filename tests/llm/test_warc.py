"""Tests for WARC round trips, deterministic output and rejection of incomplete or corrupt archives."""

from __future__ import annotations

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from forecourt.llm import queries, queries_sql
from forecourt.llm.warc import ArchiveLayout, read_manifest, read_warc, write_warc
from forecourt.llm.warc_format import Capture, format_record, parse_records
from forecourt.sources.storage import Location
from tests.llm.corpus import make_pages_df, generate_text, run_sql
from tests.support import SimulatedCrash, assert_same_rows, collect_dicts, crash_at_call

SMALL_FILE_LAYOUT = ArchiveLayout(max_file_bytes=6_000, shard_bytes=50_000)
# Synthetic payload that mimics the start of another WARC record.
FAKE_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
PAYLOADS = [
    *(generate_text(n if n % 3 else 0, 60) for n in range(150)),
    *[None, "", "x" * 99, "x" * 100, "é" * 50, FAKE_HEADER_PAYLOAD, "\x00🚗"] * 2,
    generate_text(1, 12_000),
]
ROWS = [(100 - n, f"https://site.example/{n}", html) for n, html in enumerate(PAYLOADS)]


def read_archive_files(archive_dir) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in Path(archive_dir).glob("*.warc.gz")
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "crawl 100%")
    write_warc(make_pages_df(spark, ROWS), archive_dir, SMALL_FILE_LAYOUT)
    return archive_dir


def test_pages_round_trip_through_response_and_revisit_records(spark, archive):
    records_df = read_warc(spark, archive)
    expected = run_sql(queries_sql.WARC_RECORDS, pages=make_pages_df(spark, ROWS))
    assert_same_rows(records_df.select(expected.column_names), expected.to_pylist())
    records_by_id = {
        record["record_id"]: record for record in collect_dicts(records_df)
    }
    restored = [
        (
            record["page_id"],
            record["url"],
            records_by_id[record["refers_to_record"] or record_id]["payload"],
        )
        for record_id, record in records_by_id.items()
    ]
    assert_same_rows(
        restored, [(page_id, url, (html or "").encode()) for page_id, url, html in ROWS]
    )


def test_files_contain_sorted_page_ranges_within_size_limit(spark, archive):
    manifest = sorted(
        collect_dicts(read_manifest(spark, archive)), key=lambda entry: entry["file"]
    )
    files = read_archive_files(archive)
    all_page_ids = []
    assert len(files) == len(manifest) > len({entry["shard"] for entry in manifest}) > 2
    for entry in manifest:
        content = files[entry["file"]]
        page_ids = [
            record.page_id
            for record in parse_records(io.BytesIO(gzip.decompress(content)))
        ]
        assert len(content) == entry["bytes"] and (
            len(content) <= 6_000 or len(page_ids) == 1
        )
        assert hashlib.sha256(content).hexdigest() == entry["sha256"]
        assert (page_ids[0], page_ids[-1]) == (
            entry["first_page_id"],
            entry["last_page_id"],
        )
        all_page_ids += page_ids
    assert all_page_ids == sorted(row[0] for row in ROWS)


def test_interrupted_write_is_unreadable_and_retry_is_byte_identical(
    spark, archive, tmp_path
):
    output_dir = str(tmp_path)
    reordered_df = make_pages_df(spark, ROWS[::-1]).repartition(3)
    with crash_at_call(Location, "rename_to"), pytest.raises(SimulatedCrash):
        write_warc(reordered_df, output_dir, SMALL_FILE_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, output_dir)
    write_warc(reordered_df, output_dir, SMALL_FILE_LAYOUT)
    assert read_archive_files(output_dir) == read_archive_files(archive) and not list(
        tmp_path.glob("*.open")
    )
    with pytest.raises(FileExistsError):
        write_warc(reordered_df, output_dir)

    # Deliberately empty one file so it no longer matches the manifest.
    min(tmp_path.glob("*.warc.gz")).write_bytes(gzip.compress(b""))
    with pytest.raises(PythonException, match="manifest says"):
        read_warc(spark, output_dir).collect()


def test_handles_duplicate_rows_null_ids_and_url_escaping(spark, tmp_path):
    html = "x" * 100
    unsafe_url = "https://site.example/é\r\nWARC-Type: made up"
    rows = [(None, None, html), *[(5, unsafe_url, html), (None, "u", "y" * 100)] * 2]
    write_warc(make_pages_df(spark, rows), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    escaped_url = "https://site.example/%C3%A9%0D%0AWARC-Type:%20made%20up"
    assert records_df.select("record_id").distinct().count() == len(rows)
    assert_same_rows(
        records_df.select("page_id", "url", "record_type", "refers_to"),
        [
            (5, escaped_url, "response", None),
            (5, escaped_url, "revisit", 5),
            (None, None, "revisit", 5),
            (None, "u", "response", None),
            (None, "u", "revisit", None),
        ],
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_rejects_corrupted_or_truncated_records():
    digest = hashlib.sha256(b"hello").digest()
    record = format_record(
        Capture(1, "u"), b"hello", digest, "2025-01-01T00:00:00Z", None
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    # Deliberately corrupt the record by altering its payload or truncating it.
    for corrupted in (
        record.replace(b"hello", b"jello"),
        record[:-6],
        record[:40],
        record[1:],
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))


def test_query_matches_sql(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    expected = run_sql(queries_sql.WARC_RECORDS, pages=pages_df)
    query_fn = queries.warc_round_trip
    result_df = query_fn(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
