"""Tests that merges and backfills count each record exactly once, even after a crash."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from forecourt.operators.metrics import compute_daily_series, compute_model_metrics
from forecourt.plans import incremental
from forecourt.plans.rebuild import silver_to_gold
from forecourt.schemas import FEED, LEGACY_SILVER, SILVER, TEXT, build_schema
from forecourt.sources import layers
from forecourt.sources.storage import Location
from tests.support import (
    START,
    SimulatedCrash,
    after,
    assert_same_rows,
    make_df,
    record,
    sale,
    crash_at_call,
    write_parquet,
)

STORED_SALES = [
    sale("V1", 10.0, dealer="D1"),
    sale("V1", 20.0, model_name="Gone"),
    sale("V2", 40.0, dealer="D2", sale_timestamp="2025-06-01"),
    sale(None, 80.0),
]
FEED_RECORDS = [
    record("V1", "100", country="South", landed_at=after(days=2)),
    record("V1", "200", landed_at=after(days=1)),
    record("V1", "0", landed_at=after(days=3)),
    record("V3", "400", model_name="Beta", is_electric="yes"),
]
LATER_RECORDS = [record("V2", "800"), record("V4", "1600", sale_timestamp="2024-01-01")]


@pytest.fixture
def silver(tmp_path) -> str:
    return write_parquet(
        tmp_path / "silver", STORED_SALES, build_schema(SILVER, dealer=TEXT)
    )


@pytest.fixture
def summary(tmp_path) -> str:
    return str(tmp_path / "summary")


def make_feed_df(spark, *batches):
    return make_df(spark, [row for batch in batches for row in batch], FEED)


def test_upsert_writes_full_rows_and_timestamps_only_upserted_rows(spark, silver):
    now = after(days=9)
    merged_df = incremental.upsert_silver(
        make_feed_df(spark, FEED_RECORDS), silver, at=now
    )
    columns = (
        "vin_number",
        "price",
        "country",
        "is_electric",
        "dealer",
        "processed_timestamp",
    )
    expected = [
        ("V1", 100.0, "South", False, None, now, "updated"),
        ("V2", 40.0, "North", False, "D2", START, "kept"),
        ("V3", 400.0, "North", True, None, now, "inserted"),
        (None, 80.0, "North", False, None, START, "kept"),
    ]
    assert_same_rows(merged_df.select(*columns, "outcome"), expected)
    assert_same_rows(
        spark.read.parquet(silver).select(*columns), [row[:-1] for row in expected]
    )


def test_upsert_rewrites_only_files_with_updated_vins(spark, silver, tmp_path):
    write_parquet(tmp_path / "silver", [sale("V8"), sale("V9")], SILVER)
    affected_file, unaffected_file = sorted(Path(silver).iterdir())
    affected_file = affected_file.rename(
        affected_file.with_name("first run+%20.parquet")
    )
    stat_before = unaffected_file.stat()
    merged_df = incremental.upsert_silver(make_feed_df(spark, FEED_RECORDS), silver)
    assert merged_df.count() == 6 and not affected_file.exists()
    assert (unaffected_file.stat().st_ino, unaffected_file.stat().st_mtime) == (
        stat_before.st_ino,
        stat_before.st_mtime,
    )
    assert [file.name for file in tmp_path.glob("_history/**/*.parquet")] == [
        affected_file.name
    ]


def test_upsert_migrates_legacy_silver_schema(spark, tmp_path, summary):
    silver = write_parquet(tmp_path / "silver", [sale("V1", 10)], LEGACY_SILVER)
    write_parquet(tmp_path / "silver", [sale("V2", 20)], LEGACY_SILVER)
    incremental.merge_feed(make_feed_df(spark, [record("V1", "0.5")]), silver, summary)
    assert_same_rows(spark.read.parquet(silver).select("price"), [(0.5,), (20.0,)])
    assert_same_rows(spark.read.parquet(summary), [("Alpha", 20.5, 2)])


@pytest.mark.parametrize(
    ("alone", "with_silver"),
    [
        (incremental.update_gold, incremental.merge_feed),
        (incremental.backfill_daily_series, incremental.backfill_feed),
    ],
)
def test_second_feed_is_rejected_until_first_is_merged(
    spark, tmp_path, summary, alone, with_silver
):
    silver = write_parquet(tmp_path / "silver", [sale("V1", 1.0)], SILVER)
    first_df = make_feed_df(spark, [record("V2", "10")])
    second_df = make_feed_df(spark, [record("V3", "100")])
    alone(first_df, silver, summary)
    for job in (alone, with_silver):
        with pytest.raises(incremental.UnmergedFeedError):
            job(second_df, silver, summary)
    with_silver(first_df, silver, summary)
    alone(second_df, silver, summary)
    assert spark.read.parquet(summary).first()[1:] == (111.0, 3)


def test_successive_merges_update_gold_incrementally(spark, silver, summary):
    silver_to_gold(spark, silver, summary)
    with crash_at_call(incremental, "silver_to_gold"):
        for records in (FEED_RECORDS, LATER_RECORDS, LATER_RECORDS):
            incremental.merge_feed(make_feed_df(spark, records), silver, summary)
    assert_same_rows(
        spark.read.parquet(summary), [("Alpha", 2580.0, 4), ("Beta", 400.0, 1)]
    )


@pytest.mark.parametrize("rename", [1, 2, 3, 4, 5])
def test_merge_recovers_from_crash_when_feed_has_new_records(
    spark, silver, summary, rename
):
    silver_to_gold(spark, silver, summary)
    with crash_at_call(Location, "rename_to", rename, after_it=True), pytest.raises(
        SimulatedCrash
    ):
        incremental.merge_feed(make_feed_df(spark, FEED_RECORDS), silver, summary)
    incremental.merge_feed(
        make_feed_df(spark, FEED_RECORDS, LATER_RECORDS), silver, summary
    )
    assert_same_rows(
        spark.read.parquet(summary), [("Alpha", 2580.0, 4), ("Beta", 400.0, 1)]
    )
    assert_same_rows(
        spark.read.parquet(summary), compute_model_metrics(spark.read.parquet(silver))
    )


def test_update_gold_is_idempotent(spark, silver, summary):
    for _ in range(2):
        updated_df = incremental.update_gold(
            make_feed_df(spark, FEED_RECORDS), silver, summary
        )
        assert_same_rows(
            updated_df, [("Alpha", 220.0, 3, 1, 1), ("Beta", 400.0, 1, 1, 0)]
        )


def test_stale_gold_is_recomputed_from_silver(spark, silver, summary, tmp_path):
    silver_to_gold(spark, silver, summary)
    write_parquet(tmp_path / "silver", [sale("V9", 5.0, model_name="Beta")], SILVER)
    incremental.update_gold(make_feed_df(spark, FEED_RECORDS), silver, summary)
    assert_same_rows(
        spark.read.parquet(summary), [("Alpha", 220.0, 3), ("Beta", 405.0, 2)]
    )


def test_backfill_is_idempotent(spark, silver, summary):
    for _ in range(2):
        restated_df = incremental.backfill_daily_series(
            make_feed_df(spark, FEED_RECORDS), silver, summary
        )
        assert_same_rows(
            restated_df,
            [(date(2025, 6, 1), 40.0, 40.0, 0), (date(2025, 6, 20), 110.0, 510.0, 1)],
        )
    assert_same_rows(
        spark.read.parquet(summary),
        [(date(2025, 6, 1), 40.0, 1), (date(2025, 6, 20), 510.0, 4)],
    )


def test_backfill_deduplicates_by_lowest_price_regardless_of_model(
    spark, silver, summary
):
    duplicates = [
        record("V7", "9", model_name="Alpha"),
        record("V7", "5", model_name="Beta"),
    ]
    restated_df = incremental.backfill_daily_series(
        make_feed_df(spark, duplicates), silver, summary
    )
    assert_same_rows(
        restated_df.filter("added_sales > 0"), [(date(2025, 6, 20), 110.0, 115.0, 1)]
    )


@pytest.mark.parametrize(
    ("step", "after_it"),
    [("upsert_layer", False), ("upsert_layer", True), ("mark_built_from", False)],
)
def test_backfill_is_consistent_with_silver_after_crash_recovery(
    spark, silver, summary, step, after_it
):
    incremental.silver_to_daily_series(spark, silver, summary)
    with crash_at_call(layers, step, after_it=after_it), pytest.raises(SimulatedCrash):
        incremental.backfill_feed(make_feed_df(spark, FEED_RECORDS), silver, summary)
    incremental.backfill_feed(
        make_feed_df(spark, FEED_RECORDS, LATER_RECORDS), silver, summary
    )
    silver_df = layers.read_layer(spark, silver, SILVER)
    assert silver_df.count() == len(STORED_SALES) + 2
    assert_same_rows(spark.read.parquet(summary), compute_daily_series(silver_df))
