"""Test that streaming results match batch results across micro-batches, restarts and replays."""

from __future__ import annotations

import json
import logging
import math
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans.upload import land_bronze
from forecourt.queries import streams_sql
from forecourt.schemas import FEED, SILVER
from forecourt.sources.bronze import BronzeStore
from forecourt.sources.layers import (
    MixedWritersError,
    append_to_layer,
    read_layer,
    stream_to_layer,
)
from forecourt.sources.storage import Location
from forecourt.sources.tables import (
    BATCH_BYTES_SETTING,
    TABLE_SCHEMAS,
    stream_parquet,
    table_path,
)
from forecourt.streaming import aggregates, ingest, repeats, stored_state
from forecourt.streaming.runner import LARGE_STATE_CONF, StreamRun, monitor_query
from tests.support import (
    after,
    assert_same_rows,
    track_input_rows,
    record,
    run_sql,
    sale,
    settings,
    crash_at_call,
    read_rows,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that adds a Parquet file to the input directory and returns its stream."""

    def add_input_file(rows, schema=FEED):
        return stream_parquet(
            spark, write_parquet(tmp_path / "input", rows, schema), schema
        )

    return add_input_file


def delete_last_commit(run: StreamRun) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def play(awkward_dir, arrive, run):
    """Provide a helper that streams a table through a query in three batches of shuffled rows.

    The query restarts between batches, and the second batch is replayed.
    """

    def stream_in_batches(table, start_query):
        rows = read_rows(awkward_dir, table)
        random.Random(1).shuffle(rows)
        for batch_index in range(3):
            monitor_query(
                start_query(arrive(rows[batch_index::3], TABLE_SCHEMAS[table]))
            )
            if batch_index == 1:
                delete_last_commit(run)

    return stream_in_batches


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            aggregates.stream_gold_metrics,
            "bronze_records",
            streams_sql.STREAM_GOLD_METRICS,
        ),
        (
            aggregates.stream_daily_revenue,
            "silver_sales",
            streams_sql.STREAM_DAILY_REVENUE,
        ),
        (
            aggregates.stream_cleaning_monitor,
            "bronze_records",
            streams_sql.STREAM_CLEANING_MONITOR,
        ),
    ],
    ids=["gold", "daily", "quality"],
)
def test_aggregates_match_batch_sql(
    spark, awkward_dir, play, run, output, job, table, sql
):
    play(table, lambda stream_df: job(stream_df, output, run))
    assert_same_rows(spark.read.parquet(output), run_sql(sql, awkward_dir).to_pylist())


def test_bronze_landing_matches_batch_sql(spark, awkward_dir, play, run, output):
    store = BronzeStore(table_path(awkward_dir, "bronze_files"), output)
    play(
        "staged_files",
        lambda staged_df: ingest.stream_land_bronze(staged_df, store, run),
    )
    expected = run_sql(streams_sql.STREAM_LAND_BRONZE, awkward_dir)
    assert_same_rows(
        store.read(spark).select(expected.column_names), expected.to_pylist()
    )


def test_repeat_sale_alerts_match_batch_sql(spark, awkward_dir, play, run, output):
    silver = table_path(awkward_dir, "silver_sales")
    play(
        "bronze_records",
        lambda df: repeats.stream_repeat_sale_alerts(df, silver, output, run),
    )
    expected = run_sql(streams_sql.STREAM_REPEAT_SALE_ALERTS, awkward_dir)
    assert_same_rows(spark.read.parquet(output), expected.to_pylist())


def test_late_arriving_earlier_sale_reassigns_vehicle_model(spark, arrive, run, output):
    def update_gold(*records):
        monitor_query(aggregates.stream_gold_metrics(arrive(records), output, run))
        return spark.read.parquet(output)

    assert_same_rows(
        update_gold(
            record("V1", "NaN"), record("V2", "5"), record("V3", "7", model_name="Gone")
        ),
        [("Alpha", math.nan, 2), ("Gone", 7.0, 1)],
    )
    earlier = {"model_name": "Beta", "sale_timestamp": "2020-01-01"}
    assert_same_rows(
        update_gold(
            record("V1", "1", **earlier),
            record("V3", "2", **earlier),
            record("V2", "9"),
        ),
        [("Alpha", 5.0, 1), ("Beta", 3.0, 2)],
    )
    assert_same_rows(
        update_gold(
            record("V1", "30", sale_timestamp="2019-01-01"),
            record("V3", "2", **earlier),
        ),
        [("Alpha", 35.0, 2), ("Beta", 2.0, 1)],
    )


def test_retracts_extreme_prices_without_precision_loss(
    spark, arrive, run, output, monkeypatch
):
    monkeypatch.setattr(stored_state, "BATCHES_PER_SNAPSHOT", 2)
    outliers = {"V1": "1.7e308", "V2": "1.7e308", "V3": "Infinity", "V4": "4.9e-324"}
    for records in (
        [record("V0", "0.25")],
        [record(vin, price) for vin, price in outliers.items()],
        [record(vin, "1", sale_timestamp="2020-01-01") for vin in ("V1", "V3")],
        [record(vin, "2", sale_timestamp="2021-01-01") for vin in outliers]
        + [record("V0", "9")],
    ):
        monitor_query(aggregates.stream_gold_metrics(arrive(records), output, run))
    assert collect_tuples(spark.read.parquet(output)) == [("Alpha", 6.25, 5)]


@pytest.mark.parametrize("job", ["gold", "alerts", "episodes"])
def test_small_batch_avoids_full_history_scan(
    spark, arrive, run, output, tmp_path, job
):
    vins = [f"V{n:05}" for n in range(40_000)]
    silver = write_parquet(
        tmp_path / "silver", [sale(vin, sale_id="old") for vin in vins], SILVER
    )
    start_query = {
        "gold": lambda df: aggregates.stream_gold_metrics(df, output, run),
        "alerts": lambda df: repeats.stream_repeat_sale_alerts(df, silver, output, run),
        "episodes": lambda df: repeats.stream_dedup_with_expiry(df, output, run),
    }[job]
    monitor_query(start_query(arrive(map(record, vins))))
    with track_input_rows(spark) as row_counts:
        monitor_query(start_query(arrive([record(vins[777], sale_id="another")])))
    assert 0 < sum(row_counts) < len(vins) / 3


def test_processes_files_with_old_modification_times(
    spark, arrive, run, output, tmp_path
):
    monitor_query(
        aggregates.stream_daily_revenue(arrive([sale("a", 1.0)], SILVER), output, run)
    )
    sales_df = arrive([sale("b", 2.0)], SILVER)
    old_mtime = time.time() - 60 * 24 * 3600
    os.utime(max((tmp_path / "input").iterdir()), (old_mtime, old_mtime))
    monitor_query(aggregates.stream_daily_revenue(sales_df, output, run))
    assert_same_rows(spark.read.parquet(output).drop("sale_date"), [(3.0, 2)])


def test_splits_backlog_by_configured_batch_size(spark, arrive, run, output):
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        for price in (1.0, 2.0, 4.0):
            backlog_df = arrive([sale("a", price)], SILVER)
    query = aggregates.stream_daily_revenue(backlog_df, output, run)
    monitor_query(query)
    assert query.lastProgress.batchId == 2
    assert_same_rows(spark.read.parquet(output).drop("sale_date"), [(7.0, 3)])


def test_daily_revenue_recovers_from_crash_during_upsert(spark, arrive, run, output):
    def run_batch(*sales):
        monitor_query(
            aggregates.stream_daily_revenue(arrive(sales, SILVER), output, run)
        )

    run_batch(sale("a", 1.0, sale_timestamp="2025-01-01"), sale("b", 2.0))
    with crash_at_call(Location, "rename_to", 2), pytest.raises(
        StreamingQueryException
    ):
        run_batch(sale("c", 4.0))
    run_batch()
    assert_same_rows(spark.read.parquet(output).drop("sale_date"), [(1.0, 1), (6.0, 2)])


def test_silver_deduplicates_vehicles_across_loose_files_and_uploads(
    spark, tmp_path, run, output, caplog
):
    caplog.set_level(logging.INFO, "forecourt")
    bronze_dir = tmp_path / "bronze"
    staging_dir = tmp_path / "staging"
    store = BronzeStore(str(bronze_dir))

    def write_sales_file(path, **prices):
        path.parent.mkdir(exist_ok=True)
        fields = {"sale_id": "s", "model_name": "Alpha"}
        sales = [
            dict(fields, vin_number=vin, price=price) for vin, price in prices.items()
        ]
        path.write_text(json.dumps(sales))

    def update_silver():
        monitor_query(ingest.stream_bronze_to_silver(store.stream(spark), output, run))
        return sorted(collect_tuples(read_layer(spark, output)))

    write_sales_file(bronze_dir / "a.json", V1=1, V2=0)
    (bronze_dir / "cut.json").write_text('{"made up": "and cut off')
    initial_rows = update_silver()
    assert "'malformed_files': 1" in caplog.text

    write_sales_file(bronze_dir / "b.json", V1=2, V2=3)
    update_silver()
    delete_last_commit(run)
    write_sales_file(staging_dir / "c.json", V2=4, V3=5)
    land_bronze(spark, str(staging_dir), store)
    final_rows = update_silver()
    assert final_rows[:1] == initial_rows
    assert [(row[1], row[3]) for row in final_rows] == [
        ("V1", 1.0),
        ("V2", 3.0),
        ("V3", 5.0),
    ]
    assert all(spark.conf.get(setting, None) is None for setting in LARGE_STATE_CONF)


def test_rejects_mixed_streaming_and_batch_writers(
    spark, arrive, run, output, tmp_path
):
    sales_df = arrive([sale("a")], SILVER)
    with pytest.raises(MixedWritersError):
        stream_to_layer(
            sales_df, write_parquet(tmp_path / "rebuilt", [sale("b")], SILVER)
        )
    monitor_query(run.start(spark, stream_to_layer(sales_df, output)))
    with pytest.raises(MixedWritersError):
        append_to_layer(read_layer(spark, output), output)


def test_sessions_are_independent_of_batch_boundaries(
    spark, awkward_dir, play, run, output
):
    play("bronze_records", lambda df: repeats.stream_dedup_with_expiry(df, output, run))
    expected = run_sql(streams_sql.STREAM_DEDUP_WITH_EXPIRY, awkward_dir)
    assert_same_rows(repeats.read_sessions(spark, output), expected.to_pylist())


def test_late_records_extend_and_merge_only_affected_sessions(
    spark, arrive, run, output
):
    def run_batch(*arrivals):
        records = [record(vin, landed_at=after(days=day)) for vin, day in arrivals]
        monitor_query(repeats.stream_dedup_with_expiry(arrive(records), output, run))

    def session(vin, first_day, last_day, count):
        return vin, after(days=first_day), after(days=last_day), count

    day_in_1960 = -65 * 365
    run_batch(("A", 99), ("A", 60), ("B", 31.5), ("C", 30))
    run_batch(("A", 0), ("A", 0), ("B", 1), ("C", 29.5))
    run_batch(("A", 30), ("D", day_in_1960))

    expected = [
        session("A", 0, 60, 4),
        session("A", 99, 99, 1),
        session("C", 29.5, 30, 2),
    ]
    expected += [session("B", 1, 1, 1), session("B", 31.5, 31.5, 1)]
    expected += [session("D", day_in_1960, day_in_1960, 1)]
    assert_same_rows(repeats.read_sessions(spark, output), expected)
    all_batches_df = spark.read.parquet(f"{output}/[0-9]*")
    assert all_batches_df.filter("vin_number = 'B'").count() == 2
    assert not Path(run.checkpoint, "state").exists()

    other_run = StreamRun(f"{run.checkpoint}-other")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        monitor_query(repeats.stream_dedup_with_expiry(arrive([]), output, other_run))
