"""Tests that hot keys are detected and handled correctly, with no extra shuffle for other keys."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col, when

from forecourt.operators.skew import build_hot_key_filter
from forecourt.queries import feed, feed_sql, silver, silver_sql
from tests.support import (
    after,
    assert_same_rows,
    track_shuffle_rows,
    collect_dicts,
    record,
    run_sql,
    sale,
    write_tables,
)

NUM_ROWS = 10_000


@pytest.fixture(scope="module")
def distinct_dir(tmp_path_factory) -> str:
    """Write a dataset in which every VIN and sale ID is unique."""
    vins = [f"V{n}" for n in range(NUM_ROWS)]
    tables = {"bronze_records": map(record, vins), "silver_sales": map(sale, vins)}
    return write_tables(tmp_path_factory.mktemp("distinct"), **tables)


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory) -> str:
    """Write synthetic data with hot, non-hot and missing keys, duplicates and invalid prices."""
    rng = random.Random(0)

    def sample_key() -> str | None:
        return rng.choices(
            ["hot", f"k{rng.randrange(500)}", None, "", " "], [6, 11, 1, 1, 1]
        )[0]

    records = [
        record(
            sample_key(),
            rng.choice(["1", "1.0", "1", "2", "NaN", "0", None]),
            sale_id=rng.choice(["hot", sample_key()]),
            model_name=rng.choice(["Alpha", "Alpha", "Alpha", sample_key()]),
            landed_at=after(minutes=20 * rng.randrange(500)),
        )
        for _ in range(NUM_ROWS)
    ]
    prices = [1.0, -2.5, math.nan, None]
    sales = [
        sale(sample_key(), rng.choice(prices), sale_id=sample_key())
        for _ in range(NUM_ROWS)
    ]
    tables = {
        "bronze_records": records + records[::7],
        "silver_sales": sales + sales[::7],
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


def test_hot_key_filter_matches_frequent_keys_with_few_false_positives(spark):
    bucket = col("id") % 10
    key = when(bucket == 0, "hot").when(bucket > 1, col("id").cast("string"))
    df = spark.range(50_000).select(key.alias("key"))
    is_hot = build_hot_key_filter(df, "key")
    hot_df = df.filter(is_hot)
    non_hot_df = df.filter(~is_hot)
    assert hot_df.filter("key = 'hot' OR key IS NULL").count() == 10_000
    assert hot_df.count() == 50_000 - non_hot_df.count() < 10_500


@pytest.mark.parametrize("size", [0, 10, 1_000_000])
def test_uniformly_distributed_keys_are_never_hot(spark, size):
    df = spark.range(size)
    assert df.filter(~build_hot_key_filter(df, "id")).count() == size


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            feed.vehicle_sale_history, feed_sql.VEHICLE_SALE_HISTORY, id="history"
        ),
        pytest.param(
            feed.conflicting_vehicle_sales,
            feed_sql.CONFLICTING_VEHICLE_SALES,
            id="vins",
        ),
        pytest.param(silver.reused_sale_ids, silver_sql.REUSED_SALE_IDS, id="ids"),
    ],
)
def test_query_matches_sql_with_hot_and_non_hot_keys(spark, mixed_dir, query, sql):
    assert_same_rows(query(spark, mixed_dir), run_sql(sql, mixed_dir).to_pylist())


def test_vehicle_sale_history_shuffles_non_hot_keys_once(spark, distinct_dir):
    with track_shuffle_rows(spark) as shuffle_row_counts:
        assert (
            len(collect_dicts(feed.vehicle_sale_history(spark, distinct_dir)))
            == NUM_ROWS
        )
    assert sum(shuffle_row_counts) // NUM_ROWS == 1


def test_reused_sale_ids_shuffles_non_hot_keys_once(spark, distinct_dir):
    with track_shuffle_rows(spark) as shuffle_row_counts:
        assert collect_dicts(silver.reused_sale_ids(spark, distinct_dir)) == []
    assert sum(shuffle_row_counts) // NUM_ROWS == 1
