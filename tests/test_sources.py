"""Tests for layers, containers, JSON import and export, the serving table and synthetic sales."""

from __future__ import annotations

import json
import math
import uuid
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import assert_true, col

from forecourt import workspace
from forecourt.schemas import (
    AMOUNT,
    COUNT,
    GOLD,
    SALE,
    SALE_FIELDS,
    SILVER,
    TEXT,
    build_schema,
)
from forecourt.sources import layers, serving
from forecourt.sources.containers import read_parquet_tree
from forecourt.sources.json_records import read_json_records, write_json_records
from forecourt.sources.serving import ServingTable, publish_jdbc
from forecourt.sources.storage import Location
from forecourt.sources.synthetic import DEFAULT_MODELS, generate_sales
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    make_df,
    sale,
    settings,
    crash_at_call,
    collect_tuples,
    write_parquet,
)

AS_OF = datetime(2025, 7, 31, 12, 30, 15, 250)


def make_gold_df(spark, **revenues):
    rows = [
        {"model_name": name, "total_revenue": revenue, "cars_sold": 1}
        for name, revenue in revenues.items()
    ]
    return make_df(spark, rows, GOLD)


def test_layer_can_be_overwritten_with_data_derived_from_itself(spark, tmp_path):
    path = str(tmp_path / "numbers")
    assert layers.write_layer(spark.range(4), path) == 4
    assert (
        layers.write_layer(layers.read_layer(spark, path).filter("id > 1"), path) == 2
    )
    assert_same_rows(spark.read.parquet(path), [(2,), (3,)])
    assert_same_rows(read_parquet_tree(spark, str(tmp_path), GOLD), [(2,), (3,)])
    (previous_version_dir,) = tmp_path.glob("_history/numbers/*/old")
    assert spark.read.parquet(str(previous_version_dir)).count() == 4


def test_empty_layer_preserves_schema(spark, tmp_path):
    path = str(tmp_path / "gold")
    assert layers.write_layer(layers.create_empty_layer(spark, GOLD), path) == 0
    assert spark.read.parquet(path).schema == GOLD


def test_failed_write_leaves_layer_unchanged(spark, tmp_path):
    path = str(tmp_path / "numbers")
    layers.write_layer(spark.range(2), path)
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "on purpose").isNull()
    )
    with pytest.raises(Exception, match="on purpose"):
        layers.write_layer(failing_df, path)
    assert layers.read_layer(spark, path).count() == 2


@pytest.mark.parametrize(("failing_rename", "rows"), [(1, 2), (2, 5)])
def test_crash_during_swap_leaves_one_complete_version(
    spark, tmp_path, failing_rename, rows
):
    path = str(tmp_path / "numbers")
    layers.write_layer(spark.range(2), path)
    with crash_at_call(Location, "rename_to", failing_rename), pytest.raises(
        SimulatedCrash
    ):
        layers.write_layer(spark.range(5), path)
    assert layers.read_layer(spark, path).count() == rows


def test_missing_layer_raises_unless_read_with_empty_fallback(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        layers.read_layer(spark, str(tmp_path / "gold"))
    assert (
        layers.read_layer_or_empty(spark, str(tmp_path / "gold"), GOLD).schema == GOLD
    )


def test_upsert_replaces_only_matching_keys(spark, tmp_path):
    path = str(tmp_path / "gold")
    layers.upsert_layer(make_gold_df(spark, a=1.0, b=2.0), path, ["model_name"])
    for _ in range(2):
        layers.upsert_layer(make_gold_df(spark, b=5.0, c=None), path, ["model_name"])
    assert_same_rows(
        layers.read_layer(spark, path), make_gold_df(spark, a=1.0, b=5.0, c=None)
    )


def test_container_read_merges_schemas_across_directories(spark, tmp_path):
    int_schema = build_schema(price=COUNT, dealer=TEXT)
    float_schema = build_schema(currency=TEXT, price=AMOUNT)
    write_parquet(
        tmp_path / "old" / "year=2023", [{"price": 1, "dealer": "D"}] * 2, int_schema
    )
    write_parquet(
        tmp_path / "new files 100%", [{"price": 2.5, "currency": "EUR"}], float_schema
    )
    write_parquet(tmp_path / "new files 100%", [{"price": 3}], int_schema)
    write_parquet(tmp_path, [{"price": 4.5}], float_schema)
    write_parquet(tmp_path / "_temporary", [{"price": 9}], int_schema)
    (tmp_path / "notes.txt").write_text("not Parquet")

    assert_same_rows(
        read_parquet_tree(spark, str(tmp_path), SILVER).select(
            "price", "currency", "dealer"
        ),
        [
            *[(1.0, None, "D")] * 2,
            (2.5, "EUR", None),
            (3.0, None, None),
            (4.5, None, None),
        ],
    )


def test_container_read_skips_internal_dirs_but_includes_other_hidden_paths(
    spark, tmp_path
):
    schema = build_schema(price=AMOUNT)
    included = ["now", "_old", ".older", "_old/deep/_deeper", "_year=2023"]
    for price, subdir in enumerate(
        [*included, "_history/x", "now/_temporary/0", "_old/_history"]
    ):
        write_parquet(tmp_path / subdir, [{"price": float(price)}], schema)
    (file,) = Path(
        write_parquet(tmp_path / "renamed", [{"price": -1.0}], schema)
    ).iterdir()
    file.rename(file.with_name("_first.parquet"))
    container_df = read_parquet_tree(spark, str(tmp_path), SILVER)
    assert_same_rows(
        container_df, [(float(price),) for price in range(-1, len(included))]
    )


def test_container_read_uses_one_scan_per_schema_regardless_of_file_count(
    spark, tmp_path, capsys
):
    for subdir, data_type in (("old", COUNT), ("new", AMOUNT)):
        prices_df = spark.range(0, 12, 1, 6).select(
            col("id").cast(data_type).alias("price")
        )
        prices_df.write.parquet(str(tmp_path / "sales" / subdir))
    container_df = read_parquet_tree(spark, str(tmp_path), SILVER)
    container_df.explain()
    assert capsys.readouterr().out.count("InMemoryFileIndex(1 paths)") == 2
    assert_same_rows(container_df, [(float(price),) for price in range(12)] * 2)


def test_missing_or_empty_container_returns_empty_df(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not Parquet")
    for root in (tmp_path, tmp_path / "missing"):
        container_df = read_parquet_tree(spark, str(root), GOLD)
        assert container_df.schema == GOLD and container_df.isEmpty()


def test_unreadable_container_raises(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="No FileSystem"):
        read_parquet_tree(spark, "nowhere://silver/", SILVER)
    (tmp_path / "broken.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(Py4JJavaError, match="footer"):
        read_parquet_tree(spark, str(tmp_path), SILVER)


def test_export_with_one_record_per_file_writes_json_documents(spark, tmp_path):
    sales = make_df(
        spark, [sale("a"), sale("b", None, country='Ž"\n'), sale("a")], SALE
    )
    path = tmp_path / "export"
    write_json_records(sales.coalesce(1), str(path), records_per_file=1)
    documents = [json.loads(file.read_text("utf-8")) for file in path.glob("*.json")]
    assert [tuple(document) for document in documents] == [SALE_FIELDS] * 3
    assert_same_rows(documents, sales)
    assert_same_rows(read_json_records(spark, str(path)), sales)


def test_publish_overwrites_table_and_writes_non_finite_values_as_null(spark):
    table = ServingTable.in_process(spark)
    assert publish_jdbc(make_gold_df(spark, old=1.0, kept=2.0), table)
    assert publish_jdbc(
        make_gold_df(spark, kept=3.0, odd=math.nan, huge=math.inf), table
    )
    assert_same_rows(
        table.read(spark), make_gold_df(spark, kept=3.0, odd=None, huge=None)
    )
    assert table.read(spark).filter("model_name = 'kept'").count() == 1


def test_publish_logs_or_raises_when_database_is_unreachable(spark, caplog):
    unreachable_table = ServingTable("jdbc:derby:memory:never_created")
    assert not publish_jdbc(make_gold_df(spark, a=1.0), unreachable_table)
    assert "not published" in caplog.text
    with pytest.raises(Py4JJavaError):
        publish_jdbc(make_gold_df(spark, a=1.0), unreachable_table, best_effort=False)


def test_publish_fails_when_serving_table_has_duplicate_rows(spark, monkeypatch):
    gold_df = make_gold_df(spark, a=1.0)
    monkeypatch.setattr(ServingTable, "read", lambda *_: gold_df.union(gold_df))
    assert not publish_jdbc(gold_df, ServingTable.in_process(spark))


def test_serving_table_loads_from_settings_and_hides_credentials(spark):
    assert ServingTable.from_settings(spark) is None
    # The URL and credentials are dummy test values.
    options = dict(
        url="jdbc:none://host/db", table="gold", user="someone", password="made-up"
    )
    with settings(
        spark, {serving.SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        table = ServingTable.from_settings(spark)
    assert table == ServingTable(options.pop("url"), options.pop("table"), options)
    assert "made-up" not in repr(table)


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = len(list(checkpoint_dir.glob("*/rdd-*")))
    workspace.checkpoint(spark.range(3))
    scratch_df, row_count = workspace.write_scratch_table(spark.range(3), "numbers")
    assert len(list(checkpoint_dir.glob("*/rdd-*"))) == checkpoints_before + 1
    assert row_count == 3 and all(
        str(checkpoint_dir) in file for file in scratch_df.inputFiles()
    )


def test_local_fallbacks_are_disabled_on_cluster(cluster_without_shared_folder):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_without_shared_folder)
    assert ServingTable.in_process(cluster_without_shared_folder) is None


@pytest.fixture
def cluster_without_shared_folder():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    return session


def test_synthetic_sales_match_expected_schema_and_distributions(spark):
    sales = generate_sales(spark, 4_000, 1, AS_OF, vehicles=500)
    rows = collect_dicts(sales)
    assert sales.dtypes == layers.create_empty_layer(spark, SALE).dtypes
    assert len({row["sale_id"] for row in rows}) == 4_000
    assert {uuid.UUID(row["sale_id"]).version for row in rows} == {4}
    assert 490 < len({row["vin_number"] for row in rows}) <= 500
    assert {len(row["vin_number"]) for row in rows} == {14}
    assert 150 < sum(row["price"] == 0 for row in rows) < 250
    assert all(70_000 <= row["price"] <= 250_000 for row in rows if row["price"])
    assert {(row["model_name"], row["is_electric"]) for row in rows} == set(
        DEFAULT_MODELS.items()
    )
    ages = {AS_OF - datetime.fromisoformat(row["sale_timestamp"]) for row in rows}
    assert ages == {timedelta(days) for days in range(31)}


def test_synthetic_sales_depend_on_seed_but_not_on_partitioning(spark):
    def generate_rows(seed, num_partitions):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}):
            return collect_tuples(generate_sales(spark, 100, seed, AS_OF))

    assert generate_rows(1, "1") == generate_rows(1, "7") != generate_rows(2, "7")
