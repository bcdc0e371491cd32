"""Tests for the batch jobs from staging to the report, using directories of raw files.

All sales and malformed files are synthetic test data.
"""

from __future__ import annotations

import json
import logging
import math
from pathlib import Path

import pytest
from pyspark.sql import Observation

from forecourt.operators.cleaning import MissingFieldsError
from forecourt.plans import dashboard, maintenance, rebuild
from forecourt.plans.rebuild import CleaningAudit, GoldAudit, Lake, RunResult
from forecourt.plans.upload import land_bronze
from forecourt.schemas import BRONZE_FILES, GOLD, SILVER, STAGED_FILES
from forecourt.sources import layers, raw_files
from forecourt.sources.bronze import BronzeStore, list_source_files, read_bronze
from forecourt.sources.serving import ServingTable
from forecourt.sources.storage import Location
from forecourt.sources.tables import read_table, silver_layout_paths, table_path
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_df,
    settings,
    crash_at_call,
    read_rows,
    collect_tuples,
)


def make_sale_document(vin, price=100, model="Alpha", **fields):
    return {
        "sale_id": f"s-{vin}",
        "vin_number": vin,
        "model_name": model,
        "price": price,
        **fields,
    }


def write_files(directory, files) -> str:
    for name, content in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        text = content if isinstance(content, str) else json.dumps(content, indent=4)
        path.write_bytes(text.encode())
    return str(directory)


def read_payloads(spark, store) -> dict[str, str]:
    rows = collect_tuples(store.read(spark).select("file_name", "payload"))
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def lake(tmp_path) -> Lake:
    bronze_dir = tmp_path / "raw files"
    bronze_dir.mkdir()
    return Lake(
        BronzeStore(str(bronze_dir)),
        f"{tmp_path}/silver/sales",
        f"{tmp_path}/gold/models",
    )


SAMPLE_FILES = {
    "one.json": make_sale_document("V1", 100, sale_timestamp="2025-03-01"),
    "batch 2.json": [
        make_sale_document("V1", 999, sale_timestamp="2025-03-02"),
        make_sale_document("V2", "50", "Beta"),
    ],
    "free.json": make_sale_document("V3", 0),
    "blank id.json": make_sale_document("V4", sale_id="  "),
    "cut.json": '{"sale_id": "s',
    "UPPER.JSON": make_sale_document("X1"),
    "day=1/deep.json": make_sale_document("X2"),
    "_hidden.json": make_sale_document("X3"),
}
EXPECTED_RUN_RESULT = RunResult(
    5, CleaningAudit(1, 5, 1, 1, 1, 2), GoldAudit(2, 0, 2), published=True
)
EXPECTED_GOLD = [("Alpha", 100.0, 1), ("Beta", 50.0, 1)]


def test_upload_overwrites_same_name_files_and_keeps_others(spark, lake, tmp_path):
    write_files(lake.bronze.root, {"a.json": "old a", "b.json": "old b"})
    first_dir = write_files(
        tmp_path / "first", {"b.json": "b\r\n1", "c+ %20.json": "č", "sub/d.json": "d"}
    )
    second_dir = write_files(
        tmp_path / "second", {"b.json": "b 2", "e.txt": "e", "F.JSON": "f"}
    )
    assert [
        land_bronze(spark, staging_dir, lake.bronze)
        for staging_dir in (first_dir, second_dir)
    ] == [2, 1]
    assert read_payloads(spark, lake.bronze) == {
        "a.json": "old a",
        "b.json": "b 2",
        "c+ %20.json": "č",
    }


def test_empty_and_hidden_files_are_ingested_and_listed(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_files, "PAGE_FILES", 3)
    existing_files = {
        "old.json": "old",
        "none.json": "",
        "_a=b.json": "a",
        ".sub/deep.json": "deep",
    }
    staged_files = {"old.json": "", "_x.json": "x", ".y.json": "ý", "z.json": "z"}
    write_files(lake.bronze.root, existing_files)
    staging_dir = write_files(
        tmp_path / "staging", {**staged_files, "_SUCCESS": "", "_sub/no.json": "no"}
    )
    assert land_bronze(spark, staging_dir, lake.bronze) == len(staged_files)

    expected = {**existing_files, **staged_files}
    sizes_df = list_source_files(spark, lake.bronze).select("file_name", "size_bytes")
    assert_same_rows(
        sizes_df, [(name, len(text.encode())) for name, text in expected.items()]
    )
    maintenance.compact_bronze(spark, lake.bronze, f"{tmp_path}/all.parquet")
    assert read_payloads(spark, BronzeStore(f"{tmp_path}/all.parquet")) == expected


@pytest.mark.parametrize("every_payload", [False, True])
def test_executor_listing_of_hidden_files_matches_hadoop(
    spark, tmp_path, monkeypatch, every_payload
):
    hidden_files = {
        "_a.json": "á",
        "none.json": "",
        ".b.txt": "b",
        "s/_t/c+ %20.json": "c",
        "s/u/e": "",
    }
    ignored_files = {
        "_temporary/x.json": "x",
        "s/.spark-staging-1/y": "",
        ".gone.json.crc": "sum",
    }
    root = write_files(
        tmp_path / "a b+%20", {**hidden_files, **ignored_files, "seen.json": "s"}
    )
    Path(root, "_link").symlink_to(tmp_path / "nowhere")
    expected = list(
        raw_files._iter_skipped_files(Location(spark, root), "", every_payload)
    )
    assert {file["file_name"] for file in expected} == set(hidden_files)

    monkeypatch.delattr(Location, "entries")
    monkeypatch.delattr(Location, "read_bytes")
    files_df = raw_files.read_files(spark, root, every_payload=every_payload)
    actual_df = files_df.selectExpr(
        "file_name", "payload", "unix_micros(landed_at)", "size_bytes"
    )
    assert_same_rows(
        actual_df.filter("file_name != 'seen.json'"), [[*f.values()] for f in expected]
    )


def test_older_upload_run_does_not_overwrite_compacted_file(spark, lake, tmp_path):
    def upload(store, run_id):
        staged_rows = [
            {"file_name": "a.json", "upload_run": run_id, "payload": f"run {run_id}"}
        ]
        store.upload(make_df(spark, staged_rows, STAGED_FILES))

    upload(lake.bronze, 5)
    compacted_store = BronzeStore(f"{tmp_path}/all.parquet")
    maintenance.compact_bronze(spark, lake.bronze, compacted_store.root)
    upload(compacted_store, 2)
    assert read_payloads(spark, compacted_store) == {"a.json": "run 5"}
    land_bronze(
        spark,
        write_files(tmp_path / "staging", {"a.json": "the next run"}),
        compacted_store,
    )
    assert read_payloads(spark, compacted_store) == {"a.json": "the next run"}


def test_upload_requires_both_paths_but_allows_empty_input(spark, lake, tmp_path):
    staging_dir = write_files(tmp_path / "staging", {"notes.txt": "hi"})
    missing_dir = str(tmp_path / "missing")
    with pytest.raises(FileNotFoundError, match="staging"):
        land_bronze(spark, missing_dir, lake.bronze)
    with pytest.raises(FileNotFoundError, match="Bronze"):
        land_bronze(spark, staging_dir, BronzeStore(missing_dir))
    assert land_bronze(spark, staging_dir, lake.bronze) == 0
    assert not list(Path(lake.bronze.root).iterdir())


def test_restart_completes_partial_upload(spark, awkward_dir, tmp_path):
    root, staging_path = (
        table_path(awkward_dir, name) for name in ("bronze_files", "staged_files")
    )
    baseline_store, resumed_store = (
        BronzeStore(root, str(tmp_path / name)) for name in ("whole", "resumed")
    )
    resumed_store.upload(read_table(spark, awkward_dir, "staged_files").limit(50))
    for store in (baseline_store, resumed_store, resumed_store):
        land_bronze(spark, staging_path, store)
    assert read_payloads(spark, resumed_store) == read_payloads(spark, baseline_store)


def test_manifest_lists_files_skipped_by_cleaning(spark, lake, caplog):
    caplog.set_level(logging.INFO, "forecourt")
    write_files(lake.bronze.root, {"notes.txt": "é"})
    list_source_files(spark, lake.bronze)
    assert "has no input" in caplog.text
    write_files(lake.bronze.root, {"a.json": "{}", "sub/B.JSON": "{}"})
    assert_same_rows(
        list_source_files(spark, lake.bronze).drop("landed_at"),
        [
            ("notes.txt", 2, False, False),
            ("a.json", 2, True, True),
            ("sub/B.JSON", 2, True, False),
        ],
    )
    assert "has input" in caplog.text


def test_files_skipped_by_cleaning_are_not_opened(spark, lake):
    oversized_payload = "x" * 2_000
    write_files(
        lake.bronze.root,
        {
            "a.json": make_sale_document("V1"),
            "dump.bak": oversized_payload,
            "old/b.json": oversized_payload,
        },
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert rebuild.run_pipeline(spark, lake).cleaning.final_count == 1


def test_json_lines_yields_only_first_record_unless_multiline_is_disabled(spark, lake):
    lines = "\n".join(json.dumps(make_sale_document(vin)) for vin in ("V1", "V2"))
    write_files(lake.bronze.root, {"lines.json": lines + "\n", "cut.json": "{"})
    malformed_observation = Observation()
    assert read_bronze(spark, lake.bronze, malformed=malformed_observation).count() == 1
    assert malformed_observation.get == {"corrupt_count": 1}
    assert read_bronze(spark, lake.bronze, multiline=False).count() == 2


def test_read_bronze_requires_at_least_one_expected_field(spark, lake):
    write_files(
        lake.bronze.root, {"foreign.json": {"heartbeat": True, "nested": {"price": 1}}}
    )
    with pytest.raises(MissingFieldsError):
        read_bronze(spark, lake.bronze)
    write_files(lake.bronze.root, {"price.json": {"price": 1}})
    assert read_bronze(spark, lake.bronze).count() == 2


def test_pipeline_rebuilds_and_publishes_idempotently(spark, lake):
    write_files(lake.bronze.root, SAMPLE_FILES)
    table = ServingTable.in_process(spark)
    for _ in range(2):
        assert rebuild.run_pipeline(spark, lake, table) == EXPECTED_RUN_RESULT
    assert spark.read.parquet(lake.silver).schema == SILVER
    assert_same_rows(spark.read.parquet(lake.gold), EXPECTED_GOLD)
    assert_same_rows(table.read(spark), EXPECTED_GOLD)


@pytest.mark.parametrize("rename", [1, 2, 3, 4])
def test_pipeline_restart_after_crash_produces_same_counts(spark, lake, rename):
    write_files(lake.bronze.root, {"one.json": make_sale_document("V0")})
    rebuild.run_pipeline(spark, lake)
    write_files(lake.bronze.root, SAMPLE_FILES)
    with crash_at_call(Location, "rename_to", rename), pytest.raises(SimulatedCrash):
        rebuild.run_pipeline(spark, lake)
    assert (
        rebuild.run_pipeline(spark, lake, ServingTable.in_process(spark))
        == EXPECTED_RUN_RESULT
    )
    assert_same_rows(spark.read.parquet(lake.gold), EXPECTED_GOLD)


def test_database_failure_does_not_fail_pipeline(spark, lake):
    write_files(lake.bronze.root, SAMPLE_FILES)
    assert not rebuild.run_pipeline(
        spark, lake, ServingTable("jdbc:none:nothing")
    ).published
    assert_same_rows(spark.read.parquet(lake.gold), EXPECTED_GOLD)


def test_missing_bronze_store_fails_pipeline(spark, lake):
    with pytest.raises(FileNotFoundError):
        rebuild.run_pipeline(
            spark, Lake(BronzeStore(lake.gold + "-x"), lake.silver, lake.gold)
        )


@pytest.fixture
def old_outputs_stay(spark, lake):
    """Seed Silver and Gold, then assert on teardown that nothing was written."""

    def list_output_files():
        return [
            sorted(Path(path).parent.rglob("*")) for path in (lake.silver, lake.gold)
        ]

    for path in (lake.silver, lake.gold):
        layers.write_layer(spark.range(1), path)
    files_before = list_output_files()
    yield
    assert list_output_files() == files_before


@pytest.mark.parametrize(
    "files", [{}, {"notes.txt": "hi", "sub/a.json.bak": make_sale_document("V1")}]
)
def test_pipeline_without_input_files_is_noop(spark, lake, old_outputs_stay, files):
    write_files(lake.bronze.root, files)
    assert rebuild.run_pipeline(spark, lake) == RunResult()


@pytest.mark.parametrize("name", ["sub/a.json", "A.JSON", "_a.json"])
def test_pipeline_fails_when_all_json_files_are_skipped(
    spark, lake, old_outputs_stay, name
):
    write_files(lake.bronze.root, {name: make_sale_document("V1")})
    with pytest.raises(rebuild.UnreadInputError):
        rebuild.run_pipeline(spark, lake)


@pytest.mark.parametrize(
    "content",
    [
        {"x": 1},
        {"sale_id": "s", "model_name": "A", "price": 1},
        json.dumps(make_sale_document("V1"))[:-1],
    ],
)
def test_missing_key_field_fails_before_any_write(
    spark, lake, old_outputs_stay, content
):
    write_files(lake.bronze.root, {"a.json": content})
    with pytest.raises(MissingFieldsError, match="vin_number"):
        rebuild.run_pipeline(spark, lake)


@pytest.mark.parametrize(
    ("files", "audit"),
    [
        (
            [{"sale_id": "s", "vin_number": "V"}, {"model_name": "A"}],
            CleaningAudit(0, 2, 2),
        ),
        ([make_sale_document(None)], CleaningAudit(0, 1, 0, 1)),
    ],
)
def test_rejecting_all_records_writes_empty_layers_with_schema(
    spark, lake, files, audit
):
    write_files(
        lake.bronze.root, {f"{n}.json": content for n, content in enumerate(files)}
    )
    assert rebuild.run_pipeline(spark, lake) == RunResult(len(files), audit)
    for path, schema in ((lake.silver, SILVER), (lake.gold, GOLD)):
        layer_df = spark.read.parquet(path)
        assert layer_df.schema == schema and layer_df.isEmpty()


def test_unknown_fields_keep_their_types_without_dropping_rows(spark, lake, tmp_path):
    unknown_by_vin = {
        "V0": {},
        "V1": {
            "dealer": 7,
            "options": ["roof"],
            "trade_in": {"price": 1},
            "OBJECT<a.b`": {"": 1},
        },
        "V2": {"dealer": "7", "options": [], "trade_in": {"price": 2.5}, "none": None},
        "V3": {
            "Price": 3,
            "file_name": "f",
            "new_fields": True,
            "twins": {"a": 1, "A": {}},
        },
        "V4": {
            "s": 's"s\\',
            "[x]": ["[s]", "\n\u2028🚗"],
            "_unparsed_payload": "sound",
        },
        "V5": {"by_id": {f"id{n}": n for n in range(5_000)}},
        "V6": {f"id{n}": n if n % 2 else str(n) for n in range(1_500)},
    }
    files = {
        f"{vin}.json": make_sale_document(vin, **fields)
        for vin, fields in unknown_by_vin.items()
    }
    files["batch.json"] = [
        make_sale_document(f"W{vin}", **fields)
        for vin, fields in unknown_by_vin.items()
    ]
    unknown_by_vin |= {f"W{vin}": fields for vin, fields in unknown_by_vin.items()}
    duplicate_keys_json = (
        ', "dealer": {"k": 1, "k": 2}, "x": 1, "x": "text", "n": NaN, "y": "sy"}'
    )
    files |= {
        "repeats.json": json.dumps(make_sale_document("V7"))[:-1] + duplicate_keys_json,
        "cut.json": "{",
    }
    unknown_by_vin["V7"] = {"dealer": {"k": 2}, "x": "text", "n": "NaN", "y": "sy"}

    staging_dir = write_files(tmp_path / "staging", {**files, "blank.json": " "})
    baseline_result, _ = dashboard.refresh(spark, lake, staging_dir)
    result, _ = dashboard.refresh(spark, lake, keep_unknown_fields=True)
    silver_rows = collect_tuples(
        spark.read.parquet(lake.silver).select("vin_number", "new_fields")
    )
    assert result == baseline_result and result.cleaning == CleaningAudit(
        1, len(unknown_by_vin), final_count=len(unknown_by_vin)
    )
    assert {vin: json.loads(fields) for vin, fields in silver_rows} == unknown_by_vin


def test_gold_is_built_from_partitioned_silver(spark, lake):
    sales = [make_sale_document("V1", 100.0), make_sale_document("V2", 50.0, "Beta")]
    make_df(spark, sales, SILVER).write.partitionBy("model_name").parquet(lake.silver)
    assert_same_rows(
        rebuild.silver_to_gold(spark, lake.silver, lake.gold)[0], EXPECTED_GOLD
    )


def test_report_reflects_corrected_files_after_refresh(spark, lake, tmp_path):
    write_files(
        lake.bronze.root,
        {"a.json": [make_sale_document("V1"), make_sale_document("V2")], "b.json": "{"},
    )
    _, report_before = dashboard.refresh(spark, lake)
    assert collect_tuples(report_before["revenue_by_model"]) == [("Alpha", 200.0)]
    staging_dir = write_files(
        tmp_path / "staging",
        {"a.json": make_sale_document("V1", 7), "b.json": make_sale_document("V3", 1)},
    )
    result, report_after = dashboard.refresh(spark, lake, staging_dir)
    assert collect_tuples(report_after["revenue_by_model"]) == [("Alpha", 8.0)]
    assert (result.files_read, result.cleaning.corrupt_count) == (2, 0)


def test_compaction_writes_readable_store_with_each_file_once(
    spark, awkward_dir, tmp_path
):
    store = BronzeStore(table_path(awkward_dir, "bronze_files"))
    target = tmp_path / "all.parquet"
    source_files = read_rows(awkward_dir, "bronze_files")
    target_file_bytes = math.ceil(
        sum(len(file["payload"].encode()) for file in source_files) / 3
    )
    for _ in range(2):
        maintenance.compact_bronze(
            spark, store, str(target), file_bytes=target_file_bytes
        )
    assert len(list(target.glob("*.parquet"))) == 3
    compacted_df = BronzeStore(str(target)).read(spark)
    assert_same_rows(compacted_df.select(*BRONZE_FILES.fieldNames()), source_files)


def test_compaction_is_not_committed_when_validation_fails(
    spark, lake, tmp_path, monkeypatch
):
    write_files(lake.bronze.root, {"a.json": "before"})
    original_replacing = layers.replacing

    def modify_source_then_replace(*args):
        write_files(lake.bronze.root, {"a.json": "BEFORE"})
        return original_replacing(*args)

    monkeypatch.setattr(layers, "replacing", modify_source_then_replace)
    with pytest.raises(maintenance.CompactionError):
        maintenance.compact_bronze(spark, lake.bronze, str(tmp_path / "all.parquet"))
    assert not (tmp_path / "all.parquet").exists()


def test_quarantine_and_repair_preserve_all_columns(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "bronze_records")
    rejected_df = maintenance.quarantine_rejected_sales(
        records_df, str(tmp_path / "rejected")
    )
    assert rejected_df.columns == [*records_df.columns, "reason"]
    assert rejected_df.drop("reason").exceptAll(records_df).isEmpty()

    repaired_df = maintenance.repair_silver(
        spark, silver_layout_paths(awkward_dir), str(tmp_path / "new")
    )
    assert set(repaired_df.columns) == {
        *SILVER.fieldNames(),
        "dealer_code",
        "origin",
        "copies",
    }
