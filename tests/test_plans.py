"""Tests that query plans scale to large inputs: few scans, column pruning, partial aggregation."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, sqrt, when, xxhash64

from forecourt.operators import audit, identity
from forecourt.operators.files import parse_files, repartition_for_parsing
from forecourt.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from forecourt.queries import dashboard
from forecourt.queries.index import all_queries
from forecourt.sources.tables import read_table
from tests.support import track_input_rows, track_shuffle_bytes, settings, read_rows

SCAN = "FileScan parquet"
SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_cleaning_and_audit_share_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    records_df = parse_files(read_table(spark, sample_dir, "bronze_files"))
    plan = plan_of(audit.aggregate_cleaning_counts(records_df))
    assert (plan.count(SCAN), plan.count(SHUFFLE)) == (1, 1)
    assert "partial_min" in plan.split(SHUFFLE)[1]


@pytest.mark.parametrize(("files", "shuffles"), [(100, 0), (100_000, 1), (10**12, 0)])
def test_repartition_for_parsing_skips_tiny_and_large_tables(
    spark, plan_of, files, shuffles
):
    files_df = spark.range(files).select(col("id").cast("string").alias("file_name"))
    assert plan_of(repartition_for_parsing(files_df)).count(SHUFFLE) == shuffles


def test_gold_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.gold_preview(spark, sample_dir))
    assert get_scanned_columns(plan) == {"sale_id", "model_name", "price"}
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(price\)", plan)
    assert "partial_sum" in plan.split(SHUFFLE)[1]


def test_silver_preview_has_no_sort_or_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.silver_preview(spark, sample_dir))
    assert "CollectLimit 20" in plan and "Exchange" not in plan and "Sort" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_sales", 0),
        ("missed_sales", 0),
        ("cleaning_audit", 1),
        ("gold_audit", 1),
        ("daily_revenue", 1),
        ("report_reconciliation", 1),
        ("cleaning_audit_by_day", 2),
        ("model_metrics_from_feed", 2),
        ("bronze_field_census", 2),
        ("field_profile", 2),
        ("late_arrivals", 2),
        ("model_country_totals", 2),
        ("conflicting_vehicle_sales", 3),
    ],
)
def test_query_scans_table_once_without_python_udfs(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert (plan.count(SCAN), plan.count(SHUFFLE)) == (1, shuffles)
    assert "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    ["approx_price_quantiles", "approx_distinct_vehicles", "approx_frequent_vins"],
)
def test_sketches_are_built_in_one_scan_and_merged_in_two_stages(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert (plan.count(SCAN), plan.count(SHUFFLE)) == (1, 2)
    assert "Python" not in plan and "Join" not in plan
    for stage in plan.split(SHUFFLE)[1:]:
        assert re.search(r"partial_(kll|hll|approx_top_k)_", stage)


def test_counting_sale_ids_per_vehicle_does_not_shuffle_prices(spark):
    def measure_downstream_shuffle_bytes(price) -> int:
        records_df = spark.range(20_000).select(
            col("id").cast("string").alias("sale_id"),
            lit("V").alias("vin_number"),
            lit("Alpha").alias("model_name"),
            price.alias("price"),
        )
        with track_shuffle_bytes(spark) as shuffle_bytes:
            assert (
                identity.conflicting_vehicle_sales(records_df).collect()[0].sale_ids
                == 20_000
            )
        *downstream_bytes, _ = filter(None, shuffle_bytes)
        return sum(downstream_bytes)

    one_price = lit(1.0)
    many_prices = sqrt(col("id") + 1)
    assert measure_downstream_shuffle_bytes(
        many_prices
    ) < 1.2 * measure_downstream_shuffle_bytes(one_price)


def test_lookup_over_broadcast_limit_uses_single_skew_join(spark, plan_of):
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"), xxhash64("id")
    )
    scaled_down_conf = {
        BROADCAST_LIMIT_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, scaled_down_conf):
        joined_df = Lookup(spark.range(89_990).toDF("key"), "key").join(
            skewed_df, "anti"
        )
        assert len(joined_df.collect()) == 7
    final_plan = plan_of(joined_df).split("Initial Plan")[0]
    assert final_plan.count("Join") == final_plan.count("SortMergeJoin(skew=true)") == 1
    assert final_plan.count("Range") == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("silver_upsert", "silver_sales"),
        ("gold_incremental_update", "silver_sales"),
        ("daily_revenue_backfill", "silver_sales"),
        ("land_bronze", "bronze_files"),
    ],
)
def test_lookups_over_broadcast_limit_add_no_extra_scans(
    spark, sample_dir, name, table
):
    def count_full_scans(limit: int) -> int:
        with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}), track_input_rows(
            spark
        ) as input_counts:
            all_queries()[name](spark, sample_dir).write.format("noop").mode(
                "overwrite"
            ).save()
        return sum(count // table_row_count for count in input_counts)

    table_row_count = len(read_rows(sample_dir, table))
    assert 0 < count_full_scans(limit=1) <= count_full_scans(limit=10**8)


def test_read_bronze_scans_files_once(spark, sample_dir, caplog):
    # The key field check stops after one batch, which at the default size is the whole sample.
    small_batch_conf = {"spark.sql.parquet.columnarReaderBatchSize": "100"}
    with settings(spark, small_batch_conf), track_input_rows(spark) as input_counts:
        all_queries()["read_bronze"](spark, sample_dir)
    assert input_counts.count(len(read_rows(sample_dir, "bronze_files"))) == 1
    assert re.search(r"Skipped \d+ malformed", caplog.text)
