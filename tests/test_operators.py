"""Tests for the generic operators, checked against simple reference implementations."""

from __future__ import annotations

import math
import random
from statistics import median_low

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    lit,
    nullif,
    sort_array,
    when,
)

from forecourt.operators import cleaning
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import (
    dedup_by_key,
    get_earliest_sales,
    dedup_within_batches,
)
from forecourt.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from forecourt.operators.layouts import union_parts
from forecourt.operators.medians import compute_lower_medians
from forecourt.operators.ranking import with_ranks
from forecourt.schemas import AMOUNT, COUNT, FEED, FLAG, TEXT, build_schema
from forecourt.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, make_df, record, settings, collect_tuples


def table(spark, rows, **types):
    return make_df(
        spark, (dict(zip(types, row)) for row in rows), build_schema(**types)
    )


def test_dedup_orders_nan_after_numbers_and_nulls_last(spark):
    rows = [
        ("a", None, "x"),
        ("a", math.nan, "y"),
        ("b", math.nan, "x"),
        ("b", 9.0, "z"),
    ]
    rows += [(None, 1.0, None), (None, 1.0, "w"), ("c", None, None)]
    df = table(spark, rows, key=TEXT, price=AMOUNT, note=TEXT)
    assert_same_rows(
        dedup_by_key(df, ["key"], ["price"], count_as="rows"),
        [
            ("a", math.nan, "y", 2),
            ("b", 9.0, "z", 2),
            (None, 1.0, "w", 2),
            ("c", None, None, 1),
        ],
    )


def test_batch_dedup_keeps_all_keys_and_one_hot_key_row_per_task(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col).alias("key")
    deduped_df = dedup_within_batches(
        spark.range(0, 900, 1, 4).select(key, id_col), "key"
    )
    expected = {-1: 4, None: 4, **dict.fromkeys(range(1, 900, 3), 1)}
    assert dict(collect_tuples(deduped_df.groupBy("key").count())) == expected


def test_earliest_sale_ignores_invalid_earlier_records(spark):
    records = [
        record("V1", "0", sale_id="free", sale_timestamp="2025-01-01"),
        record("V1", sale_id="undated", sale_timestamp="junk"),
        record("V1", sale_id="first", sale_timestamp="2025-01-02T23:00:00-09:00"),
        record("V1", sale_id="after", sale_timestamp="2025-01-03T01:00:00+09:00"),
    ]
    earliest_df = get_earliest_sales(
        cleaning.get_valid_sales(make_df(spark, records, FEED))
    )
    assert collect_tuples(earliest_df.select("sale_id")) == [("first",)]


def test_cleaning_is_partition_independent_and_idempotent(spark, awkward_dir):
    def clean(df):
        return get_earliest_sales(cleaning.get_valid_sales(df))

    records_df = read_table(spark, awkward_dir, "bronze_records")
    assert_same_rows(clean(records_df.repartition(7)), clean(records_df))
    assert_same_rows(clean(clean(records_df)), clean(records_df))


def test_coercion_accepts_any_type_and_adds_missing_columns(spark):
    df = spark.sql("SELECT 7L AS whole, ' 8.5' AS text, array(1) AS list, 1 AS digit")
    for name in ("whole", "text", "list", "absent"):
        df = cleaning.coerce_column(df, name, AMOUNT)
    assert collect_tuples(cleaning.coerce_column(df, "digit", FLAG)) == [
        (7.0, 8.5, None, True, None)
    ]


def test_corrupt_records_are_counted_and_dropped(spark):
    records_df = make_df(spark, [record("a"), record("b", corrupt_record="")], FEED)
    clean_df = cleaning.drop_corrupt(records_df)
    for df, corrupt_count in ((records_df, 1), (clean_df, 0)):
        observation = Observation()
        assert (
            len(cleaning.observe_corrupt_count(df, observation).collect())
            == 1 + corrupt_count
        )
        assert observation.get == {"corrupt_count": corrupt_count}
    assert collect_tuples(cleaning.drop_corrupt(clean_df).select("vin_number")) == [
        ("a",)
    ]


def test_required_columns():
    cleaning.require_columns(["a"], ["a", "b"], how="any")
    with pytest.raises(cleaning.MissingFieldsError, match="fields: b"):
        cleaning.require_columns(["a"], ["a", "b"])
    with pytest.raises(cleaning.MissingFieldsError):
        cleaning.require_columns(["c"], ["a", "b"], how="any")


def test_union_widens_numeric_types_and_casts_type_conflicts_to_string(spark):
    old_df = spark.sql("SELECT 1L AS price, 17 AS dealer, true AS flag, NULL AS note")
    new_df = spark.sql(
        "SELECT 'yes' AS flag, 'D1' AS dealer, 2.5D AS price, 'EUR' AS currency"
    )
    assert collect_tuples(union_parts([old_df, new_df])) == [
        (1.0, "17", "true", None, None),
        (2.5, "D1", "yes", None, "EUR"),
    ]


@pytest.mark.parametrize("limit", ["0", "20000", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, how, limit):
    id_col = col("id")
    key = (
        when(id_col % 3 == 0, 0).when(id_col % 7 == 0, 1).when(id_col % 11 != 0, id_col)
    )
    left = spark.range(0, 6_000, 1, 4).select(
        key.alias("key"), (id_col % 2).alias("payload")
    )
    right = spark.range(0, 3_000, 2).select(
        nullif(id_col, lit(2)).alias("k"), id_col.alias("value")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        lookup = Lookup(right, "k")
    assert lookup.fits_broadcast == (limit == "1000000")
    expected = left.join(right, col("key").eqNullSafe(col("k")), how).drop("k")
    assert_same_rows(lookup.join(left, how, on="key"), expected)


def test_lookup_size_estimate_includes_array_columns(spark):
    arrays_df = spark.range(10).select(
        "id", array_repeat(lit("x" * 100), 10).alias("texts")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        lookup = Lookup(arrays_df, "id")
    assert lookup.keys_fit_broadcast and not lookup.fits_broadcast


@pytest.mark.parametrize("plain_window_rows", [0, 1_000])
def test_rank_is_one_plus_count_of_larger_values(spark, plain_window_rows):
    rng = random.Random(3)
    amounts = [
        math.nan,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        5e-324,
        -1e300,
        1e308,
    ]
    amounts += [rng.choice([1, -1]) * (1e6 + rng.randrange(9_000)) for _ in range(400)]
    rows = [(n, amount, rng.randrange(30)) for n, amount in enumerate(amounts)]
    df = table(spark, rows, n=COUNT, amount=AMOUNT, size=COUNT)

    def rank(value, values):
        non_nan_values = [other for other in values if not math.isnan(other)]
        return 1 + sum(math.isnan(value) or other > value for other in non_nan_values)

    sizes = [size for *_, size in rows]
    assert_same_rows(
        with_ranks(df, {"by_amount": "amount", "by_size": "size"}, plain_window_rows),
        [(n, a, size, rank(a, amounts), rank(size, sizes)) for n, a, size in rows],
    )


@pytest.mark.parametrize("max_slices", [4, 65_536])
def test_lower_medians_are_exact_regardless_of_value_spread(spark, max_slices):
    rng = random.Random(5)
    groups = {
        "single": [3.0],
        "even": [4.0, 1.0, 3.0, 2.0],
        "equal": [7.5] * 50,
        "close": [1e5 + rng.random() for _ in range(300)],
        "wide": [
            rng.choice([1, -1]) * 10 ** rng.uniform(-300, 300) for _ in range(101)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = compute_lower_medians(
        table(spark, rows, key=TEXT, x=AMOUNT), "key", "x", max_slices
    )
    assert dict(collect_tuples(medians)) == {
        key: median_low(values) for key, values in groups.items()
    }


def assert_connected_components(spark, edges, edges_per_task):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_task)}
    ):
        labels = connected_components(
            table(spark, edges, a=COUNT, b=COUNT), edges_per_task
        )
    groups = labels.groupBy("leader").agg(sort_array(collect_list("vertex")))
    expected = brute_force.components(edge for edge in edges if edge[0] != edge[1])
    assert sorted(members for _, members in collect_tuples(groups)) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(9)
    chain = [(n, n + 1) for n in range(2_000)]
    star = [(n, 3_000) for n in range(3_000, 4_000)]
    random_graph = [
        (rng.randrange(5_000, 6_000), rng.randrange(5_000, 6_000)) for _ in range(600)
    ]
    assert_connected_components(
        spark, chain + star + random_graph + [(7_000, 7_000), (1, 0)], edges_per_task
    )


def test_connected_components_without_broadcast(spark, no_broadcast):
    assert_connected_components(
        spark, [(n, n + 1) for n in range(12)] + [(20, n) for n in range(21, 40)], 2
    )
