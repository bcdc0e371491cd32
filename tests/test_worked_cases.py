"""Test tie-breaking and boundary conditions on small inputs with hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from forecourt.plans import maintenance
from forecourt.queries import analysis, feed, merges, rebuilds, silver, streams
from forecourt.schemas import FEED
from tests.support import (
    START,
    after,
    assert_same_rows,
    make_df,
    record,
    sale,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


# Each VIN names the rule under test. The second record of each pair should be selected.
TIED_RECORDS = [
    record("latest", "1", sale_id="a"),
    record("latest", "2", sale_id="z", landed_at=after(microseconds=1)),
    record("id", "1", sale_id="a", model_name="A"),
    record("id", "4", sale_id="Z"),
    record("model", "1", model_name="Beta"),
    record("model", "8"),
    record("price", "100"),
    record("price", "16"),
    record("number", "NaN"),
    record("number", "32"),
    record("valid", "0", landed_at=after(days=1)),
    record("valid", "64"),
]
WINNING_PRICES = {
    "latest": 2,
    "id": 4,
    "model": 8,
    "price": 16,
    "number": 32,
    "valid": 64,
}
STORED_SALES = [
    sale("id", 1000.0, model_name="Gone"),
    sale("id", 1000.0),
    sale("other", 0.5),
]


def test_upsert_prefers_latest_valid_record_then_lowest_id_model_and_price(result):
    merged_df = result(
        merges.silver_upsert, bronze_records=TIED_RECORDS, silver_sales=STORED_SALES
    )
    expected = [
        (vin, float(price), "updated" if vin == "id" else "inserted")
        for vin, price in WINNING_PRICES.items()
    ]
    actual_df = merged_df.select("vin_number", "price", "outcome")
    assert_same_rows(actual_df, [*expected, ("other", 0.5, "kept")])


def test_incremental_gold_adds_upserted_rows_and_subtracts_replaced_rows(result):
    tables = {"bronze_records": TIED_RECORDS, "silver_sales": STORED_SALES}
    assert_same_rows(
        result(merges.gold_incremental_update, **tables), [("Alpha", 126.5, 7, 6, 1)]
    )


def test_backfill_uses_earliest_parseable_timestamp_ignoring_utc_offset(result):
    records = [
        record("new", "1", sale_timestamp="soon"),
        record("new", "2", sale_timestamp="2025-06-20T23:30:00-09:00"),
        record("new", "4", sale_timestamp="2025-06-21T00:00:00+09:00"),
        record("undated", "8", sale_timestamp=None),
        record("known", "16", sale_timestamp="2020-01-01"),
    ]
    tables = {"bronze_records": records, "silver_sales": [sale("known", 100.0)]}
    restated_df = result(merges.daily_revenue_backfill, **tables)
    assert_same_rows(restated_df, [(date(2025, 6, 20), 100.0, 102.0, 1)])


def test_repair_prefers_latest_processed_row_then_current_schema(result):
    later = after(microseconds=1)
    repaired_df = result(
        silver.silver_container_repair,
        silver_sales=[
            sale("time", 1.0),
            sale("layout", 3.0, sale_id="z"),
            *[sale("number", math.nan), sale("number", 5.0), sale("number", 5.0)],
            sale("valid", 0.0, processed_timestamp=later),
        ],
        silver_legacy=[
            sale("time", 2, processed_timestamp=later),
            sale("layout", 1, sale_id="a"),
            sale("valid", 7),
        ],
    )
    assert_same_rows(
        repaired_df.select("vin_number", "price", "origin", "copies"),
        [
            ("time", 2.0, "silver_legacy", 2),
            ("layout", 3.0, "silver_sales", 2),
            ("number", 5.0, "silver_sales", 3),
            ("valid", 7.0, "silver_legacy", 1),
        ],
    )


def test_late_arrivals_use_31_day_threshold_and_lower_median(result):
    times = [
        "2025-07-02T00:00:00",
        "2025-07-01T23:59:59",
        "2025-06-01",
        "2025-05-31T23:59:59",
        "?",
    ]
    records = [record("V", sale_timestamp=timestamp) for timestamp in times]
    records += [record("V", corrupt_record="{")]
    records += [record("V", sale_timestamp=None, landed_at=after(microseconds=-1))]
    assert_same_rows(
        result(feed.late_arrivals, bronze_records=records),
        [
            (date(2025, 7, 1), 1, 4, 1, 1, 0, 31),
            (date(2025, 6, 30), 1, 0, 0, 0, None, None),
        ],
    )


def test_top_models_include_third_place_ties_and_rank_with_gaps(result):
    units_by_country = {
        "North": dict(A=4, B=3, C=2, D=2, E=1),
        "": dict(A=2, B=2, C=2, D=1),
    }
    sales = [
        sale("V", 1.0, country=country, model_name=model)
        for country, units_by_model in units_by_country.items()
        for model, count in units_by_model.items()
        for _ in range(count)
    ]
    sales += [sale("V", math.nan, model_name="E"), sale("V", country=None)]
    ranked_df = result(analysis.top_models_per_country, silver_sales=sales)
    assert_same_rows(
        ranked_df.select("country", "model_name", "units_rank"),
        [*zip(["North"] * 4, "ABCD", [1, 2, 3, 3]), *zip([""] * 3, "ABC", [1, 1, 1])],
    )


def test_price_alert_triggers_above_ten_percent_of_well_formed_records(result):
    hour_end = after(hours=1, microseconds=-1)
    next_hour = after(hours=1)
    records = [record("V", "0"), *[record("V", landed_at=hour_end)] * 9]
    records += [
        record(None, "-1", landed_at=next_hour),
        record(" ", "NaN", landed_at=next_hour),
    ]
    records += [record("V", landed_at=next_hour)] * 7
    records += [record("V", "0", corrupt_record="{", landed_at=next_hour)] * 5
    assert_same_rows(
        result(streams.stream_cleaning_monitor, bronze_records=records),
        [(START, 0, 10, 1, 0, 9, False), (next_hour, 5, 9, 1, 1, 7, True)],
    )


def test_legacy_price_sum_avoids_int64_overflow(result):
    sales = [sale("V", 2**62)] * 4 + [
        sale("V", None),
        sale("V", -1, model_name="\t", sale_id=""),
    ]
    gold_df = result(rebuilds.gold_from_legacy_silver, silver_legacy=sales)
    assert_same_rows(gold_df, [("Alpha", 2.0**64, 4), ("\t", -1.0, 1)])


# 2,000 copies of each row are enough to create a hot key.
with_and_without_skew = pytest.mark.parametrize("copies", [1, 2_000])


@with_and_without_skew
def test_history_version_spans_hours_until_sale_changes(result, copies):
    arrivals = [
        (0, "s", "1"),
        (10, "s", "1.0"),
        (70, "s", "1"),
        (130, "s", "1"),
        (140, "s", "NaN"),
    ]
    arrivals += [(150, "s", "nan"), (200, "u", "1"), (200, "t", "2"), (300, "s", "1")]
    records = [
        record("V", price, sale_id=sale_id, landed_at=after(minutes=minute))
        for minute, sale_id, price in arrivals
    ] * copies
    assert_same_rows(
        result(feed.vehicle_sale_history, bronze_records=records).drop(
            "vin_number", "model_name"
        ),
        [
            (1, "s", 1.0, START, after(minutes=140), "first"),
            (2, "s", math.nan, after(minutes=140), after(minutes=200), "corrected"),
            (3, "t", 2.0, after(minutes=200), after(minutes=300), "resold"),
            (4, "s", 1.0, after(minutes=300), None, "resold"),
        ],
    )


@with_and_without_skew
def test_null_landing_time_consumes_version_number_without_emitting_row(result, copies):
    records = [record(vin, "1", landed_at=None) for vin in ("changed", "kept", "alone")]
    records += [record("changed", "2"), record("kept", "1"), record(None), record(" ")]
    history_df = result(feed.vehicle_sale_history, bronze_records=records * copies)
    assert_same_rows(
        history_df.drop("sale_id", "model_name"),
        [
            ("changed", 2, 2.0, START, None, "first"),
            ("kept", 2, 1.0, START, None, "first"),
        ],
    )


def test_conflicts_require_distinct_valid_records(result):
    records = [
        record("V", "2"),
        record("V", "2.0"),
        record("V", "NaN"),
        record("V", "nan"),
    ]
    records += [record("V", "3", sale_id="Alpha"), record("V", "1", sale_id=None)]
    records += [record("again"), record("again"), record("again", "5", model_name="")]
    records += [record(vin, price) for vin in (None, " ") for price in ("1", "2")]
    assert_same_rows(
        result(feed.conflicting_vehicle_sales, bronze_records=records),
        [("V", 5, 3, 2, 1, 2.0, math.nan)],
    )


@with_and_without_skew
def test_sale_id_reuse_requires_distinct_non_blank_vins(result, copies):
    vin_prices = [
        ("b", 1.0),
        ("b", 1.0),
        ("B", math.nan),
        ("c", None),
        (None, 8.0),
        (" ", 8.0),
    ]
    sales = [sale(vin, price, sale_id="shared") for vin, price in vin_prices]
    sales += [
        sale(vin, None, sale_id=sale_id)
        for vin in "ab"
        for sale_id in ("free", None, "")
    ]
    sales += [sale(vin, sale_id="own") for vin in ("a", "a", None)]
    assert_same_rows(
        result(silver.reused_sale_ids, silver_sales=sales * copies),
        [
            ("shared", 3, "B", "c", 4 * copies, 2.0 * copies),
            ("free", 2, "a", "b", 2 * copies, 0.0),
        ],
    )


def test_rejected_sale_is_corrected_only_by_strictly_later_record(result):
    records = [record(vin, "0") for vin in ("later", "equal", "stored", "lost", "lost")]
    records += [
        record("later", landed_at=after(microseconds=1)),
        record("equal"),
        record("fine"),
    ]
    records += [record("blank", sale_id=" ")]
    tables = {
        "bronze_records": records,
        "silver_sales": [sale("stored", None), sale("later")],
    }
    assert_same_rows(
        result(feed.rejected_sale_followup, **tables).select(
            "sale_id", "rejected_rows", "status"
        ),
        [
            ("sale-later", 1, "corrected"),
            ("sale-equal", 1, "already_valid"),
            ("sale-stored", 1, "in_silver"),
            ("sale-lost", 2, "open"),
        ],
    )


def test_serving_drift_applies_absolute_and_relative_tolerances(result, caplog):
    def model_rows(*rows):
        return [
            {"model_name": name, "total_revenue": sum_, "cars_sold": 1}
            for name, sum_ in rows
        ]

    drift_df = result(
        rebuilds.serving_drift,
        silver_sales=[
            sale("V", 1.0, model_name=name) for name in ("cent", "over", "lost")
        ],
        gold_models=model_rows(
            ("cent", 1.009), ("over", 1.011), ("huge", 1e12), ("odd", math.nan)
        ),
        serving_models=model_rows(
            ("cent", 0.5), ("cent", 0.5), ("huge", 1e12 + 999), ("odd", None)
        ),
    )
    assert_same_rows(
        drift_df.select("model_name", "gold_state", "serving_state"),
        [
            ("cent", "same", "different"),
            ("over", "different", "missing"),
            ("lost", "missing", "absent"),
            ("huge", "extra", "same"),
            ("odd", "extra", "same"),
        ],
    )
    assert "stale in 4 models; serving differs in 2" in caplog.text


def test_keeps_earliest_delivery_per_sale_and_archives_redundant_files(spark, tmp_path):
    records = [
        record("V1", source_file="c", landed_at=after(days=-1)),
        *[record(vin, source_file="b") for vin in ("V1", "V2", "V2")],
        *[record("V2", price, source_file="a") for price in ("100000", "1e5", "0")],
        record("V3", source_file="d", corrupt_record="{"),
    ]
    source_df = make_df(spark, records, FEED)
    target_path = str(tmp_path / "feed")
    for _ in range(2):
        file_status_df = maintenance.archive_redundant_deliveries(
            source_df, target_path
        )
    assert_same_rows(
        file_status_df,
        [
            ("a", 3, 2, 2, "keep"),
            ("b", 3, 3, 0, "only_repeats"),
            ("c", 1, 1, 1, "keep"),
            ("d", 1, 0, 0, "nothing_valid"),
        ],
    )
    for subdir, file_names in (("active", ("a", "c")), ("archive", ("b", "d"))):
        expected_df = source_df.filter(source_df.source_file.isin(*file_names))
        assert_same_rows(spark.read.parquet(f"{target_path}/{subdir}"), expected_df)
