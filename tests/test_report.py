"""Tests for the report's chart series ordering and its handling of missing layers and columns."""

from __future__ import annotations

import math
from datetime import date

from forecourt.operators.report import build_report, flatten_report
from forecourt.plans.dashboard import load_report
from forecourt.schemas import GOLD, SILVER
from tests.support import make_df, sale, collect_tuples, write_parquet

GOLD_ROWS = [
    dict(zip(GOLD.fieldNames(), row))
    for row in [("Odd", math.nan, 9), ("B", 5.0, 1), ("A", 5.0, 2), ("C", 1224.5, 1)]
]
SALES = [
    sale(
        "a",
        1.0,
        country="South",
        sale_timestamp="2025-03-01T23:30:00-05:00",
        is_electric=True,
    ),
    sale("b", 2.0, country="South", sale_timestamp="2025-03-02", model_name="\t"),
    sale("c", 4.0, sale_timestamp="junk", is_electric=None),
]


def test_series_sort_by_value_descending_and_daily_revenue_by_date(spark):
    report = build_report(
        make_df(spark, GOLD_ROWS, GOLD), make_df(spark, SALES, SILVER)
    )
    labels = {
        "revenue_by_model": ["C", "A", "B", "Odd"],
        "cars_by_model": ["Odd", "A", "B", "C"],
        "daily_revenue": [date(2025, 3, 1), date(2025, 3, 2)],
        "sales_by_country": ["South", "North"],
    }
    assert collect_tuples(report["kpi"]) == [
        (1234.5, 13, 4, 50.0, "EUR 1,234", "13", "4", "50.0%")
    ]
    assert {
        name: [row[0] for row in collect_tuples(report[name])] for name in labels
    } == labels
    assert [row[:2] for row in collect_tuples(flatten_report(report))] == [
        *(("kpi", name) for name in report["kpi"].columns[:4]),
        *((name, str(label)) for name in labels for label in labels[name]),
    ]


def test_report_without_gold_falls_back_to_silver_and_writes_nothing(spark, tmp_path):
    silver_path = write_parquet(tmp_path / "silver", SALES * 10, SILVER)
    report = load_report(spark, str(tmp_path / "gold"), silver_path)
    assert collect_tuples(report["gold_preview"]) == [("Alpha", 50.0, 20)]
    assert collect_tuples(report["kpi"])[0][:4] == (50.0, 20, 1, 50.0)
    assert report["silver_preview"].count() == 20
    assert [path.name for path in tmp_path.iterdir()] == ["silver"]


def test_report_without_silver_has_no_electric_share_daily_or_country_data(
    spark, tmp_path
):
    gold_path = write_parquet(tmp_path / "gold", GOLD_ROWS, GOLD)
    report = load_report(spark, gold_path, str(tmp_path / "silver"))
    assert collect_tuples(report["kpi"])[0][:4] == (1234.5, 13, 4, 0.0)
    assert report["daily_revenue"].isEmpty() and report["sales_by_country"].isEmpty()


def test_report_without_data_is_empty(spark, tmp_path):
    report = load_report(spark, str(tmp_path / "gold"), str(tmp_path))
    assert all(df.isEmpty() for df in report.values())


def test_series_with_missing_columns_is_empty(spark):
    gold_df = make_df(spark, GOLD_ROWS, GOLD).drop("total_revenue")
    silver_df = make_df(spark, SALES, SILVER).select(
        "vin_number", "price", "model_name"
    )
    report = build_report(gold_df, silver_df)
    assert collect_tuples(report["kpi"])[0][:4] == (0.0, 13, 4, 0.0)
    assert {row[0] for row in collect_tuples(flatten_report(report))} == {
        "kpi",
        "cars_by_model",
    }
    assert collect_tuples(build_report(gold_df.limit(0), silver_df)["kpi"])[0][:4] == (
        0.0,
        0,
        0,
        0.0,
    )
