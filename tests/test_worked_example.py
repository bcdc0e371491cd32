"""End-to-end tests with one synthetic record per cleaning rule and a hand-computed report."""

from __future__ import annotations

import json
from datetime import date

import pytest

from forecourt.plans.dashboard import load_report, refresh
from forecourt.plans.rebuild import CleaningAudit, Lake
from forecourt.schemas import SALE_FIELDS
from forecourt.sources.bronze import BronzeStore
from tests.support import collect_tuples

FIELDS = [name for name in SALE_FIELDS if name != "currency"]

VALID_ROWS = [
    ("s01", "V1", "Alpha", 100_000, "DE", "2024-03-01T10:00:00.000001", False),
    ("s02", "V2", "Gamma", 150_000, "DE", "2024-03-01T23:59:59.999999", True),
    ("s05", "V3", "Alpha", 90_000, "FR", "2024-03-02T09:00:00.500000", False),
    ("s13", "V9", "Beta", "70000", None, "junk", None),
    ("s14", " V1", "Alpha ", 110_000, "", "2024-03-02T08:00:00", False),
    ("s15", "V10", "\t", 75_000, "UK", "2024-03-03T23:30:00-05:00", True),
]
INVALID_PRICE_ROWS = [
    ("s04", "V3", "Alpha", 0, "FR", "2024-03-01T09:00:00.500000", False),
    ("s06", "V4", "Beta", -5),
    ("s07", "V5", "Beta", None),
    ("s08", "V6", "Beta", "abc"),
    (None, None, None, 0),
]
MISSING_FIELD_ROWS = [
    (None, "V7", "Beta", 80_000),
    ("s10", "  ", "Beta", 80_000),
    ("s11", "V8", "", 1),
]
DUPLICATE_ROWS = [
    ("s03", "V1", "Beta", 120_000, "FR", "2024-03-02T09:00:00.500000", False)
]

EXPECTED_REVENUES = [
    ("Alpha", 190e3),
    ("Gamma", 150e3),
    ("Alpha ", 110e3),
    ("\t", 75e3),
    ("Beta", 70e3),
]


@pytest.fixture(scope="module")
def lake(tmp_path_factory) -> Lake:
    bronze_dir = tmp_path_factory.mktemp("bronze")
    layers_dir = tmp_path_factory.mktemp("layers")
    sales = [
        dict(zip(FIELDS, sale))
        for sale in DUPLICATE_ROWS
        + INVALID_PRICE_ROWS
        + MISSING_FIELD_ROWS
        + VALID_ROWS
    ]
    (bronze_dir / "sales.json").write_text(json.dumps(sales))
    return Lake(
        BronzeStore(str(bronze_dir)),
        str(layers_dir / "silver"),
        str(layers_dir / "gold"),
    )


@pytest.fixture(scope="module")
def outcome(spark, lake):
    return refresh(spark, lake)


def test_audit_counts_each_record_under_first_failed_rule(outcome):
    run, report = outcome
    assert run.cleaning == CleaningAudit(0, 15, 5, 3, 1, 6)
    silver_rows = collect_tuples(report["silver_preview"].select("sale_id", "currency"))
    assert sorted(silver_rows) == [(sale[0], None) for sale in VALID_ROWS]


def test_report_aggregates_valid_sales(outcome):
    _, report = outcome
    assert collect_tuples(report["kpi"]) == [
        (595e3, 6, 5, 40.0, "EUR 595,000", "6", "5", "40.0%")
    ]
    assert collect_tuples(report["revenue_by_model"]) == EXPECTED_REVENUES
    assert collect_tuples(report["sales_by_country"]) == [
        ("DE", 2),
        ("", 1),
        ("FR", 1),
        ("UK", 1),
    ]
    assert collect_tuples(report["daily_revenue"]) == [
        (date(2024, 3, 1), 250e3),
        (date(2024, 3, 2), 200e3),
        (date(2024, 3, 3), 75e3),
    ]


def test_report_excludes_tab_only_model_name_when_gold_is_missing(spark, lake, outcome):
    report = load_report(spark, f"{lake.gold}-missing", lake.silver)
    assert collect_tuples(report["revenue_by_model"]) == [
        row for row in EXPECTED_REVENUES if row[0] != "\t"
    ]
