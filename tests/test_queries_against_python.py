"""Tests that exact queries with no SQL equivalent match plain Python reference implementations."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from forecourt.operators.cleaning import MissingFieldsError
from forecourt.queries import (
    bronze,
    dashboard,
    estimates,
    feed,
    rebuilds,
    silver,
    streams,
)
from forecourt.queries.rebuilds_sql import SILVER_TO_GOLD
from forecourt.schemas import SALE_FIELDS, SILVER
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_rows,
    collect_tuples,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def malformed(files):
    return [
        f
        for f in brute_force.scanned(files)
        if brute_force.parse_json_objects(f["payload"]) is None
    ]


def valid_records(files):
    return [row for row in brute_force.records_of(files) if brute_force.is_valid(row)]


def vehicles(files):
    return {row["vin_number"] for row in valid_records(files)}


def test_read_bronze(spark, filled_dir):
    expected = brute_force.records_of(read_rows(filled_dir, "bronze_files"))
    assert_same_rows(bronze.read_bronze(spark, filled_dir), expected)


def test_quarantine_corrupt_files(spark, data_dir):
    expected = malformed(read_rows(data_dir, "bronze_files"))
    assert_same_rows(bronze.quarantine_corrupt_files(spark, data_dir), expected)


def test_missed_sales(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "bronze_files"):
        first_line, *remaining_lines = file["payload"].lstrip(" \t\r\n").split("\n")
        is_json_lines = brute_force.parse_json_objects(first_line) is not None
        skipped = [("later_line", line) for line in remaining_lines if is_json_lines]
        if not brute_force.scanned([file]):
            skipped.append(("file_name", file["payload"]))
        if file["file_name"].lower().endswith(".json"):
            expected += [
                {
                    "file_name": file["file_name"],
                    "cause": cause,
                    **brute_force.cast_fields(fields),
                }
                for cause, text in skipped
                for fields in brute_force.parse_json_objects(text) or ()
            ]
    assert_same_rows(
        bronze.missed_sales(spark, data_dir), filter(brute_force.is_valid, expected)
    )


def test_bronze_field_census(spark, data_dir):
    seen = defaultdict(list)
    for file in brute_force.scanned(read_rows(data_dir, "bronze_files")):
        for fields in brute_force.parse_json_objects(file["payload"]) or ():
            for name, value in fields.items():
                seen[name, JSON_TYPES[type(value)]].append(
                    (file["landed_at"], file["file_name"])
                )
    expected = [
        (*key, len(files), len(set(files)), min(files)[0])
        for key, files in seen.items()
    ]
    assert_same_rows(bronze.bronze_field_census(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        rebuilds.bronze_to_silver,
        rebuilds.silver_with_unknown_fields,
        streams.stream_bronze_to_silver,
    ],
)
def test_silver_has_one_intact_valid_record_per_vehicle(spark, filled_dir, query):
    files = read_rows(filled_dir, "bronze_files")
    result = query(spark, filled_dir)
    rows = collect_dicts(result)

    def serialize_sales(records):
        return {repr([row[name] for name in SALE_FIELDS]) for row in records}

    assert set(SILVER) <= set(result.schema)
    assert sorted(row["vin_number"] for row in rows) == sorted(vehicles(files))
    assert serialize_sales(rows) <= serialize_sales(valid_records(files))
    (processed_timestamp,) = {row["processed_timestamp"] for row in rows}
    assert processed_timestamp is not None


@pytest.mark.parametrize("query", [bronze.read_bronze, rebuilds.bronze_to_silver])
def test_empty_input_raises_missing_fields_error(spark, empty_dir, query):
    with pytest.raises(MissingFieldsError):
        query(spark, empty_dir)


def test_bronze_to_serving(spark, data_dir):
    files = read_rows(data_dir, "bronze_files")
    records = brute_force.records_of(files)
    with_valid_price = [row for row in records if brute_force.has_valid_price(row)]
    valid = valid_records(files)

    (counts,) = collect_dicts(rebuilds.bronze_to_serving(spark, data_dir))

    assert (
        bool(valid)
        <= counts.pop("gold_count")
        <= len({row["model_name"] for row in valid})
    )
    assert counts == {
        "corrupt_count": len(malformed(files)),
        "input_count": len(records),
        "removed_by_price": len(records) - len(with_valid_price),
        "removed_by_required_fields": len(with_valid_price) - len(valid),
        "removed_as_duplicates": len(valid) - len(vehicles(files)),
        "final_count": len(vehicles(files)),
        "cars_sold": len(vehicles(files)),
        "published": bool(files),
    }


def test_upload_and_refresh(spark, data_dir):
    before = read_rows(data_dir, "bronze_files")
    staged = sorted(
        read_rows(data_dir, "staged_files"), key=lambda file: file["upload_run"]
    )
    after = list({file["file_name"]: file for file in before + staged}.values())
    extractors = brute_force.scanned, malformed, brute_force.records_of, vehicles
    expected = [
        (phase, *(len(extract(files)) for extract in extractors))
        for phase, files in (("before", before), ("after", after))
    ]
    assert collect_tuples(rebuilds.upload_and_refresh(spark, data_dir)) == expected


def test_refresh_with_new_fields(spark, data_dir):
    staged = sorted(
        read_rows(data_dir, "staged_files"), key=lambda file: file["upload_run"]
    )
    files = {
        file["file_name"]: file for file in read_rows(data_dir, "bronze_files") + staged
    }
    candidates = defaultdict(list)
    for file in brute_force.scanned(files.values()):
        for fields in brute_force.parse_json_objects(file["payload"]) or ():
            sale = brute_force.cast_fields(fields)
            new_fields = {
                name: value for name, value in fields.items() if name not in SALE_FIELDS
            }
            candidates[sale["vin_number"], sale["sale_id"]].append(new_fields)

    rows = collect_dicts(rebuilds.refresh_with_new_fields(spark, data_dir))

    assert sorted(row["vin_number"] for row in rows) == sorted(
        vehicles(list(files.values()))
    )
    for row in rows:
        assert (
            json.loads(row["new_fields"])
            in candidates[row["vin_number"], row["sale_id"]]
        )


def test_silver_preview(spark, data_dir):
    silver_rows = read_rows(data_dir, "silver_sales")
    preview_rows = collect_dicts(dashboard.silver_preview(spark, data_dir))
    assert len(preview_rows) == min(20, len(silver_rows))
    assert Counter(map(repr, preview_rows)) <= Counter(map(repr, silver_rows))


def nearest_model(name, catalog):
    distance, nearest = min(
        (
            brute_force.edit_distance(name.strip().lower(), candidate.strip().lower()),
            candidate,
        )
        for candidate in catalog
    )
    return (nearest, distance) if distance <= 2 else (None, None)


def test_model_name_repair(spark, data_dir):
    catalog = [row["model_name"] for row in read_rows(data_dir, "model_catalog")]
    name_counts = Counter(
        row["model_name"] for row in read_rows(data_dir, "silver_sales")
    )
    unmatched = name_counts.keys() - {None, *catalog}
    expected = [
        (name, name_counts[name], *nearest_model(name, catalog)) for name in unmatched
    ]
    assert_same_rows(silver.model_name_repair(spark, data_dir), expected)


def test_repaired_model_metrics(spark, data_dir):
    catalog = [row["model_name"] for row in read_rows(data_dir, "model_catalog")]
    revenue = defaultdict(float)
    cars_sold = Counter()
    recovered = Counter()
    for row in run_sql(SILVER_TO_GOLD, data_dir).to_pylist():
        name = row["model_name"]
        model = name if name in catalog else nearest_model(name, catalog)[0] or name
        revenue[model] += row["total_revenue"]
        cars_sold[model] += row["cars_sold"]
        recovered[model] += row["cars_sold"] if model != name else 0
    expected = [
        (m, m in catalog, revenue[m], cars_sold[m], recovered[m]) for m in cars_sold
    ]
    assert_same_rows(silver.repaired_model_metrics(spark, data_dir), expected)


def test_linked_sale_groups(spark, data_dir):
    sales = brute_force.valid_feed_records(read_rows(data_dir, "bronze_records"))
    edges = [(("vin", row["vin_number"]), ("id", row["sale_id"])) for row in sales]
    expected = []
    for component in brute_force.components(edges):
        vins = [value for kind, value in component if kind == "vin"]
        if len(vins) > 1:
            expected += [
                (vin, min(vins), len(vins), len(component) - len(vins)) for vin in vins
            ]
    assert_same_rows(feed.linked_sale_groups(spark, data_dir), expected)


def test_price_tiers(spark, data_dir):
    prices = [row["price"] for row in read_rows(data_dir, "silver_sales")]
    prices = [
        price for price in prices if price is not None and 70_000 <= price <= 250_000
    ]
    centers = [100_000.0, 160_000.0, 220_000.0]
    for _ in range(20):
        tiers = [[], [], []]
        for price in prices:
            distances = [abs(price - center) for center in centers]
            tiers[distances.index(min(distances))].append(price)
        centers = [
            fmean(tier) if tier else center for tier, center in zip(tiers, centers)
        ]
    expected = [
        (
            tier_number,
            center,
            len(tier),
            min(tier, default=None),
            max(tier, default=None),
        )
        for tier_number, (tier, center) in enumerate(zip(tiers, centers), start=1)
    ]
    assert_same_rows(estimates.price_tiers(spark, data_dir), expected)
