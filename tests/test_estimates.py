"""Tests that estimates meet their error bounds and models beat baselines on held-out rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col, isnotnull, when

from forecourt.operators import estimation, sketches, trends
from forecourt.queries import estimates
from forecourt.schemas import KEY_FIELDS, SILVER
from forecourt.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    sale,
    read_rows,
    collect_tuples,
)


def is_regular_price(price):
    return price is not None and 70_000 <= price <= 250_000


def test_approx_distinct_vehicles_is_within_five_percent(spark, data_dir):
    vins_by_day = defaultdict(list)
    for row in brute_force.valid_feed_records(read_rows(data_dir, "bronze_records")):
        vins_by_day[row["landed_at"].date()].append(row["vin_number"])
    actual = sorted(collect_tuples(estimates.approx_distinct_vehicles(spark, data_dir)))

    assert [row[0] for row in actual] == sorted(vins_by_day)
    cumulative_vins = set()
    for day, row_count, day_vehicles, vehicles_to_date in actual:
        cumulative_vins.update(vins_by_day[day])
        assert row_count == len(vins_by_day[day])
        assert day_vehicles == pytest.approx(
            len(set(vins_by_day[day])), rel=0.05, abs=2
        )
        assert vehicles_to_date == pytest.approx(len(cumulative_vins), rel=0.05, abs=2)


def test_approx_frequent_vins_includes_frequent_and_excludes_rare(spark, data_dir):
    sales = brute_force.valid_feed_records(read_rows(data_dir, "bronze_records"))
    counts = Counter(row["vin_number"] for row in sales)
    n = len(sales)
    actual = collect_tuples(estimates.approx_frequent_vins(spark, data_dir))

    assert {row[0] for row in actual} >= {
        vin for vin in counts if counts[vin] >= 0.005 * n
    }
    for vin, estimated_rows, total_rows in actual:
        assert counts[vin] >= 0.0025 * n
        assert abs(estimated_rows - counts[vin]) <= 0.001 * n
        assert total_rows == n


def test_approx_frequent_values_is_accurate_at_high_cardinality(spark):
    n, row_id = 2_000_000, col("id")
    value = (
        when(row_id % 200 == 0, -1)
        .when(row_id % 500 == 1, -2)
        .otherwise(row_id)
        .alias("value")
    )
    actual_df = sketches.approx_frequent_values(
        spark.range(0, n, 1, 16).select(value), "value", 0.00375
    )
    assert collect_tuples(actual_df) == [
        (-1, pytest.approx(n / 200, abs=0.0005 * n), n)
    ]


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices = defaultdict(list)
    for row in read_rows(data_dir, "silver_sales"):
        if 0 < (row["price"] or 0) < math.inf and brute_force.is_filled(
            row["model_name"]
        ):
            prices[row["model_name"]].append(row["price"])
    actual = collect_tuples(estimates.approx_price_quantiles(spark, data_dir))

    assert sorted(row[0] for row in actual) == sorted(prices)
    for model, n, *quantiles in actual:
        assert n == len(prices[model])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(prices[model])
        for p, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                sum(price < quantile for price in prices[model]) <= (p + 0.01) * n + 1
            )
            assert (
                sum(price <= quantile for price in prices[model]) >= (p - 0.01) * n - 1
            )


def test_every_well_formed_record_gets_in_range_price_estimate(spark, data_dir):
    feed = read_rows(data_dir, "bronze_records")
    records = [row for row in feed if row["corrupt_record"] is None]
    prices = (brute_force.number(row["price"]) for row in records)
    expected = [
        (
            *(row[name] for name in KEY_FIELDS),
            price if is_regular_price(price) else None,
        )
        for row, price in zip(records, prices)
    ]
    actual = collect_tuples(estimates.estimate_missing_prices(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(is_regular_price(row[-1]) for row in actual)


def test_price_estimates_beat_per_model_mean_baseline(spark, sample_dir):
    train_rows = [
        row
        for row in read_rows(sample_dir, "silver_sales")
        if is_regular_price(row["price"])
    ]
    prices = defaultdict(list)
    for row in train_rows:
        prices[row["model_name"]].append(row["price"])
    model_means = {
        model: fmean(values) for model, values in prices.items() if model is not None
    }
    global_mean = fmean(row["price"] for row in train_rows)

    result_df = estimates.estimate_missing_prices(spark, sample_dir)
    rows = collect_dicts(result_df.filter(isnotnull("known_price")))
    known_prices = [row["known_price"] for row in rows]
    error = math.dist(known_prices, [row["estimated_price"] for row in rows])
    assert error < 0.9 * math.dist(
        known_prices, [model_means.get(row["model_name"], global_mean) for row in rows]
    )


def test_price_estimates_ignore_input_price_and_apply_fallbacks_in_order(spark):
    train_rows = [
        sale("a", 80_000.0),
        sale("b", 200_000.0, model_name="Beta"),
        sale("c", 9e6),
    ]
    sales = [
        sale("known", 1.0),
        sale("other price", 240_000.0),
        sale("respelled", model_name=" ALPHA", country=None, sale_timestamp="junk"),
        sale("unseen", model_name="Omega"),
        sale("unnamed", model_name=None),
    ]

    def estimate_prices_by_vin(rows):
        result_df = estimation.estimate_prices(
            make_df(spark, rows, SILVER), make_df(spark, sales, SILVER)
        )
        return dict(collect_tuples(result_df.select("vin_number", "estimated_price")))

    assert estimate_prices_by_vin(train_rows) == {
        **dict.fromkeys(["known", "other price", "respelled"], 80_000),
        **dict.fromkeys(["unseen", "unnamed"], 140_000),
    }
    assert set(estimate_prices_by_vin([]).values()) == {160_000}


def test_electric_predictions_cover_all_rows_and_match_majority_baseline(
    spark, data_dir
):
    expected = [
        (origin, *(row[name] for name in KEY_FIELDS), row.get("is_electric"))
        for origin in ("silver_sales", "silver_legacy")
        for row in read_rows(data_dir, origin)
    ]
    actual = collect_tuples(estimates.fill_electric_flags(spark, data_dir))

    assert_same_rows([row[:5] for row in actual], expected)
    assert all(
        0 <= probability <= 1 and prediction == (probability > 0.5)
        for *_, probability, prediction in actual
    )
    label_counts = Counter((model, flag) for *_, model, flag in expected)
    baseline_correct = sum(
        max(label_counts[m, True], label_counts[m, False])
        for m in {model for model, _ in label_counts}
    )
    assert (
        sum(flag == prediction for *_, flag, _, prediction in actual)
        == baseline_correct
    )


def test_electric_predictions_are_accurate_on_held_out_rows(spark, sample_dir):
    labeled_df = read_table(spark, sample_dir, "silver_sales").filter(
        isnotnull("is_electric")
    )
    train_df, test_df = labeled_df.randomSplit([0.7, 0.3], seed=1)
    rows = collect_dicts(estimation.predict_electric(train_df, test_df))
    assert fmean(row["predicted_electric"] == row["is_electric"] for row in rows) > 0.98


def test_electric_predictions_normalize_model_names(spark):
    train_rows = [
        sale("a"),
        sale("b"),
        sale("c"),
        sale("d", model_name="Volt", is_electric=True),
    ]
    sales_df = make_df(
        spark, [sale("x", model_name="VOLT "), sale("y", model_name=None)], SILVER
    )

    def predict_probabilities(rows):
        result_df = estimation.predict_electric(make_df(spark, rows, SILVER), sales_df)
        return dict(
            collect_tuples(result_df.select("vin_number", "electric_probability"))
        )

    assert predict_probabilities(train_rows) == {"x": 1.0, "y": 0.25}
    assert predict_probabilities([]) == {"x": 0.0, "y": 0.0}


def test_forecast_covers_sixty_days_with_bounded_backtest_error(spark, filled_dir):
    revenue_by_day = Counter()
    for row in read_rows(filled_dir, "silver_sales"):
        sale_time = brute_force.wall_clock(row["sale_timestamp"])
        if sale_time and row["price"] is not None and math.isfinite(row["price"]):
            revenue_by_day[sale_time.date()] += row["price"]
    last_day = max(revenue_by_day)
    forecast_rows = sorted(
        collect_tuples(estimates.forecast_daily_revenue(spark, filled_dir))
    )

    days = [last_day + timedelta(offset) for offset in range(-29, 31)]
    assert_same_rows(
        [row[:3] for row in forecast_rows],
        [
            (
                (d, "backtest", float(revenue_by_day[d]))
                if d <= last_day
                else (d, "forecast", None)
            )
            for d in days
        ],
    )
    assert all(0 <= row[3] < math.inf for row in forecast_rows)

    train_days = [last_day - timedelta(30 + age) for age in range(56)]
    weekday_means = [
        fmean(revenue_by_day[d] for d in train_days if d.weekday() == w)
        for w in range(7)
    ]
    mae = fmean(
        abs(actual - predicted) for _, _, actual, predicted in forecast_rows[:30]
    )
    assert mae <= 1.1 * fmean(
        abs(revenue_by_day[d] - weekday_means[d.weekday()]) for d in days[:30]
    )


def test_backtest_has_no_data_leakage(spark):
    def compute_mean_predictions(last_month_price):
        rows = [
            sale("v", 700.0 if n < 70 else last_month_price, sale_timestamp=str(day))
            for n, day in enumerate(date(2025, 1, 1) + timedelta(n) for n in range(100))
        ]
        result_df = trends.forecast_daily_revenue(make_df(spark, rows, SILVER))
        return dict(collect_tuples(result_df.groupBy("kind").avg("predicted_revenue")))

    assert compute_mean_predictions(700.0) == pytest.approx(
        {"backtest": 700, "forecast": 700}
    )
    assert compute_mean_predictions(7_000.0)["backtest"] == pytest.approx(700)
    assert compute_mean_predictions(7_000.0)["forecast"] > 3_000


def test_forecast_without_sales_is_empty(spark, empty_dir):
    assert estimates.forecast_daily_revenue(spark, empty_dir).isEmpty()
