"""Property-based tests comparing column expressions with Python reference implementations."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.functions import parsing, times
from forecourt.operators.report import with_kpi_labels
from forecourt.schemas import AMOUNT, COUNT, TIMESTAMP, TEXT, build_schema
from tests import awkward, brute_force
from tests.support import assert_same_rows, make_df

few_large_examples = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

PADDING = st.sampled_from(["", "", "", " ", "\t", "\r\n", " ", "x", "\0"])


def padded_string_lists(*parts):
    return st.lists(
        st.tuples(PADDING, *parts, PADDING).map("".join), min_size=60, max_size=100
    )


def assert_matches_python(spark, column_fn, reference_fn, values, data_type=TEXT):
    df = make_df(
        spark, ({"value": value} for value in values), build_schema(value=data_type)
    )
    parsed_df = df.select("value", column_fn("value").alias("parsed"))
    assert_same_rows(parsed_df, [(value, reference_fn(value)) for value in values])


@few_large_examples
@given(
    padded_string_lists(
        st.one_of(st.text("0123456789+-.eEdx", max_size=6), st.floats().map(repr))
    )
)
def test_parse_number_matches_python(spark, values):
    special_values = ["NaN", "nan", "-NaN", "Infinity", "+infinity", "1e400"]
    assert_matches_python(
        spark,
        parsing.parse_number,
        brute_force.number,
        values + special_values + awkward.PRICE_STRINGS,
    )


@few_large_examples
@given(
    padded_string_lists(
        st.sampled_from([text for text in awkward.BOOLEAN_STRINGS if text])
    )
)
def test_parse_flag_matches_python(spark, values):
    assert_matches_python(
        spark, parsing.parse_flag, brute_force.flag, values + awkward.BOOLEAN_STRINGS
    )


@few_large_examples
@given(
    padded_string_lists(
        st.one_of(
            st.dates().map(str),
            st.sampled_from(["2023-02-29", "2025-04-31", "2025-00-10"]),
        ),
        st.one_of(
            st.just(""), st.times().map("T{}".format), st.times().map(" {}".format)
        ),
        st.sampled_from(
            ["", "", "", "Z", "z", "+05:30", "-11:00", "+5", ".5", "789", "UTC"]
        ),
    )
)
def test_parse_time_and_date_match_python(spark, values):
    def parse_local_date(text):
        timestamp = brute_force.wall_clock(text)
        return timestamp and timestamp.date()

    assert_matches_python(
        spark,
        parsing.parse_time,
        brute_force.wall_clock,
        values + awkward.TIMESTAMP_STRINGS,
    )
    assert_matches_python(
        spark, parsing.parse_date, parse_local_date, values + awkward.TIMESTAMP_STRINGS
    )


@few_large_examples
@given(st.lists(st.datetimes(min_value=datetime(1900, 1, 1)), min_size=20))
def test_utc_date_and_hour_match_python(spark, naive_timestamps):
    utc_timestamps = [
        timestamp.replace(tzinfo=timezone.utc) for timestamp in naive_timestamps
    ]

    def truncate_to_hour(timestamp):
        return timestamp.replace(minute=0, second=0, microsecond=0)

    assert_matches_python(
        spark, times.utc_date, datetime.date, utc_timestamps, TIMESTAMP
    )
    assert_matches_python(
        spark, times.utc_hour, truncate_to_hour, utc_timestamps, TIMESTAMP
    )


def test_kpi_labels_round_half_to_even(spark):
    shares = [n / 20 for n in range(2001)]
    revenues = [
        0.5,
        1.5,
        2.5,
        -0.5,
        -1234.5,
        999_999.5,
        1e15,
        float("inf"),
        float("-inf"),
    ]
    kpis = [(revenues[n % 9], 997 * n, 7 * n, share) for n, share in enumerate(shares)]
    schema = build_schema(
        total_revenue=AMOUNT, cars_sold=COUNT, models_count=COUNT, electric_share=AMOUNT
    )
    rows = (dict(zip(schema.fieldNames(), values)) for values in kpis)
    assert_same_rows(
        with_kpi_labels(make_df(spark, rows, schema)),
        [
            (r, c, m, s, f"EUR {r:,.0f}", f"{c:,}", str(m), f"{s:.1f}%")
            for r, c, m, s in kpis
        ],
    )
