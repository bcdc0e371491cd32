"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count, takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2025, 7, 1, tzinfo=timezone.utc)


def after(**delta: float) -> datetime:
    return START + timedelta(**delta)


def sale(vin: str | None, price: float | None = 100_000.0, **fields) -> dict:
    """Build a Silver row with valid defaults and optional field overrides."""
    return {
        "sale_id": f"sale-{vin}",
        "vin_number": vin,
        "model_name": "Alpha",
        "price": price,
        "currency": "EUR",
        "country": "North",
        "sale_timestamp": "2025-06-20T10:00:00",
        "is_electric": False,
        "processed_timestamp": START,
        **fields,
    }


def record(vin: str | None, price: str | None = "100000", **fields) -> dict:
    """Build a feed record with valid defaults and optional field overrides."""
    feed_fields = {"is_electric": "false", "source_file": "a.json", "landed_at": START}
    return {**sale(vin), "price": price, **feed_fields, **fields}


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    """Append one Parquet file to the directory ``path`` and return the directory path."""
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema), path / f"{len(list(path.iterdir())):03}.parquet"
    )
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables under ``data_dir``, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            Path(table_path(str(data_dir), name)), tables.get(name, []), schema
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(None if isinstance(value, float) else value) for value in row]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-11, abs_tol=1e-9
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""

    def normalize_rows(rows: DataFrame | Iterable) -> list[tuple]:
        rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        values = (row.values() if isinstance(row, Mapping) else row for row in rows)
        return sorted(
            (tuple(map(_normalize_value, row)) for row in values), key=_sort_key
        )

    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of the block."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_input_rows(spark: SparkSession):
    """Yield a list that is filled on exit with the number of rows each stage read from files."""
    return _track_stage_metric(spark, "inputRecords")


def track_shuffle_rows(spark: SparkSession):
    """Yield a list that is filled on exit with the number of rows each stage shuffled."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffle_bytes(spark: SparkSession):
    """Yield a list that is filled on exit with shuffle bytes per stage, latest stage first."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    jvm_context = spark._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_latest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    spark.range(1).collect()
    baseline_stage_id = next(iter_stages_latest_first()).stageId()
    metric_values = []
    yield metric_values
    stages = takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_stages_latest_first()
    )
    metric_values += [getattr(stage, metric)() for stage in stages]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(
    target: object, name: str, call_number: int = 1, *, after_it: bool = False
):
    """Patch a function to raise SimulatedCrash before or after its nth call runs."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after_it:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, name, wrapper)
