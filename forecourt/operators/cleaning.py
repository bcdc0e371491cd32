"""Row-level transformations from raw records to Silver, and filters applied before aggregation."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnan,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import DataType, NumericType, StructType

from forecourt.functions import rules
from forecourt.functions.columns import with_pushdown_barrier
from forecourt.functions.parsing import parse_flag, parse_number, parse_time
from forecourt.functions.text import has_visible_text
from forecourt.schemas import AMOUNT, FLAG, KEY_FIELDS, SALE

_PARSERS = {AMOUNT: parse_number, FLAG: parse_flag}


class MissingFieldsError(ValueError):
    """Raised when the input lacks fields required of a sales feed."""


def require_columns(
    present: Collection[str],
    required: Sequence[str],
    how: Literal["all", "any"] = "all",
) -> None:
    """Raise :class:`MissingFieldsError` unless all, or any, of ``required`` are present."""
    missing = [name for name in required if name not in present]
    if missing and (how == "all" or len(missing) == len(required)):
        raise MissingFieldsError(f"No record has these fields: {', '.join(missing)}.")


def observe_corrupt_count(records: DataFrame, observation: Observation) -> DataFrame:
    """Return the records unchanged, reporting ``corrupt_count`` to ``observation`` when read."""
    corrupt_col = "corrupt_record" if "corrupt_record" in records.columns else lit(None)
    return records.observe(observation, count(corrupt_col).alias("corrupt_count"))


def drop_corrupt(records: DataFrame) -> DataFrame:
    """Drop malformed records and the ``corrupt_record`` column."""
    if "corrupt_record" not in records.columns:
        return records
    return records.filter(isnull("corrupt_record")).drop("corrupt_record")


def _coerce_expr(schema: StructType, name: str, data_type: DataType) -> Column:
    if name not in schema.fieldNames():
        return lit(None).cast(data_type)
    source_type = schema[name].dataType
    if source_type == data_type:
        return col(name)
    if isinstance(source_type, NumericType) and isinstance(data_type, NumericType):
        return col(name).try_cast(data_type)
    if data_type in _PARSERS:
        return _PARSERS[data_type](name)
    return col(name).cast("string").try_cast(data_type)


def coerce_column(df: DataFrame, name: str, data_type: DataType) -> DataFrame:
    """Cast a column to ``data_type``, using null for unparseable values or a missing column."""
    return df.withColumn(name, _coerce_expr(df.schema, name, data_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Coerce every column of ``schema``, keeping any others."""
    return df.withColumns(
        {f.name: _coerce_expr(df.schema, f.name, f.dataType) for f in schema}
    )


def filter_positive(df: DataFrame, column: str = "price") -> DataFrame:
    """Keep rows where ``column`` is positive or NaN."""
    return df.filter(col(column) > 0)


def filter_non_blank(df: DataFrame, columns: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Keep rows where none of ``columns`` is null, empty or only spaces."""
    return df.filter(rules.are_non_blank(*columns))


def filter_non_whitespace(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` contains at least one non-whitespace character."""
    return df.filter(has_visible_text(column))


def filter_aggregatable(silver: DataFrame) -> DataFrame:
    """Keep the Silver rows that are eligible for Gold aggregation."""
    return silver.filter(rules.is_aggregatable())


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    amount_cols = {field.name for field in df.schema if field.dataType == AMOUNT}
    for name in columns:
        df = df.filter(
            isnotnull(name) & ~isnan(name) if name in amount_cols else isnotnull(name)
        )
    return df


def with_processed_timestamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Set ``processed_timestamp`` to ``at``, or to the start of the query that writes the rows."""
    return df.withColumn(
        "processed_timestamp", current_timestamp() if at is None else lit(at)
    )


def parse_sale_time(df: DataFrame, column: str = "sale_timestamp") -> DataFrame:
    """Add ``sale_time``, the wall-clock time parsed from ``column``, or null if unparseable."""
    return df.withColumn("sale_time", with_pushdown_barrier(parse_time(column)))


def with_sale_date(df: DataFrame, column: str = "sale_timestamp") -> DataFrame:
    """Add ``sale_time`` as :func:`parse_sale_time` does, and its date as ``sale_date``."""
    return parse_sale_time(df, column).withColumn(
        "sale_date", col("sale_time").cast("date")
    )


def typed_sales(records: DataFrame) -> DataFrame:
    """Return the well-formed records with a numeric ``price`` and a boolean ``is_electric``."""
    return conform_to_schema(drop_corrupt(records), SALE)


def get_valid_sales(records: DataFrame) -> DataFrame:
    """Return the typed records that pass every cleaning rule, without deduplicating vehicles."""
    keyed_sales = filter_non_blank(typed_sales(records))
    return filter_positive(
        keyed_sales.withColumn("price", with_pushdown_barrier(col("price")))
    )


def with_rejection_reason(records: DataFrame, output_col: str = "reason") -> DataFrame:
    """Cast all records and add the first cleaning rule each one fails, or null if it is valid."""
    return conform_to_schema(records, SALE).withColumn(
        output_col, rules.rejection_reason()
    )


def get_rejected_sales(records: DataFrame) -> DataFrame:
    """Return the raw records that fail a cleaning rule, each with its rejection ``reason``."""
    reason = rules.rejection_reason(parse_number("price"))
    return records.withColumn("reason", reason).filter(isnotnull("reason"))
