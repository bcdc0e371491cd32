"""Combine tables whose schemas have drifted."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from forecourt.functions.columns import quoted_column
from forecourt.functions.rules import SALE_TIE_BREAKERS
from forecourt.functions.times import descending_time_key
from forecourt.operators.cleaning import (
    conform_to_schema,
    filter_non_blank,
    filter_positive,
)
from forecourt.operators.dedup import dedup_by_key
from forecourt.schemas import SILVER

# Spark's union finds a common type within each of these families.
_TYPE_FAMILIES = (NumericType, (DateType, TimestampType, TimestampNTZType), StructType)


def _have_common_type(types: Collection[DataType]) -> bool:
    if len({data_type.simpleString() for data_type in types}) <= 1:
        return True
    return any(all(isinstance(t, family) for t in types) for family in _TYPE_FAMILIES)


def union_parts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name.

    Missing columns are filled with nulls. Numeric types are widened, and columns with incompatible
    types are cast to string so that no values are lost.
    """
    column_types: dict[str, list[DataType]] = defaultdict(list)
    for field in (field for df in dfs for field in df.schema):
        if not isinstance(field.dataType, NullType):
            column_types[field.name.lower()].append(field.dataType)

    def align_types(df: DataFrame) -> DataFrame:
        conflicts = [
            name
            for name in df.columns
            if not _have_common_type(column_types[name.lower()])
        ]
        return df.withColumns(
            {name: quoted_column(name).cast("string") for name in conflicts}
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(align_types, dfs)
    )


def union_with_origin(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union with :func:`union_parts`, adding each row's source name as ``origin``."""
    return union_parts(
        [df.withColumn("origin", lit(name)) for name, df in sources.items()]
    )


def _origin_priority(layouts: Mapping[str, DataFrame]) -> Column:
    return array_position(lit(list(layouts)), col("origin"))


def consolidate_silver(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the layouts, reapply Silver's rules and keep the last written valid row per VIN.

    Timestamp ties go to the layout listed first. Adds the retained row's ``origin`` and the VIN's
    valid row count as ``copies``.
    """
    valid = filter_positive(
        filter_non_blank(conform_to_schema(union_with_origin(layouts), SILVER))
    )
    order_by = [
        descending_time_key("processed_timestamp"),
        _origin_priority(layouts),
        *SALE_TIE_BREAKERS,
    ]
    return dedup_by_key(valid, ["vin_number"], order_by, count_as="copies")


def find_overlapping_sales(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the (sale ID, VIN) pairs found in more than one layout, with their price range.

    The report reads all layouts, so it counts each of these sales ``row_count`` times.
    """
    sale_keys = ["sale_id", "vin_number"]
    priority = _origin_priority(layouts)
    return (
        filter_non_blank(
            conform_to_schema(union_with_origin(layouts), SILVER), sale_keys
        )
        .groupBy(*sale_keys)
        .agg(
            count("*").alias("row_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.min(priority) < F.max(priority)).alias("in_several"),
        )
        .filter("in_several")
        .drop("in_several")
    )
