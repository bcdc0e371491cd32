"""Arithmetic and aggregate expressions that handle nulls, NaN and empty groups."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    signum,
    when,
)

_BANDS_PER_E_FOLD = 256


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that sums skip it and descending sorts put it last."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def magnitude_bucket(value: Column | str) -> Column:
    """Map a value to one of fewer than 370,000 order-preserving log buckets, about 0.4% wide."""
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_E_FOLD)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if there are none."""
    return sum_or_zero(when(condition, col(column)))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is not positive."""
    return when(total > 0, part * 100.0 / total).otherwise(0.0)


def flag_counts() -> tuple[Column, Column]:
    """Count the rows where ``is_electric`` is non-null and the rows where it is true."""
    return (
        count("is_electric").alias("flagged_rows"),
        count_if("is_electric").alias("electric_rows"),
    )


def revenue_and_cars() -> tuple[Column, Column]:
    """Return the Gold revenue and sales count aggregates, without currency conversion."""
    return F.sum("price").alias("total_revenue"), count("*").alias("cars_sold")
