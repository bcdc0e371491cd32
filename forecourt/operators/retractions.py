"""Maintain Gold as running totals that support retractions.

Subtracting from a plain sum cannot undo a NaN, an infinity, or the precision loss caused by a very
large price. Each model's prices are therefore summed separately by ``magnitude``, with NaN and
infinity as their own magnitudes. A magnitude whose sales are all retracted contributes exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from forecourt.functions.measures import is_finite
from forecourt.functions.rules import SALE_TIE_BREAKERS
from forecourt.operators.cleaning import parse_sale_time
from forecourt.operators.dedup import dedup_by_key
from forecourt.schemas import AMOUNT, COUNT, TEXT, build_schema

# The sale retained for each VIN, plus the model and price of the sale it replaced.
WINNERS = build_schema(
    vin_number=TEXT,
    sale_time=TimestampNTZType(),
    sale_id=TEXT,
    model_name=TEXT,
    price=AMOUNT,
    former_model=TEXT,
    former_price=AMOUNT,
)
# The revenue of a row is ``magnitude * multiples``.
RUNNING_TOTALS = build_schema(
    model_name=TEXT, magnitude=AMOUNT, multiples=AMOUNT, cars=COUNT
)

_ORDER = ["sale_time", *SALE_TIE_BREAKERS]
_BITS_PER_MAGNITUDE = 10


def get_batch_winners(sales: DataFrame) -> DataFrame:
    """Return the earliest sale per VIN from a batch of valid sales."""
    columns = ["vin_number", *_ORDER]
    return dedup_by_key(parse_sale_time(sales), ["vin_number"], _ORDER, columns=columns)


def find_changed_winners(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Return candidates that have a new VIN or sort before its current winner, as ``WINNERS``."""
    sort_key = struct(isnull("sale_time").alias("undated"), *_ORDER)
    return (
        candidates.join(
            winners.select("vin_number", sort_key.alias("former")), "vin_number", "left"
        )
        .filter(isnull("former") | (sort_key < col("former")))
        .withColumn("former_model", col("former.model_name"))
        .withColumn("former_price", col("former.price"))
        .select(*WINNERS.names)
    )


def update_running_totals(totals: DataFrame, changed_winners: DataFrame) -> DataFrame:
    """Add the changed winners to the running totals and retract the sales they replaced."""
    additions = changed_winners.select(*_entry("model_name", "price", 1))
    retractions = changed_winners.filter(isnotnull("former_model")).select(
        *_entry("former_model", "former_price", -1)
    )
    return (
        totals.union(additions)
        .union(retractions)
        .groupBy("model_name", "magnitude")
        .agg(F.sum("multiples").alias("multiples"), F.sum("cars").alias("cars"))
        .filter(col("cars") > 0)
    )


def totals_to_gold(totals: DataFrame) -> DataFrame:
    """Aggregate the running totals into ``total_revenue`` and ``cars_sold`` per model."""
    revenue = F.sum(col("magnitude") * col("multiples")).alias("total_revenue")
    return totals.groupBy("model_name").agg(revenue, F.sum("cars").alias("cars_sold"))


def _entry(model: str, price: str, sign: int) -> list[Column]:
    """Build a signed entry, losslessly encoding a positive price as a multiple of a power of two."""
    exponent = floor(log2(price) / _BITS_PER_MAGNITUDE) * _BITS_PER_MAGNITUDE
    power = F.pow(2.0, greatest(exponent, lit(-1070)))
    magnitude = when(is_finite(price), power).otherwise(col(price))
    multiple = when(is_finite(price), col(price) / power).otherwise(1.0)
    return [col(model), magnitude, sign * multiple, lit(sign)]
