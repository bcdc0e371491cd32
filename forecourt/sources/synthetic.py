"""Generate synthetic sales at any scale for demos and load tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_sub,
    format_string,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from forecourt.functions.rules import (
    MAX_REGULAR_PRICE,
    MIN_REGULAR_PRICE,
    USUAL_DELAY_DAYS,
)

# Fictional models (name -> is_electric) and countries.
DEFAULT_MODELS = {"Aster": False, "Borealis E": True, "Cinder": False, "Dunlin": False}
DEFAULT_COUNTRIES = ("Eastmarch", "Northfold", "Southmere", "Westvale")

VIN_PREFIX = "TST"
VIN_DIGITS = 11

_UNIFORM_STEPS = 1_000_000


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    as_of: datetime,
    invalid_rate: float = 0.05,
    *,
    models: Mapping[str, bool] = DEFAULT_MODELS,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
    vehicles: int = 10**VIN_DIGITS,
) -> DataFrame:
    """Generate ``num_rows`` sales dated within the 30 days up to ``as_of``.

    ``invalid_rate`` is the fraction of sales priced at 0. VINs are sampled from ``vehicles``
    distinct values, so a low cardinality produces duplicates. Each random value is a hash of the
    seed, field and row number, so the output is deterministic across clusters and retries.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "id"), lit(upper_bound))

    def random_choice(salt: str, values: Sequence[object]) -> Column:
        return get(lit(list(values)), random_int(salt, len(values)).cast("int"))

    is_invalid = random_int("bad", _UNIFORM_STEPS) < invalid_rate * _UNIFORM_STEPS
    price = MIN_REGULAR_PRICE + random_int(
        "price", MAX_REGULAR_PRICE - MIN_REGULAR_PRICE + 1
    )
    sale_date = date_sub(
        lit(as_of.date()), random_int("age", USUAL_DELAY_DAYS + 1).cast("int")
    )
    return spark.range(num_rows).select(
        _as_uuid(md5(concat_ws(":", lit(seed), "id"))).alias("sale_id"),
        format_string(
            f"{VIN_PREFIX}%0{VIN_DIGITS}d", random_int("vin", vehicles)
        ).alias("vin_number"),
        random_choice("model", list(models)).alias("model_name"),
        when(is_invalid, 0).otherwise(price).cast("double").alias("price"),
        lit("EUR").alias("currency"),
        random_choice("country", countries).alias("country"),
        concat(sale_date.cast("string"), lit(f"T{as_of.time()}")).alias(
            "sale_timestamp"
        ),
        random_choice("model", list(models.values())).alias("is_electric"),
    )


def _as_uuid(hex_digits: Column) -> Column:
    """Format 32 hexadecimal digits as a version 4 UUID."""
    return regexp_replace(
        hex_digits, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
