"""Shared business rules for file selection, sale validation and deduplication order.

Predicates never return null, so they are safe to negate and group by.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, lit, when

from forecourt.functions.measures import is_finite
from forecourt.functions.parsing import parse_time
from forecourt.functions.text import is_filled
from forecourt.functions.times import descending_time_key
from forecourt.schemas import KEY_FIELDS

# Inclusive bounds of the regular selling price range.
MIN_REGULAR_PRICE = 70_000
MAX_REGULAR_PRICE = 250_000

# Maximum expected delay between a sale and the ingestion of its record.
USUAL_DELAY_DAYS = 30

# Rejection reasons, in the order the validation rules are applied.
CORRUPT = "corrupt"
BAD_PRICE = "price"
MISSING_FIELDS = "required_fields"

SALE_TIE_BREAKERS = ("sale_id", "model_name", "price")


def is_json_file() -> Column:
    """Check whether ``file_name`` ends in ``.json`` (case-insensitive), at any directory depth."""
    return col("file_name").rlike(r"(?i)\.json\z")


def is_uploadable() -> Column:
    """Check whether the staged ``file_name`` is top-level and ends in lowercase ``.json``."""
    name = col("file_name")
    return name.endswith(".json") & ~name.contains("/")


def is_scanned() -> Column:
    """Check whether the cleaning job reads the Bronze ``file_name``: uploadable and not hidden."""
    name = col("file_name")
    return is_uploadable() & ~name.startswith("_") & ~name.startswith(".")


def is_positive(value: Column | str) -> Column:
    """Check whether a value is above 0. NaN passes because Spark orders it above every number."""
    return coalesce(value, lit(0)) > 0


def are_non_blank(*columns: str) -> Column:
    """Check that none of the string columns is null, empty or only spaces."""
    return reduce(and_, map(is_filled, columns))


def rejection_reason(price: Column | str = "price") -> Column:
    """Return the first validation rule a record fails, or null. ``price`` must be numeric."""
    return (
        when(isnotnull("corrupt_record"), CORRUPT)
        .when(~is_positive(price), BAD_PRICE)
        .when(~are_non_blank(*KEY_FIELDS), MISSING_FIELDS)
    )


def is_aggregatable() -> Column:
    """Check whether Gold includes a Silver row. Unlike cleaning, allows any price or a blank id."""
    return is_filled("model_name") & isnotnull("price") & isnotnull("sale_id")


def has_amount() -> Column:
    """Check whether ``price`` is neither null nor NaN, as required for report totals."""
    return isnotnull("price") & ~isnan("price")


def has_real_price() -> Column:
    """Check whether ``price`` is finite and positive."""
    return is_positive("price") & is_finite("price")


def has_regular_price() -> Column:
    """Check whether ``price`` is within the regular range."""
    return isnotnull("price") & col("price").between(
        MIN_REGULAR_PRICE, MAX_REGULAR_PRICE
    )


def earliest_sale_first() -> list[Column | str]:
    """Return the sort keys for deduplicating a vehicle's sales in a rebuild."""
    return [parse_time("sale_timestamp"), *SALE_TIE_BREAKERS]


def earliest_then_cheapest_first() -> list[Column | str]:
    """Return the sort keys for deduplicating a vehicle's sales in a backfill.

    ``model_name`` is omitted because the daily revenue series has no model column.
    """
    return [parse_time("sale_timestamp"), "sale_id", "price"]


def latest_delivery_first() -> list[Column | str]:
    """Return the sort keys for deduplicating a vehicle's records in a merge."""
    return [descending_time_key("landed_at"), *SALE_TIE_BREAKERS]
