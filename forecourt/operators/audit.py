"""Audit row counts: how many rows each rule removes and how many reach the next layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.functions import rules
from forecourt.functions.measures import (
    nan_to_null,
    revenue_and_cars,
    sum_if,
    sum_or_zero,
)
from forecourt.functions.parsing import parse_time
from forecourt.functions.text import has_visible_text
from forecourt.functions.times import utc_date, utc_hour
from forecourt.operators.cleaning import with_rejection_reason
from forecourt.operators.dedup import dedup_by_key

# Columns of the grouped counts: the rejection reason (null if valid) and the number of records.
REASON_COL = "_reason"
RECORD_COUNT_COL = "_records"

# Alert when an hour's percentage of invalid prices exceeds this threshold, twice the usual 5%.
PRICE_ALERT_PERCENT = 10


def _rejection_totals() -> list[Column]:
    reason = col(REASON_COL)
    return [
        sum_if(reason == rules.CORRUPT, RECORD_COUNT_COL).alias("corrupt_count"),
        sum_if(~reason.eqNullSafe(rules.CORRUPT), RECORD_COUNT_COL).alias(
            "input_count"
        ),
        sum_if(reason == rules.BAD_PRICE, RECORD_COUNT_COL).alias("removed_by_price"),
        sum_if(reason == rules.MISSING_FIELDS, RECORD_COUNT_COL).alias(
            "removed_by_required_fields"
        ),
    ]


def _valid_total() -> Column:
    return sum_if(isnull(REASON_COL), RECORD_COUNT_COL)


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add the rejection reason to typed records and set ``vin_number`` to null on rejected rows."""
    classified = with_rejection_reason(records, REASON_COL).drop("corrupt_record")
    return classified.withColumn(
        "vin_number", when(isnull(REASON_COL), col("vin_number"))
    )


def cleaning_totals() -> list[Column]:
    """Return aggregate expressions that build the cleaning audit from counts per VIN and reason."""
    vehicle_count = count("vin_number")
    return [
        *_rejection_totals(),
        (_valid_total() - vehicle_count).alias("removed_as_duplicates"),
        vehicle_count.alias("final_count"),
    ]


def aggregate_cleaning_counts(records: DataFrame) -> DataFrame:
    """Return the earliest valid sale per VIN and one row per rejection reason, with record counts.

    The counts are computed in the deduplication shuffle, so a single pass over the records
    produces both Silver and its audit.
    """
    return dedup_by_key(
        _with_rejection_reason(records),
        ["vin_number", REASON_COL],
        rules.earliest_sale_first(),
        count_as=RECORD_COUNT_COL,
    )


def cleaning_audit(records: DataFrame) -> DataFrame:
    """Return one row with the input count, removals by first failed rule, and the output count."""
    counts = (
        _with_rejection_reason(records)
        .groupBy("vin_number", REASON_COL)
        .agg(count("*").alias(RECORD_COUNT_COL))
    )
    return counts.agg(*cleaning_totals())


def cleaning_audit_by_day(records: DataFrame) -> DataFrame:
    """Return the cleaning audit per landing date.

    A vehicle counts as new on the date its first valid record lands.
    """
    classified = _with_rejection_reason(records).select(
        "vin_number", REASON_COL, utc_date("landed_at").alias("day")
    )
    # One scan computes both grouping sets: counts per day and reason, and each VIN's first day.
    counts = classified.groupingSets(
        [["day", REASON_COL], ["vin_number"]], "day", REASON_COL, "vin_number"
    ).agg(
        F.min("day").alias("landed_date"),
        (count("*") * grouping("vin_number")).alias(RECORD_COUNT_COL),
    )
    audit = counts.groupBy("landed_date").agg(*cleaning_totals())
    return audit.withColumnRenamed("final_count", "new_vehicles")


def hourly_quality(records: DataFrame) -> DataFrame:
    """Count rejections per UTC landing hour and flag hours above the invalid price threshold."""
    return (
        with_rejection_reason(records, REASON_COL)
        .withColumn(RECORD_COUNT_COL, lit(1))
        .groupBy(utc_hour("landed_at").alias("hour_start"))
        .agg(*_rejection_totals(), _valid_total().alias("valid_count"))
        .withColumn(
            "price_alert",
            col("removed_by_price") * 100 > col("input_count") * PRICE_ALERT_PERCENT,
        )
    )


def aggregate_gold_counts(silver: DataFrame) -> DataFrame:
    """Return the Gold rows plus a null-model row that aggregates all excluded Silver rows."""
    model = when(rules.is_aggregatable(), col("model_name")).alias("model_name")
    return silver.groupBy(model).agg(*revenue_and_cars())


def gold_totals() -> list[Column]:
    """Return aggregate expressions that build the Gold audit from :func:`aggregate_gold_counts`."""
    return [
        sum_or_zero("cars_sold").alias("silver_count"),
        sum_if(isnull("model_name"), "cars_sold").alias("removed_before_aggregation"),
        count("model_name").alias("gold_count"),
    ]


def gold_audit(silver: DataFrame) -> DataFrame:
    """Return one row with counts of Silver rows, non-aggregatable rows and resulting Gold rows."""
    return aggregate_gold_counts(silver).agg(*gold_totals())


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named ``layer``."""
    counts = (
        layer.agg(lit(name).alias("layer"), count("*").alias("row_count"))
        for name, layer in layers.items()
    )
    return reduce(DataFrame.unionByName, counts)


def report_reconciliation(silver: DataFrame) -> DataFrame:
    """Return each dashboard view's row count, revenue, and extra or missing rows relative to Gold."""
    view_filters = {
        "gold": rules.is_aggregatable(),
        "fallback": rules.is_aggregatable()
        & rules.has_amount()
        & has_visible_text("model_name"),
        "daily": rules.has_amount() & parse_time("sale_timestamp").isNotNull(),
        "country": isnotnull("country") & isnotnull("sale_id"),
    }
    membership_totals = silver.groupBy(
        *(rule.alias(name) for name, rule in view_filters.items())
    ).agg(count("*").alias("rows"), F.sum(nan_to_null("price")).alias("revenue"))

    def build_metrics(name: str) -> Column:
        in_view, in_gold = col(name), col("gold")
        return struct(
            lit(name).alias("view_name"),
            sum_if(in_view, "rows").alias("counted_rows"),
            sum_if(in_view, "revenue").alias("revenue"),
            sum_if(in_view & ~in_gold, "rows").alias("extra_rows"),
            sum_if(~in_view & in_gold, "rows").alias("missing_rows"),
        )

    return membership_totals.agg(
        array(*map(build_metrics, view_filters)).alias("views")
    ).select(inline("views"))
