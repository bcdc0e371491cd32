"""Profile the raw feed: field statistics, missing required fields and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    struct,
    trim,
    when,
)

from forecourt.functions.measures import sum_if
from forecourt.functions.parsing import parse_date
from forecourt.functions.rules import USUAL_DELAY_DAYS
from forecourt.functions.times import utc_date
from forecourt.operators.cleaning import drop_corrupt, get_valid_sales
from forecourt.operators.sketches import approx_frequent_values, approx_running_distinct
from forecourt.schemas import KEY_FIELDS, SALE_FIELDS

# A VIN with at least this share of the valid records is a placeholder or a demo car.
FREQUENT_VIN_MIN_SHARE = 0.005


def validate_delivery_schema(records: DataFrame) -> DataFrame:
    """Check which required fields have any value in each source file and assign a ``verdict``."""
    required_fields = (*KEY_FIELDS, "price")
    key_flags = [f"has_{name}" for name in KEY_FIELDS]
    verdict = (
        when(~greatest(*key_flags, "has_price"), "foreign")
        .when(~least(*key_flags), "missing_key")
        .when(~col("has_price"), "missing_price")
        .otherwise("ok")
    )
    return (
        drop_corrupt(records)
        .groupBy("source_file")
        .agg(
            count("*").alias("record_count"),
            *(
                bool_or(isnotnull(name)).alias(f"has_{name}")
                for name in required_fields
            ),
        )
        .withColumn("verdict", verdict)
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, max length and the mode of each sale field.

    A single scan counts the values of all fields. Every field has a row, even if the feed is empty.
    """
    value = col("value")
    frequencies = (
        drop_corrupt(records)
        .unpivot([], list(SALE_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("*").alias("rows"))
    )
    all_fields = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(SALE_FIELDS))).alias("field_name")
    )
    mode = F.min(when(value.isNotNull(), struct((-col("rows")).alias("rarity"), value)))
    return (
        frequencies.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            sum_if(value.isNull(), "rows").alias("null_count"),
            sum_if(trim(value) == "", "rows").alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            coalesce(-mode["rarity"], lit(0)).alias("top_count"),
        )
    )


def late_arrivals(
    records: DataFrame, threshold_days: int = USUAL_DELAY_DAYS
) -> DataFrame:
    """Summarize sale-to-arrival delays in days and count late records per landing date.

    The exact median comes from a daily histogram of delays, whose size is bounded by the date range.
    """
    delay = col("delay")
    landed_date = utc_date("landed_at")
    histogram = (
        drop_corrupt(records)
        .select(
            landed_date.alias("landed_date"),
            datediff(landed_date, parse_date("sale_timestamp")).alias("delay"),
        )
        .groupBy("landed_date", "delay")
        .agg(count("*").alias("rows"))
    )
    day_window = Window.partitionBy("landed_date")
    dated_count = F.sum(when(delay.isNotNull(), col("rows")))
    reaches_median = 2 * dated_count.over(
        day_window.orderBy(delay)
    ) >= dated_count.over(day_window)
    return (
        histogram.withColumn("reaches_middle", reaches_median)
        .groupBy("landed_date")
        .agg(
            sum_if(delay.isNull(), "rows").alias("undated_records"),
            sum_if(delay.isNotNull(), "rows").alias("dated_records"),
            sum_if(delay < 0, "rows").alias("future_records"),
            sum_if(delay > threshold_days, "rows").alias("late_records"),
            F.min(when(col("reaches_middle"), delay)).alias("median_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def approx_distinct_vehicles(records: DataFrame) -> DataFrame:
    """Estimate distinct valid VINs per landing date and cumulatively (Silver's row count)."""
    sales = get_valid_sales(records).withColumn("landed_date", utc_date("landed_at"))
    estimates = approx_running_distinct(sales, "landed_date", "vin_number")
    return estimates.toDF(
        "landed_date", "valid_rows", "day_vehicles", "vehicles_to_date"
    )


def approx_frequent_vins(
    records: DataFrame, min_share: float = FREQUENT_VIN_MIN_SHARE
) -> DataFrame:
    """Estimate which VINs account for at least ``min_share`` of the valid records.

    The threshold is set 25% below ``min_share`` so that underestimates cause no false negatives.
    """
    return approx_frequent_values(
        get_valid_sales(records), "vin_number", 0.75 * min_share
    )
