"""Feed history: sale versions per vehicle, corrected rejections and redundant deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from forecourt.functions import rules
from forecourt.functions.measures import sum_or_zero
from forecourt.functions.parsing import parse_number
from forecourt.functions.times import utc_hour
from forecourt.operators.cleaning import (
    filter_non_blank,
    typed_sales,
    get_valid_sales,
    with_rejection_reason,
)
from forecourt.operators.dedup import dedup_by_key
from forecourt.operators.skew import build_hot_key_filter
from forecourt.schemas import SALE_FIELDS
from forecourt.workspace import checkpoint

KEEP = "keep"


def build_vehicle_sale_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's sales, using landing time for validity.

    Valid records with the same landing time are deduplicated to the lowest id, model and price. A
    version starts when those differ from the previous record and ends when the next one starts.
    A typical vehicle's records are shuffled once and sorted in one task. Only hot keys, such as
    placeholder VINs, are processed in hourly buckets.
    """
    sales = get_valid_sales(records).select(
        "vin_number", "landed_at", *rules.SALE_TIE_BREAKERS
    )
    is_hot_key = build_hot_key_filter(typed_sales(records), "vin_number")
    change_kind = (
        when(isnull("same_id"), "first")
        .when(col("same_id"), "corrected")
        .otherwise("resold")
    )
    return (
        _build_versions_by_vehicle(sales.filter(~is_hot_key))
        .unionByName(_build_versions_by_hour(sales.filter(is_hot_key)))
        .select(
            "vin_number",
            "version",
            "sale.*",
            col("landed_at").alias("valid_from"),
            col("until").alias("valid_to"),
            change_kind.alias("change_kind"),
        )
    )


def _has_same_sale_id(previous_col: str) -> Column:
    return col(previous_col)["sale_id"] == col("sale.sale_id")


def _detect_changes(sales: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Keep each ``sale`` that differs from the previous one in its window partition.

    Adds ``place`` (row number) and ``until`` (landing time of the next change). ``same_id`` flags
    whether the sale id matches the previous sale's, and is null if there is no previous sale.
    """
    window = Window.partitionBy(*partition_cols).orderBy("landed_at")
    landed_sale = when(isnotnull("landed_at"), col("sale"))
    return (
        sales.groupBy("vin_number", "landed_at")
        .agg(F.min(struct(*rules.SALE_TIE_BREAKERS)).alias("sale"))
        .withColumn("hour", utc_hour("landed_at"))
        .withColumn("before", lag(landed_sale).over(window))
        .filter(~col("sale").eqNullSafe(col("before")))
        .withColumn("same_id", _has_same_sale_id("before"))
        .drop("before")
        .withColumn("place", row_number().over(window))
        .withColumn("until", lead("landed_at").over(window))
    )


def _build_versions_by_vehicle(sales: DataFrame) -> DataFrame:
    """Build versions with a single shuffle.

    A sale without a landing time is dropped but still consumes a version number.
    """
    return (
        _detect_changes(sales.repartition("vin_number"), ["vin_number"])
        .filter(isnotnull("landed_at"))
        .withColumn("version", col("place").cast("long"))
        .select("vin_number", "landed_at", "sale", "version", "same_id", "until")
    )


def _build_versions_by_hour(sales: DataFrame) -> DataFrame:
    """Build the same versions for skewed keys, without sending all of a key's records to one task.

    Records are sorted within hourly buckets; only one summary per bucket is sorted across hours.
    """
    bucket_keys = ["vin_number", "hour"]
    # Whether a bucket's first candidate starts a new version depends on the previous bucket.
    candidates = checkpoint(_detect_changes(sales, bucket_keys))
    return (
        candidates.join(_link_hourly_buckets(candidates), bucket_keys)
        .filter(col("place") > col("continued"))
        .select(
            *("vin_number", "landed_at", "sale"),
            (col("versions_before") + col("place") - col("continued")).alias("version"),
            coalesce("same_id", _has_same_sale_id("carried")).alias("same_id"),
            coalesce("until", "next_start").alias("until"),
        )
    )


def _link_hourly_buckets(candidates: DataFrame) -> DataFrame:
    """Compute the state at the bucket boundaries for each vehicle and hour.

    Includes the previous bucket's last sale (``carried``), the number of earlier versions and the
    start time of the first version after the bucket.
    """
    asc_window = Window.partitionBy("vin_number").orderBy("hour")
    desc_window = Window.partitionBy("vin_number").orderBy(desc("hour"))
    preceding_rows = (Window.unboundedPreceding, -1)
    is_unchanged = col("opening.sale").eqNullSafe(col("carried"))
    start_time = when(is_unchanged, col("opening.until")).otherwise(
        col("opening.landed_at")
    )
    version_count = F.sum(col("candidates") - is_unchanged.cast("int"))
    return (
        candidates.groupBy("vin_number", "hour")
        .agg(
            F.min(struct("landed_at", "sale", "until")).alias("opening"),
            max_by("sale", "landed_at").alias("closing"),
            count("*").alias("candidates"),
        )
        .withColumn("carried", lag("closing").over(asc_window))
        .select(
            *("vin_number", "hour", "carried"),
            is_unchanged.cast("int").alias("continued"),
            version_count.over(asc_window.rowsBetween(*preceding_rows)).alias(
                "versions_before"
            ),
            F.min(start_time)
            .over(desc_window.rowsBetween(*preceding_rows))
            .alias("next_start"),
        )
        .fillna({"versions_before": 0})
    )


def trace_rejected_sales(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Report whether each rejected sale id also appears in a valid record, in Silver, or neither.

    Both tables are scanned once and unioned into a single aggregation, which uses a map-side
    combine before the shuffle.
    """
    is_rejected = isnotnull("reason")
    landed_at = col("landed_at")
    feed_rows = with_rejection_reason(records).select("sale_id", "reason", "landed_at")
    silver_rows = silver.select("sale_id", lit(True).alias("in_silver"))
    status = (
        when(col("first_valid_at") > col("first_rejected_at"), "corrected")
        .when(isnotnull("first_valid_at"), "already_valid")
        .when(col("in_silver"), "in_silver")
        .otherwise("open")
    )
    return (
        filter_non_blank(
            feed_rows.unionByName(silver_rows, allowMissingColumns=True), ["sale_id"]
        )
        .groupBy("sale_id")
        .agg(
            count("reason").alias("rejected_rows"),
            F.min(when(is_rejected, landed_at)).alias("first_rejected_at"),
            F.min(when(~is_rejected, landed_at)).alias("first_valid_at"),
            bool_or("in_silver").alias("in_silver"),
        )
        .filter(col("rejected_rows") > 0)
        .withColumn("status", status)
        .drop("in_silver")
    )


def classify_deliveries(records: DataFrame) -> DataFrame:
    """Count each delivery's rows, valid rows and first-seen sales, and assign it a ``verdict``.

    A sale is identified by its eight raw fields and attributed to the first delivery in which it
    was valid, with ties broken by the lowest file name. The deliveries marked ``keep`` therefore
    contain every valid sale.
    """
    is_valid = rules.rejection_reason(parse_number("price")).isNull()
    row_flags = records.select(
        "source_file", lit(1).alias("row"), is_valid.alias("valid")
    )
    first_seen = dedup_by_key(
        records.filter(is_valid),
        SALE_FIELDS,
        ["landed_at", "source_file"],
        columns=["source_file"],
    )
    verdict = (
        when(col("own_sales") > 0, KEEP)
        .when(col("valid_rows") > 0, "only_repeats")
        .otherwise("nothing_valid")
    )
    return (
        row_flags.unionByName(
            first_seen.withColumn("own", lit(1)), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(
            count("row").alias("record_count"),
            count_if("valid").alias("valid_rows"),
            sum_or_zero("own").alias("own_sales"),
        )
        .withColumn("verdict", verdict)
    )
