"""Incremental updates to Gold and the daily series from newly landed sales.

The feed is first deduplicated to one sale per vehicle. As long as the result is small enough to
broadcast, Silver is only scanned for matches and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from forecourt.functions.measures import sum_or_zero
from forecourt.functions.rules import earliest_then_cheapest_first
from forecourt.operators.cleaning import filter_aggregatable
from forecourt.operators.dedup import dedup_by_key, get_latest_landed_sales
from forecourt.operators.joins import Lookup
from forecourt.operators.metrics import compute_daily_series
from forecourt.workspace import checkpoint_and_measure

# Subtracting more than this multiple of the remainder loses too much precision in a double.
MAX_CANCELLATION = 1e3
# Prices totalling less than this cannot have caused a NaN or infinite sum.
MAX_HARMLESS_AMOUNT = 1e290


def new_vehicle_sales(
    sales: DataFrame, silver: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the earliest sale of each vehicle that is not in Silver."""
    first_sales = dedup_by_key(
        sales, ["vin_number"], earliest_then_cheapest_first(), columns=columns
    )
    incoming = Lookup(first_sales, "vin_number")
    return incoming.table.join(
        incoming.keys_among(silver), "vin_number", "anti"
    ).select(*columns)


def update_gold_incrementally(
    gold: DataFrame, silver: DataFrame, sales: DataFrame
) -> DataFrame:
    """Add each vehicle's latest valid sale to Gold and retract the Silver rows it replaces.

    Adds ``cars_added`` and ``cars_retracted``. A NaN, infinite or disproportionately large price
    cannot be reliably subtracted from a sum; only the affected models are recomputed from Silver.
    """
    columns = ["vin_number", "model_name", "price"]
    updates = Lookup(get_latest_landed_sales(sales, columns), "vin_number")
    existing = filter_aggregatable(silver).select(*columns)
    added = updates.table.select("model_name", col("price").alias("added"))
    retracted = updates.join(existing, "semi").select(
        "model_name", col("price").alias("taken")
    )

    retained_revenue = col("kept_revenue")
    max_retraction = least(
        MAX_CANCELLATION * F.abs(retained_revenue), lit(MAX_HARMLESS_AMOUNT)
    )
    is_numerically_stable = col("taken_size") <= max_retraction
    models, metrics = checkpoint_and_measure(
        gold.unionByName(added, allowMissingColumns=True)
        .unionByName(retracted, allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            (sum_or_zero("total_revenue") - sum_or_zero("taken")).alias("kept_revenue"),
            sum_or_zero("added").alias("added_revenue"),
            sum_or_zero(F.abs("taken")).alias("taken_size"),
            (sum_or_zero("cars_sold") - count("taken")).alias("cars_kept"),
            count("added").alias("cars_added"),
            count("taken").alias("cars_retracted"),
        )
        .withColumn("unsure", (col("cars_kept") > 0) & ~is_numerically_stable),
        unsure=count_if("unsure"),
    )
    if metrics["unsure"]:
        unstable_models = Lookup(
            models.filter("unsure").select("model_name"), "model_name"
        )
        retained_sales = updates.join(unstable_models.join(existing, "semi"), "anti")
        recomputed = retained_sales.groupBy("model_name").agg(
            F.sum("price").alias("summed_anew")
        )
        models = models.join(recomputed, "model_name", "left")
        retained_revenue = coalesce("summed_anew", retained_revenue)

    retained_revenue = when(col("cars_kept") > 0, retained_revenue).otherwise(0.0)
    return models.select(
        "model_name",
        (retained_revenue + col("added_revenue")).alias("total_revenue"),
        (col("cars_kept") + col("cars_added")).alias("cars_sold"),
        "cars_added",
        "cars_retracted",
    ).filter(col("cars_sold") > 0)


def add_sales_to_series(series: DataFrame, sales: DataFrame) -> DataFrame:
    """Merge new sales into the daily series, adding ``previous_revenue`` and ``added_sales``."""
    added = compute_daily_series(sales).toDF(
        "sale_date", "added_revenue", "added_sales"
    )
    return (
        series.unionByName(added, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            F.sum("daily_revenue").alias("previous_revenue"),
            F.sum(coalesce("daily_revenue", "added_revenue")).alias("daily_revenue"),
            F.sum(coalesce("row_count", "added_sales")).alias("row_count"),
            sum_or_zero("added_sales").alias("added_sales"),
        )
    )
