"""Detect VINs and sale IDs that do not uniquely identify a sale, and their impact on metrics.

Where a key may be hot, jobs aggregate in two stages: first by all compared columns, then by VIN or
sale ID. This spreads a placeholder VIN that covers a third of all rows across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    posexplode,
    when,
)

from forecourt.functions.columns import with_pushdown_barrier
from forecourt.functions.measures import is_finite, nan_to_null, sum_if, sum_or_zero
from forecourt.functions.text import normalize_vin
from forecourt.operators.cleaning import filter_non_blank, get_valid_sales
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import METRIC_FIELDS
from forecourt.operators.joins import Lookup
from forecourt.operators.skew import build_hot_key_filter
from forecourt.workspace import write_scratch_table


def diff_bronze_silver(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile valid Bronze records with Silver, returning row counts and a verdict per VIN.

    Sales match if they have the same sale ID, model and price.
    """
    in_feed = col("in_feed")
    bronze_sales = get_valid_sales(records).select(
        *METRIC_FIELDS, lit(True).alias("in_feed")
    )
    silver_sales = filter_non_blank(silver, ["vin_number"]).select(
        *METRIC_FIELDS, lit(False).alias("in_feed")
    )
    verdict = (
        when(col("silver_rows") == 0, "bronze_only")
        .when(col("bronze_rows") == 0, "silver_only")
        .when(col("all_shared"), "same")
        .otherwise("different")
    )
    return (
        bronze_sales.unionByName(silver_sales)
        .groupBy(*METRIC_FIELDS)
        .agg(count_if(in_feed).alias("fed"), count_if(~in_feed).alias("stored"))
        .groupBy("vin_number")
        .agg(
            F.sum("fed").alias("bronze_rows"),
            F.sum("stored").alias("silver_rows"),
            bool_and(least("fed", "stored") > 0).alias("all_shared"),
        )
        .select("vin_number", "bronze_rows", "silver_rows", verdict.alias("verdict"))
    )


def conflicting_vehicle_sales(records: DataFrame) -> DataFrame:
    """Return the VINs whose valid records conflict on sale ID, model or price.

    A single scan finds the distinct versions. Each is exploded into a sale ID row and a model row,
    so a VIN's IDs and models are deduplicated before they reach a single task. Only the model rows
    carry counts and prices, to avoid shuffling them twice.
    """
    versions = (
        get_valid_sales(records).groupBy(*METRIC_FIELDS).agg(count("*").alias("rows"))
    )
    exploded = versions.select("*", posexplode(array("sale_id", "model_name")))
    is_model = col("pos") == 1
    price = when(is_model, col("price"))
    price_range = F.min("min_price").alias("min_price"), F.max("max_price").alias(
        "max_price"
    )
    return (
        exploded.withColumns({"min_price": price, "max_price": price})
        .groupBy("vin_number", "pos", "col")
        .agg(
            sum_if(is_model, "rows").alias("rows"),
            count_if(is_model).alias("versions"),
            *price_range,
        )
        .groupBy("vin_number")
        .agg(
            sum_or_zero("rows").alias("valid_rows"),
            sum_or_zero("versions").alias("versions"),
            count_if(~is_model).alias("sale_ids"),
            count_if(is_model).alias("models"),
            *price_range,
        )
        .filter(col("versions") > 1)
    )


def compute_dedup_revenue_bounds(records: DataFrame) -> DataFrame:
    """Compute each model's min and max cars sold and revenue over all ways to deduplicate by VIN.

    A VIN counts toward the upper bound of every model it appears with, and toward a lower bound
    only if it has a single model. Records with a NaN or infinite price are excluded.
    """
    sales = get_valid_sales(records).filter(is_finite("price"))
    upper_bounds = sales.groupBy("vin_number", "model_name").agg(
        F.max("price").alias("high")
    )
    lower_bounds = (
        sales.groupBy("vin_number")
        .agg(
            F.min("model_name").alias("model_name"),
            F.max("model_name").alias("last_model"),
            F.min("price").alias("low"),
        )
        .filter(col("model_name") == col("last_model"))
    )
    return (
        upper_bounds.unionByName(lower_bounds, allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            count("low").alias("min_cars"),
            count("high").alias("max_cars"),
            sum_or_zero("low").alias("min_revenue"),
            sum_or_zero("high").alias("max_revenue"),
        )
    )


def find_reused_sale_ids(silver: DataFrame) -> DataFrame:
    """Return the sale IDs used by more than one VIN in Silver, with the affected revenue.

    Rows for non-hot IDs are shuffled once and aggregated only if the ID has multiple rows. For hot
    IDs, VINs are first deduplicated across tasks, which requires a second shuffle.
    """
    sales = filter_non_blank(silver, ["sale_id", "vin_number"]).select(
        "sale_id", "vin_number", nan_to_null("price").alias("amount")
    )
    is_hot = build_hot_key_filter(silver, "sale_id")
    agg_exprs = (
        F.min("vin_number").alias("lowest_vin"),
        F.max("vin_number").alias("highest_vin"),
        F.sum("rows").alias("row_count"),
        sum_or_zero("amount").alias("revenue"),
    )
    # Order by VIN so the distinct count can reuse the window's sort.
    sale_id_window = (
        Window.partitionBy("sale_id")
        .orderBy("vin_number")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    non_hot_stats = (
        sales.filter(~is_hot)
        .withColumn("id_rows", count("*").over(sale_id_window))
        .filter(col("id_rows") > 1)
        .withColumn("rows", lit(1))
        .groupBy("sale_id")
        .agg(count_distinct("vin_number").alias("vehicles"), *agg_exprs)
    )
    hot_stats = (
        sales.filter(is_hot)
        .groupBy("sale_id", "vin_number")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .groupBy("sale_id")
        .agg(count("*").alias("vehicles"), *agg_exprs)
    )
    return non_hot_stats.unionByName(hot_stats).filter(col("vehicles") > 1)


def find_vin_spelling_duplicates(silver: DataFrame) -> DataFrame:
    """Return the normalized VINs that appear in Silver with more than one spelling.

    Of any two spellings, at least one must differ from the normalized form. That is rare and can be
    checked per row, so only rows for the affected VINs are shuffled.
    """
    normalized = col("plain_vin")
    sales = silver.select(
        "vin_number",
        "sale_id",
        with_pushdown_barrier(normalize_vin("vin_number")).alias("plain_vin"),
    )
    candidates = (
        sales.filter((normalized != "") & (normalized != col("vin_number")))
        .select(normalized)
        .distinct()
    )
    return (
        Lookup(candidates, "plain_vin")
        .join(sales, "semi")
        .groupBy("plain_vin")
        .agg(
            count_distinct("vin_number").alias("spellings"),
            count("*").alias("row_count"),
            count_distinct("sale_id").alias("sale_ids"),
        )
        .filter(col("spellings") > 1)
    )


def find_linked_sale_groups(records: DataFrame) -> DataFrame:
    """Return the VINs connected by shared sale IDs, each with its component's lowest VIN and size.

    VINs that share a sale ID are linked to the lowest of them rather than pairwise, so there are no
    more edges than records.
    """
    pairs = get_valid_sales(records).select("vin_number", "sale_id").distinct()
    sales, _ = write_scratch_table(pairs, "sales")
    shared_ids = (
        sales.groupBy("sale_id")
        .agg(F.min("vin_number").alias("anchor"), F.max("vin_number").alias("highest"))
        .filter(col("anchor") != col("highest"))
        .drop("highest")
    )
    edges = Lookup(shared_ids, "sale_id").join(sales, "inner")
    components = connected_components(
        edges.select("vin_number", "anchor").toDF("a", "b")
    )
    component_lookup = Lookup(
        components.withColumnRenamed("vertex", "vin_number"), "vin_number"
    )
    group_stats = (
        component_lookup.join(sales, "inner")
        .groupBy("leader")
        .agg(
            F.min("vin_number").alias("group_vin"),
            count_distinct("vin_number").alias("group_vehicles"),
            count_distinct("sale_id").alias("group_sale_ids"),
        )
    )
    return (
        Lookup(group_stats, "leader")
        .join(component_lookup.table, "inner")
        .drop("leader")
    )
