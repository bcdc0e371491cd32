"""Validate Silver against the manufacturer's model catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    levenshtein,
    sequence,
    when,
)

from forecourt.functions.measures import flag_counts, sum_if
from forecourt.functions.text import normalize_name
from forecourt.operators.dedup import dedup_by_key

MAX_EDIT_DISTANCE = 2


def check_against_catalog(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows and missing or incorrect electric flags for each model in Silver or the catalog."""
    model_counts = (
        silver.filter(isnotnull("model_name"))
        .groupBy("model_name")
        .agg(count("*").alias("row_count"), *flag_counts())
    )
    catalog_is_electric = col("is_electric")
    flagged_rows = col("flagged_rows")
    electric_rows = col("electric_rows")
    mismatch_count = when(catalog_is_electric, flagged_rows - electric_rows).when(
        ~catalog_is_electric, electric_rows
    )
    return (
        model_counts.join(catalog, "model_name", "full")
        .fillna(0)
        .select(
            "model_name",
            catalog_is_electric.isNotNull().alias("in_catalog"),
            "row_count",
            (col("row_count") - flagged_rows).alias("missing_flags"),
            mismatch_count.alias("wrong_flags"),
        )
    )


def suggest_model_names(
    silver: DataFrame, catalog: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each unmatched model name and its closest catalog name within ``max_distance``, if any."""
    unmatched = (
        silver.filter(isnotnull("model_name"))
        .groupBy("model_name")
        .agg(count("*").alias("row_count"))
        .join(catalog, "model_name", "anti")
    )
    return with_nearest_model(unmatched, catalog, max_distance)


def repaired_model_metrics(gold: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge Gold metrics for misspelled models into their catalog matches.

    Models without a match stay separate. ``recovered_cars`` counts the cars reassigned from
    misspelled names.
    """
    catalog_names = catalog.select("model_name", col("model_name").alias("own_entry"))
    matched = with_nearest_model(gold, catalog).join(
        catalog_names, "model_name", "left"
    )
    canonical_name = coalesce("own_entry", "suggested_model")
    raw_name = col("written_name")
    return (
        matched.withColumnRenamed("model_name", "written_name")
        .withColumns(
            {
                "model_name": coalesce(canonical_name, raw_name),
                "in_catalog": canonical_name.isNotNull(),
            }
        )
        .groupBy("model_name", "in_catalog")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("cars_sold").alias("cars_sold"),
            sum_if(canonical_name != raw_name, "cars_sold").alias("recovered_cars"),
        )
    )


def with_nearest_model(
    models: DataFrame, catalog: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Add ``suggested_model`` and ``edit_distance`` to a table with one row per model name.

    Fuzzy matching ignores case and surrounding whitespace. Name length is the blocking key: only
    names whose lengths differ by at most ``max_distance`` are compared.
    """
    normalized = normalize_name("suggested_model")
    candidate_lengths = sequence(
        length(normalized) - max_distance, length(normalized) + max_distance
    )
    catalog_by_length = catalog.select(
        col("model_name").alias("suggested_model")
    ).select(
        "*", normalized.alias("proper"), explode(candidate_lengths).alias("length")
    )
    distance = levenshtein("written", "proper")
    join_condition = (length("written") == col("length")) & (distance <= max_distance)
    candidates = (
        models.withColumn("written", normalize_name("model_name"))
        .join(catalog_by_length, join_condition, "left")
        .select(*models.columns, "suggested_model", distance.alias("edit_distance"))
    )
    return dedup_by_key(
        candidates, ["model_name"], ["edit_distance", "suggested_model"]
    )
