"""Load the dashboard report from stored layers, or refresh it end to end from staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.report import build_report
from forecourt.plans.rebuild import Lake, RunResult, run_pipeline
from forecourt.plans.upload import land_bronze
from forecourt.schemas import GOLD, SILVER
from forecourt.sources.containers import read_parquet_tree
from forecourt.sources.serving import ServingTable


def load_report(
    spark: SparkSession, gold: str | Sequence[str], silver: str | Sequence[str]
) -> dict[str, DataFrame]:
    """Build the report from all Gold and Silver Parquet files; missing containers read as empty."""
    return build_report(
        read_parquet_tree(spark, gold, GOLD), read_parquet_tree(spark, silver, SILVER)
    )


def refresh(
    spark: SparkSession,
    lake: Lake,
    staging: str | None = None,
    serving: ServingTable | None = None,
    *,
    keep_unknown_fields: bool = False,
) -> tuple[RunResult, dict[str, DataFrame]]:
    """Upload from ``staging`` if given, rebuild Silver and Gold, and load the report from them."""
    if staging is not None:
        land_bronze(spark, staging, lake.bronze)
    run_result = run_pipeline(
        spark, lake, serving, keep_unknown_fields=keep_unknown_fields
    )
    return run_result, load_report(spark, lake.gold, lake.silver)
