"""Output locations for queries, since the data directory is read-only."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.plans.rebuild import Lake
from forecourt.sources.bronze import BronzeStore
from forecourt.sources.serving import ServingTable
from forecourt.sources.tables import table_path
from forecourt.streaming.runner import StreamRun
from forecourt.workspace import new_workspace_path


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a scratch path for one layer under its own workspace directory."""
    return f"{new_workspace_path(spark, 'query')}/{name}"


def scratch_store(spark: SparkSession, data_dir: str) -> BronzeStore:
    """Return a store backed by the Bronze files in ``data_dir``, with a scratch path for uploads."""
    return BronzeStore(
        table_path(data_dir, "bronze_files"), scratch_path(spark, "uploads")
    )


def scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Return a lake that combines :func:`scratch_store` with new Silver and Gold scratch paths."""
    store = scratch_store(spark, data_dir)
    return Lake(store, scratch_path(spark, "silver"), scratch_path(spark, "gold"))


def scratch_run(spark: SparkSession) -> StreamRun:
    """Return a streaming config that processes all available input from a fresh checkpoint."""
    return StreamRun(scratch_path(spark, "progress"))


def get_serving_table(spark: SparkSession) -> ServingTable | None:
    """Return the configured serving table, falling back to an in-process one in local mode only."""
    return ServingTable.from_settings(spark) or ServingTable.in_process(spark)
