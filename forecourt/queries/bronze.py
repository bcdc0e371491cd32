"""Queries that ingest, list, read and compact raw Bronze files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from forecourt.operators import files
from forecourt.plans import maintenance, rebuild, upload
from forecourt.queries.places import scratch_path, scratch_store
from forecourt.sources import bronze
from forecourt.sources.tables import read_table, table_path


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all staged runs and return each Bronze file, marked as added, replaced or kept.

    Content is not validated, so Bronze retains malformed files for later repair. For each file
    name, the highest upload run takes precedence.
    """
    store = scratch_store(spark, data_dir)
    upload.land_bronze(spark, table_path(data_dir, "staged_files"), store)
    outcome = (
        when(isnull("upload_run"), "kept")
        .when(col("replaces_original"), "replaced")
        .otherwise("added")
    )
    return store.read(spark).select(
        "file_name", "payload", "upload_run", outcome.alias("outcome")
    )


def upload_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ignored, new, unchanged and changed files per upload run.

    Many unchanged files indicate that staging is not cleared between runs. Ignored files are
    excluded by name and never reach Bronze.
    """
    return files.audit_upload_runs(
        read_table(spark, data_dir, "staged_files"),
        read_table(spark, data_dir, "bronze_files"),
    )


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Bronze file's size, whether it has a JSON extension and whether cleaning reads it.

    JSON files that cleaning skips contain sales that would otherwise be silently lost.
    """
    return bronze.list_source_files(spark, scratch_store(spark, data_dir))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sale records from well-formed Bronze files, each with its file name.

    No cleaning rules are applied yet, so any value can be traced back to its source file.
    """
    store = scratch_store(spark, data_dir)
    return rebuild.parse_bronze(spark, store, scratch_path(spark, "records"))


def bronze_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the raw files, including when each first appeared.

    A new field, or a known field with a new type, indicates upstream schema drift.
    """
    return files.profile_json_fields(read_table(spark, data_dir, "bronze_files"))


def missed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales in Bronze that never reach cleaning, each with the cause.

    These come after the first line of a JSON Lines file or are in a file that cleaning skips, and
    must be resent.
    """
    return files.missed_sales(read_table(spark, data_dir, "bronze_files"))


def quarantine_corrupt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed Bronze files and return them with their payloads.

    Quarantined files can be repaired and re-uploaded. Bronze itself is not modified.
    """
    store = scratch_store(spark, data_dir)
    return maintenance.quarantine_corrupt_files(
        spark, store, scratch_path(spark, "quarantine")
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into a few large files and return control totals per landing date.

    Listing and opening millions of small files costs more than reading them. The totals come from
    the compacted table, after validation against its source.
    """
    store = scratch_store(spark, data_dir)
    return maintenance.compact_bronze(
        spark, store, scratch_path(spark, "packed.parquet")
    )
