"""Maintenance jobs: quarantine, archival, compaction and checks. None modifies its input."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from forecourt.functions.measures import sum_or_zero
from forecourt.operators import drift, history
from forecourt.operators.cleaning import get_rejected_sales
from forecourt.operators.files import control_totals, filter_malformed_files
from forecourt.operators.joins import Lookup
from forecourt.operators.layouts import consolidate_silver
from forecourt.schemas import BRONZE_FILES, SILVER, UPLOADED_FILES
from forecourt.sources import layers
from forecourt.sources.bronze import BronzeStore
from forecourt.sources.containers import read_parquet_tree
from forecourt.sources.storage import Location
from forecourt.workspace import checkpoint, checkpoint_and_measure

log = logging.getLogger(__name__)

# Target uncompressed bytes per compacted file; Parquet compression shrinks it severalfold.
PACKED_FILE_BYTES = 1024**3
# Minimum target size, for stores too small to fill one full-size file per core.
MIN_PACKED_FILE_BYTES = 16 * 1024**2


class CompactionError(RuntimeError):
    """Raised when the compacted table does not contain exactly the source files."""


class ArchiveError(RuntimeError):
    """Raised when the active and archived row counts do not reconcile with the source."""


def _write_and_reload(df: DataFrame, path: str, description: str) -> DataFrame:
    log.info("Stored %d %s at %s.", layers.write_layer(df, path), description, path)
    return layers.read_layer(df.sparkSession, path, df.schema)


def _write_quarantine(df: DataFrame, path: str, description: str) -> DataFrame:
    """Write and reload the quarantine, rebalancing to avoid one small file per input split."""
    return _write_and_reload(df.hint("rebalance"), path, description)


def quarantine_corrupt_files(
    spark: SparkSession, store: BronzeStore, quarantine: str
) -> DataFrame:
    """Overwrite the quarantine with the malformed Bronze files and read it back."""
    files = store.read(spark).select(*BRONZE_FILES.fieldNames())
    return _write_quarantine(
        filter_malformed_files(files), quarantine, "malformed files"
    )


def quarantine_rejected_sales(records: DataFrame, quarantine: str) -> DataFrame:
    """Overwrite the quarantine with the rejected records and their reasons, and read it back."""
    return _write_quarantine(
        get_rejected_sales(records), quarantine, "rejected records"
    )


def repair_silver(
    spark: SparkSession, layouts: Mapping[str, str], target: str
) -> DataFrame:
    """Consolidate named Silver folders, highest priority first, into ``target``; read it back."""
    layout_dfs = {
        name: read_parquet_tree(spark, root, SILVER) for name, root in layouts.items()
    }
    return _write_and_reload(consolidate_silver(layout_dfs), target, "vehicles")


def compact_bronze(
    spark: SparkSession,
    store: BronzeStore,
    target: str,
    file_bytes: int = PACKED_FILE_BYTES,
) -> DataFrame:
    """Compact the store's current files and return control totals per landing date.

    Each output file is sorted by file name, so lookups can use Parquet's page index. The table
    replaces ``target`` only if its counts, sizes and checksums match the source. If named
    ``*.parquet``, it can serve as the root of a new store. Upload run numbers are preserved, so an
    older upload cannot overwrite newer files there.
    """
    files = store.read(spark, every_payload=True).select(*UPLOADED_FILES.fieldNames())
    totals = control_totals(files)
    expected, source_stats = checkpoint_and_measure(
        totals, size=sum_or_zero("total_bytes")
    )
    bytes_per_core = source_stats["size"] / spark.sparkContext.defaultParallelism
    file_bytes = min(file_bytes, max(bytes_per_core, MIN_PACKED_FILE_BYTES))
    num_files = max(1, math.ceil(source_stats["size"] / file_bytes))
    with layers.replacing(spark, target) as folder:
        compacted = files.repartition(num_files, "file_name").sortWithinPartitions(
            "file_name"
        )
        compacted.write.parquet(folder)
        actual = checkpoint(
            control_totals(spark.read.schema(UPLOADED_FILES).parquet(folder))
        )
        match_counts = actual.unionByName(expected).groupBy(*actual.columns).count()
        if not match_counts.filter(col("count") != 2).isEmpty():
            raise CompactionError(
                f"The files packed at {folder} differ from {store.root}."
            )
    log.info("Packed %s into %d files at %s.", store.root, num_files, target)
    return actual.drop("checksum")


def write_sale_history(records: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with every version of each vehicle's sale and read it back."""
    return _write_and_reload(
        history.build_vehicle_sale_history(records), target, "versions"
    )


def archive_redundant_deliveries(records: DataFrame, target: str) -> DataFrame:
    """Split the feed into ``<target>/active`` and ``<target>/archive``.

    A delivery and all its rows stay active if it contains the first occurrence of any valid sale.
    Both folders are written in one pass and replace ``target`` together if their row counts
    reconcile. Returns each delivery's classification.
    """
    spark = records.sparkSession
    classified = Lookup(history.classify_deliveries(records), "source_file")
    partition = (
        when(col("verdict") == history.KEEP, "active")
        .otherwise("archive")
        .alias("part")
    )
    expected = dict(
        classified.table.groupBy(partition).agg(F.sum("record_count")).collect()
    )
    with layers.replacing(spark, target) as folder:
        output_df = classified.join(records).select(*records.columns, partition)
        output_df.write.partitionBy("part").parquet(folder)
        for name in ("active", "archive"):
            if (partition_dir := Location(spark, f"{folder}/part={name}")).exists():
                partition_dir.rename_to(f"{folder}/{name}")
            else:
                layers.create_empty_layer(spark, records.schema).write.parquet(
                    f"{folder}/{name}"
                )
            actual = (
                spark.read.schema(records.schema).parquet(f"{folder}/{name}").count()
            )
            if actual != expected.get(name, 0):
                raise ArchiveError(
                    f"{folder}/{name} has {actual} rows, not {expected.get(name, 0)}."
                )
    log.info("Split the feed at %s: %s", target, expected)
    return classified.table


def check_serving_drift(
    silver: DataFrame, gold: DataFrame, serving: DataFrame
) -> DataFrame:
    """Log whether Gold is stale or the serving table has drifted; return the comparison."""
    in_sync_states = (drift.SAME, drift.ABSENT)
    comparison, counts = checkpoint_and_measure(
        drift.detect_serving_drift(silver, gold, serving),
        stale=count_if(~col("gold_state").isin(*in_sync_states)),
        drifted=count_if(~col("serving_state").isin(*in_sync_states)),
    )
    level = logging.WARNING if any(counts.values()) else logging.INFO
    log.log(
        level,
        "Gold is stale in %(stale)d models; serving differs in %(drifted)d.",
        counts,
    )
    return comparison
