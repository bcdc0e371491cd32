"""Full rebuild from Bronze through Silver and Gold to the serving table.

Each step reads its input once and collects audit counts while writing. The counts are observed in
the write's final stage, where Spark accumulates each task's metrics exactly once, even if executors
are lost.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, isnotnull, isnull

from forecourt.functions import rules
from forecourt.operators import audit, cleaning
from forecourt.operators.files import find_present_fields, parse_files
from forecourt.schemas import GOLD, KEY_FIELDS, SALE_FIELDS
from forecourt.sources import layers
from forecourt.sources.bronze import BronzeStore, read_bronze
from forecourt.sources.containers import read_silver
from forecourt.sources.serving import ServingTable, publish_jdbc

log = logging.getLogger(__name__)


class UnreadInputError(ValueError):
    """Raised when Bronze has JSON files but cleaning's file name filter excludes all of them."""


@dataclass(frozen=True)
class Lake:
    """Storage locations of the Bronze, Silver and Gold layers."""

    bronze: BronzeStore
    silver: str
    gold: str


@dataclass(frozen=True)
class CleaningAudit:
    """Record counts from cleaning. The last four add up to ``input_count``."""

    corrupt_count: int = 0
    input_count: int = 0
    removed_by_price: int = 0
    removed_by_required_fields: int = 0
    removed_as_duplicates: int = 0
    final_count: int = 0


@dataclass(frozen=True)
class GoldAudit:
    """Row counts from the Silver-to-Gold aggregation."""

    silver_count: int = 0
    removed_before_aggregation: int = 0
    gold_count: int = 0

    @property
    def cars_sold(self) -> int:
        return self.silver_count - self.removed_before_aggregation


@dataclass(frozen=True)
class RunResult:
    """Result of a pipeline run. All counts are 0 if there were no files to read."""

    files_read: int = 0
    cleaning: CleaningAudit = CleaningAudit()
    aggregation: GoldAudit = GoldAudit()
    published: bool = False


def _write_silver(
    records: DataFrame, silver: str, at: datetime | None
) -> tuple[DataFrame, CleaningAudit]:
    observation = Observation()
    sales = (
        audit.aggregate_cleaning_counts(records)
        .observe(observation, *audit.cleaning_totals())
        .filter(isnull(audit.REASON_COL))
        .drop(audit.REASON_COL, audit.RECORD_COUNT_COL)
    )
    silver_df = cleaning.with_processed_timestamp(sales, at)
    layers.write_layer(silver_df, silver)
    counts = CleaningAudit(**observation.get)
    if counts.corrupt_count:
        log.warning("Skipped %d malformed inputs.", counts.corrupt_count)
    log.info("Replaced Silver at %s: %s", silver, counts)
    return layers.read_layer(records.sparkSession, silver, silver_df.schema), counts


def parse_bronze(spark: SparkSession, store: BronzeStore, target: str) -> DataFrame:
    """Overwrite ``target`` with typed Bronze records, counting malformed files in the same pass."""
    observation = Observation()
    records = read_bronze(spark, store, malformed=observation)
    log.info("Stored %d records at %s.", layers.write_layer(records, target), target)
    if corrupt_count := observation.get["corrupt_count"]:
        log.warning("Skipped %d malformed Bronze files.", corrupt_count)
    return layers.read_layer(spark, target, records.schema)


def files_to_silver(
    files: DataFrame,
    silver: str,
    *,
    keep_unknown_fields: bool = False,
    at: datetime | None = None,
) -> tuple[DataFrame, CleaningAudit]:
    """Overwrite Silver with each vehicle's earliest valid sale from a table of raw files.

    Returns the stored Silver data and audit counts. Fails before writing if a key field is missing
    from every record. ``keep_unknown_fields`` preserves extra fields in the ``new_fields`` column.
    """
    cleaning.require_columns(find_present_fields(files, KEY_FIELDS), KEY_FIELDS)
    records = parse_files(files, keep_unknown_fields=keep_unknown_fields)
    return _write_silver(records.drop("file_name"), silver, at)


def bronze_to_silver(
    spark: SparkSession,
    store: BronzeStore,
    silver: str,
    *,
    keep_unknown_fields: bool = False,
) -> tuple[DataFrame, CleaningAudit]:
    """Run :func:`files_to_silver` on the current files of a Bronze store."""
    return files_to_silver(
        store.read(spark), silver, keep_unknown_fields=keep_unknown_fields
    )


def feed_to_silver(
    records: DataFrame, silver: str, at: datetime | None = None
) -> tuple[DataFrame, CleaningAudit]:
    """Overwrite Silver with each vehicle's earliest valid sale from a feed of parsed records."""
    return _write_silver(records.select(*SALE_FIELDS, "corrupt_record"), silver, at)


def silver_to_gold(
    spark: SparkSession, silver: str, gold: str
) -> tuple[DataFrame, GoldAudit]:
    """Rebuild Gold from Silver in any layout; return the stored Gold data and audit counts."""
    sales = read_silver(spark, silver)
    version = layers.get_layer_version(spark, silver)
    observation = Observation()
    aggregated = audit.aggregate_gold_counts(sales).observe(
        observation, *audit.gold_totals()
    )
    layers.write_layer(aggregated.filter(isnotnull("model_name")), gold)
    layers.mark_built_from(spark, gold, version)
    counts = GoldAudit(**observation.get)
    log.info("Replaced Gold at %s: %s", gold, counts)
    return layers.read_layer(spark, gold, GOLD), counts


def publish_gold(spark: SparkSession, gold: str, serving: ServingTable | None) -> bool:
    """Publish stored Gold to the serving table; return whether the write succeeded."""
    if serving is None:
        log.warning("Gold was not published: no serving database is configured.")
        return False
    return publish_jdbc(layers.read_layer(spark, gold, GOLD), serving)


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    serving: ServingTable | None = None,
    *,
    keep_unknown_fields: bool = False,
) -> RunResult:
    """Rebuild Silver and Gold from Bronze and publish Gold.

    Raises if the Bronze store is missing or cleaning would skip all its JSON files. If the store
    has no JSON files, the run is a no-op and leaves the outputs untouched. A database failure is
    logged and does not fail the run.
    """
    files = lake.bronze.read(spark)
    count_exprs = count_if(rules.is_scanned()), count_if(rules.is_json_file())
    files_read, json_file_count = files.agg(*count_exprs).first()
    if json_file_count and not files_read:
        raise UnreadInputError(
            f"All {json_file_count} JSON files at {lake.bronze.root} are hidden, in a subfolder or not "
            "named in lower case."
        )
    if not files_read:
        log.warning(
            "Bronze at %s has no JSON file to read; nothing changes.", lake.bronze.root
        )
        return RunResult()
    _, cleaning_audit = files_to_silver(
        files, lake.silver, keep_unknown_fields=keep_unknown_fields
    )
    _, gold_audit = silver_to_gold(spark, lake.silver, lake.gold)
    return RunResult(
        files_read, cleaning_audit, gold_audit, publish_gold(spark, lake.gold, serving)
    )
