"""Queries that profile, clean and audit the feed of parsed Bronze records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import audit, cleaning, history, identity, metrics, profiling
from forecourt.plans import maintenance
from forecourt.queries.places import scratch_path
from forecourt.schemas import KEY_FIELDS
from forecourt.sources.tables import read_table


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_records")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the price, electric flag and sale time of each well-formed record.

    Unparseable values become null instead of dropping the record or failing the job.
    """
    sales = cleaning.with_sale_date(cleaning.typed_sales(_read_feed(spark, data_dir)))
    return sales.select(
        "sale_id", "vin_number", "price", "is_electric", "sale_time", "sale_date"
    )


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that pass every cleaning rule, before deduplication.

    Silver keeps one of these records per VIN.
    """
    return cleaning.get_valid_sales(_read_feed(spark, data_dir))


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return them with their rejection reason and source file.

    Raw values are preserved so the sender can see what to correct. Duplicate VINs do not count as
    rejections.
    """
    quarantine_path = scratch_path(spark, "quarantine")
    quarantined = maintenance.quarantine_rejected_sales(
        _read_feed(spark, data_dir), quarantine_path
    )
    return quarantined.select(
        *KEY_FIELDS, "price", "source_file", "landed_at", "reason"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records removed by each cleaning rule and the records that reach Silver.

    Each record is attributed to the first rule it fails, so the counts sum to the input count.
    """
    return audit.cleaning_audit(_read_feed(spark, data_dir))


def cleaning_audit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaning audit by ingestion date.

    Shows when invalid or duplicate records arrived. A vehicle counts as new on the date its first
    valid record was ingested.
    """
    return audit.cleaning_audit_by_day(_read_feed(spark, data_dir))


def model_metrics_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and cars sold per model from each vehicle's earliest valid sale.

    Computes Gold without materializing Silver, to validate stored Gold or preview a rebuild.
    """
    return metrics.model_metrics_from_feed(_read_feed(spark, data_dir))


def delivery_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for a key or price field that is missing from all of its records.

    The pre-rebuild schema check covers all files together, so a single complete file can mask any
    number of incomplete ones.
    """
    return profiling.validate_delivery_schema(_read_feed(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sale field: null, blank and distinct counts, length and most frequent value.

    Profiling runs on the raw strings, where placeholders, truncation and fields that are no longer
    populated are easiest to detect.
    """
    return profiling.field_profile(_read_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between sale and ingestion for each ingestion date.

    The delays indicate how far back the daily series can still change. Future-dated sales and sales
    more than 30 days late are counted separately.
    """
    return profiling.late_arrivals(_read_feed(spark, data_dir))


def conflicting_vehicle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose valid records conflict on sale ID, model or price.

    These records are not exact duplicates, so deduplicating by VIN loses information.
    """
    return identity.conflicting_vehicle_sales(_read_feed(spark, data_dir))


def dedup_revenue_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each model's Gold metrics after deduplication.

    Cars sold and revenue fall within these bounds regardless of which record is kept per VIN.
    """
    return identity.compute_dedup_revenue_bounds(_read_feed(spark, data_dir))


def linked_sale_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vehicles linked by shared sale IDs.

    Rebooking can assign a sale ID to another vehicle or a vehicle to another sale ID, so each
    component must be reviewed as a whole.
    """
    return identity.find_linked_sale_groups(_read_feed(spark, data_dir))


def rejected_sale_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected sale ID has a valid record, exists in Silver or is still open.

    Open sales are missing from the metrics and should be requested from the sender.
    """
    silver = read_table(spark, data_dir, "silver_sales")
    return history.trace_rejected_sales(_read_feed(spark, data_dir), silver)


def vehicle_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each vehicle's sale with its validity period (SCD Type 2).

    Silver keeps only one sale per vehicle; this history also records corrections and resales.
    """
    return maintenance.write_sale_history(
        _read_feed(spark, data_dir), scratch_path(spark, "history")
    )


def archive_spent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery stays in the active feed or is archived.

    Deliveries with only rejected or duplicate sales slow down rebuilds without affecting the
    output. The source feed is not modified.
    """
    return maintenance.archive_redundant_deliveries(
        _read_feed(spark, data_dir), scratch_path(spark, "feed")
    )
