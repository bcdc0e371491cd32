"""Operators for raw file tables with ``file_name``, ``payload`` (full text) and ``landed_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_prepend,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    map_keys,
    octet_length,
    posexplode,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from forecourt.functions import documents, rules
from forecourt.functions.columns import with_pushdown_barrier
from forecourt.functions.measures import sum_if
from forecourt.functions.times import utc_date
from forecourt.operators.cleaning import get_valid_sales
from forecourt.operators.joins import Lookup
from forecourt.schemas import NEW_FIELDS, RAW_SALE, SALE_FIELDS

# Lower and upper bounds, in stored bytes per core, for repartitioning a file table before parsing.
_LEAST_BYTES_PER_TASK = 256 * 1024
_WELL_SPLIT_BYTES_PER_CORE = 16 * 1024**2


def filter_scanned_files(files: DataFrame) -> DataFrame:
    """Keep the files that the cleaning stage reads."""
    return files.filter(rules.is_scanned())


def repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Repartition a small table across cores. Large tables have enough splits and are unchanged.

    Parquet only splits at row group boundaries, and the JSON in one can take minutes to parse.
    """
    if files.isStreaming:
        return files
    size_bytes = int(
        str(files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _LEAST_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes > cores * _WELL_SPLIT_BYTES_PER_CORE:
        return files
    return files.repartition(num_partitions, "file_name")


def filter_malformed_files(files: DataFrame) -> DataFrame:
    """Keep the scanned files that are neither well-formed nor blank."""
    return filter_scanned_files(files).filter(documents.is_malformed(col("payload")))


def parse_files(
    files: DataFrame, *, multiline: bool = True, keep_unknown_fields: bool = False
) -> DataFrame:
    """Parse scanned files into records with ``file_name``, the sale fields and ``corrupt_record``.

    A malformed file yields one row, with its text in ``corrupt_record``; only syntax errors count
    as malformed. With ``multiline=False``, each line is parsed as a separate file (JSON Lines).

    ``keep_unknown_fields`` adds ``new_fields``, a JSON object of all fields outside the sale
    schema. Values keep their types, and this one column holds any number of extra fields.
    """
    payloads = repartition_for_parsing(filter_scanned_files(files))
    payload = col("payload")
    if not multiline:
        payloads = payloads.withColumn("payload", explode(split(payload, "\n")))
    records = documents.parse_json_records(payload, RAW_SALE)
    names = [*SALE_FIELDS, "corrupt_record"]
    if not keep_unknown_fields:
        return explode_records(payloads, ["file_name"], records, names)

    def with_new_fields(record: Column, fields: Column) -> Column:
        return record.withField(
            NEW_FIELDS, documents.to_json_excluding(fields, SALE_FIELDS)
        )

    field_maps = coalesce(documents.parse_marked_field_maps(payload), array())
    full_records = zip_with(records, field_maps, with_new_fields)
    return explode_records(payloads, ["file_name"], full_records, [*names, NEW_FIELDS])


def explode_records(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    records: Column,
    field_names: Sequence[str],
) -> DataFrame:
    """Explode ``records`` into rows of ``passthrough_cols`` plus fields named ``field_names``."""
    exploded = df.select(*passthrough_cols, inline(records).alias(*field_names))
    if "price" not in field_names:
        return exploded
    return exploded.withColumn("price", documents.unquote_non_finite(col("price")))


def missed_sales(files: DataFrame) -> DataFrame:
    """Find valid sales in JSON files that are skipped by both cleaning and the audits.

    ``cause`` is ``later_line`` for sales after the first line of a JSON Lines file. Otherwise it
    is ``file_name``, meaning the file is hidden, in a subfolder or named in upper case.
    """
    payload = col("payload")
    is_later_line = col("part") > 0
    parts = posexplode(array_prepend(documents.remaining_json_lines(payload), payload))
    cause = when(is_later_line, "later_line").otherwise("file_name")
    skipped = (
        repartition_for_parsing(files.filter(rules.is_json_file()))
        .select("file_name", parts.alias("part", "payload"))
        .filter(is_later_line | ~rules.is_scanned())
        .withColumn("cause", cause)
    )
    records = documents.parse_json_records(payload, RAW_SALE)
    names = [*SALE_FIELDS, "corrupt_record"]
    return get_valid_sales(
        explode_records(skipped, ["file_name", "cause"], records, names)
    )


def find_present_fields(files: DataFrame, names: Sequence[str]) -> set[str]:
    """Return the subset of ``names`` present in any record, even if the value is null.

    Usually the first file contains every field and the search short-circuits. A full scan is only
    needed for input that is about to be rejected, or whose fields are spread across files.
    """
    json_keys = flatten(transform(documents.parse_field_maps(col("payload")), map_keys))
    matching_keys = array_intersect(lit(list(names)), json_keys)
    matches = filter_scanned_files(files).select(matching_keys.alias("names"))
    if not matches.filter(size("names") == len(names)).isEmpty():
        return set(names)
    return {row[0] for row in matches.select(explode("names")).distinct().collect()}


def build_file_manifest(listing: DataFrame) -> DataFrame:
    """Flag whether each listed file has a JSON file name and whether cleaning reads it."""
    return listing.withColumns(
        {"signals_input": rules.is_json_file(), "is_scanned": rules.is_scanned()}
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return record count, file count and first landing time per top-level field and JSON type.

    Most files hold a single record, so they already count once per field. Only multi-record files
    need their name included in the shuffle for the distinct file count.
    """
    records = (
        repartition_for_parsing(filter_scanned_files(files))
        .withColumn(
            "records",
            with_pushdown_barrier(documents.parse_marked_field_maps(col("payload"))),
        )
        .withColumn("batch_file", when(size("records") > 1, col("file_name")))
        .select("landed_at", "batch_file", explode("records").alias("record"))
    )
    fields = explode(documents.deduplicate_keys(col("record")))
    return (
        records.select("landed_at", "batch_file", fields)
        .groupBy(
            "key",
            documents.infer_json_type(col("value")).alias("json_type"),
            "batch_file",
        )
        .agg(count("*").alias("records"), F.min("landed_at").alias("landed_at"))
        .groupBy(documents.strip_string_marker("key").alias("field_name"), "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            (sum_if(isnull("batch_file"), "records") + count("batch_file")).alias(
                "file_count"
            ),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def control_totals(files: DataFrame) -> DataFrame:
    """Compute file counts, sizes and an order-independent checksum per landing date."""
    size_bytes = octet_length("payload").cast("long")
    row_hash = xxhash64(*files.columns).cast("decimal(20,0)")
    return files.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        count("*").alias("file_count"),
        F.sum(size_bytes).alias("total_bytes"),
        F.max(size_bytes).alias("largest_bytes"),
        count_if(size_bytes == 0).alias("empty_files"),
        F.sum(row_hash).alias("checksum"),
    )


def overlay_uploads(originals: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert files by name, keeping the highest ``upload_run`` and adding ``replaces_original``.

    An original only has a run number if it was uploaded and later compacted; otherwise it ranks
    lowest. The latest uploads are selected from names and run numbers alone, so original payloads
    are read once and are not shuffled as long as the uploaded names can be broadcast.
    """
    version = struct("upload_run", "landed_at")
    latest = Lookup(
        uploads.groupBy("file_name").agg(F.max(version).alias("newest")), "file_name"
    )
    existing = latest.join(originals.select("file_name", "upload_run"), "semi")
    upsert_keys = Lookup(
        latest.table.join(
            existing.withColumn("was_there", lit(True)), "file_name", "left"
        )
        .filter(isnull("upload_run") | (col("upload_run") <= col("newest.upload_run")))
        .select(
            "file_name", "newest", isnotnull("was_there").alias("replaces_original")
        ),
        "file_name",
    )
    retained = upsert_keys.join(originals, "anti").withColumn(
        "replaces_original", lit(False)
    )
    upserts = (
        upsert_keys.join(uploads, "inner")
        .filter(version == col("newest"))
        .drop("newest")
    )
    return retained.unionByName(upserts)


def audit_upload_runs(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the ignored, new, unchanged and changed files in each upload run.

    Versions are compared by SHA-256, so no payload is shuffled. Each file name has at most one
    version per run, which bounds the size of its window partition.
    """
    digest = unhex(sha2("payload", 256)).alias("digest")
    versions = staged.select(
        "file_name", "upload_run", digest, octet_length("payload").alias("size")
    ).unionByName(bronze.select("file_name", digest), allowMissingColumns=True)
    run_window = Window.partitionBy("file_name").orderBy(asc_nulls_first("upload_run"))
    is_uploadable = rules.is_uploadable()
    is_unchanged = col("unchanged")
    return (
        versions.withColumn(
            "unchanged", col("digest") == lag("digest").over(run_window)
        )
        .filter(isnotnull("upload_run"))
        .groupBy("upload_run")
        .agg(
            count_if(~is_uploadable).alias("ignored_files"),
            count_if(is_uploadable & is_unchanged.isNull()).alias("new_files"),
            count_if(is_uploadable & is_unchanged).alias("unchanged_files"),
            count_if(is_uploadable & ~is_unchanged).alias("changed_files"),
            sum_if(is_uploadable, "size").alias("uploaded_bytes"),
        )
    )
