"""The Bronze store: raw sale files, stored unmodified and keyed by file name."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, current_timestamp, lit

from forecourt.functions import rules
from forecourt.operators import cleaning
from forecourt.operators.dedup import dedup_by_key
from forecourt.operators.files import (
    find_present_fields,
    build_file_manifest,
    overlay_uploads,
    parse_files,
)
from forecourt.schemas import COUNT, KEY_FIELDS, UPLOADED_FILES
from forecourt.sources.layers import read_layer_or_empty
from forecourt.sources.raw_files import is_packed, read_files
from forecourt.sources.storage import Location
from forecourt.workspace import observe_row_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeStore:
    """The original files at ``root``, raw or packed into Parquet, overlaid with later uploads.

    Uploads are append-only, so their cost depends on the upload size rather than the store size,
    and interrupted or repeated uploads are safe. Reads return the latest version of each file.
    Uploads are stored in a hidden directory under the root unless ``uploads_folder`` is set, which
    is required if the root is read-only or a single file.
    """

    root: str
    uploads_folder: str | None = None

    @property
    def _uploads(self) -> str:
        return f"{self.uploads_folder or self.root.rstrip('/') + '/_uploads'}/files.parquet"

    def require(self, spark: SparkSession) -> None:
        """Raise ``FileNotFoundError`` if the store does not exist."""
        Location(spark, self.root).require("Bronze store")

    def read(self, spark: SparkSession, every_payload: bool = False) -> DataFrame:
        """Return the latest version of each file, with ``upload_run`` and ``replaces_original``."""
        originals_df = self._originals(spark, every_payload=every_payload)
        if not Location(spark, self._uploads).exists():
            return originals_df.withColumn("replaces_original", lit(False))
        return overlay_uploads(
            originals_df, read_files(spark, self._uploads, UPLOADED_FILES)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream every version of every file as it arrives."""
        uploads_df = read_files(spark, self._uploads, UPLOADED_FILES, streaming=True)
        return self._originals(spark, streaming=True).unionByName(uploads_df)

    def _originals(self, spark: SparkSession, **read_options: bool) -> DataFrame:
        """Read the original files. ``upload_run`` is only populated for a compacted root."""
        self.require(spark)
        files_df = read_files(spark, self.root, UPLOADED_FILES, **read_options)
        return cleaning.coerce_column(files_df, "upload_run", COUNT)

    def next_upload_run(self, spark: SparkSession) -> int:
        """Return a run number higher than all existing runs, including compacted ones."""
        runs_df = read_layer_or_empty(spark, self._uploads, UPLOADED_FILES).select(
            "upload_run"
        )
        if is_packed(self.root):
            runs_df = runs_df.union(self._originals(spark).select("upload_run"))
        return (runs_df.agg(F.max("upload_run")).first()[0] or 0) + 1

    def upload(self, staged_df: DataFrame) -> int:
        """Append the latest staged run of each uploadable file and return the number written.

        Payloads are not validated. The highest run takes precedence regardless of upload order.
        """
        files_df = staged_df.filter(rules.is_uploadable()).select(
            "file_name", "payload", "upload_run"
        )
        latest_df = dedup_by_key(files_df, ["file_name"], [bitwise_not("upload_run")])
        observed_df, observation = observe_row_count(
            latest_df.withColumn("landed_at", current_timestamp())
        )
        observed_df.write.mode("append").parquet(self._uploads)
        return observation.get["rows"]


def list_source_files(spark: SparkSession, store: BronzeStore) -> DataFrame:
    """Return the store's file manifest and log whether it contains any JSON input files."""
    manifest_df = build_file_manifest(
        store.read(spark).select("file_name", "size_bytes", "landed_at")
    )
    has_input = not manifest_df.filter("signals_input").isEmpty()
    log.info("Bronze at %s has %s.", store.root, "input" if has_input else "no input")
    return manifest_df


def read_bronze(
    spark: SparkSession,
    store: BronzeStore,
    multiline: bool = True,
    malformed: Observation | None = None,
) -> DataFrame:
    """Parse the store's files in one pass into typed sale records, each with its ``file_name``.

    Malformed files are skipped; after an action runs on the result, ``malformed`` reports their
    number as ``corrupt_count``. Raises if no record has any key field or a price. Use
    ``multiline=False`` for JSON Lines files.
    """
    files_df = store.read(spark)
    expected_fields = (*KEY_FIELDS, "price")
    cleaning.require_columns(
        find_present_fields(files_df, expected_fields), expected_fields, how="any"
    )
    records_df = parse_files(files_df, multiline=multiline)
    if malformed is not None:
        records_df = cleaning.observe_corrupt_count(records_df, malformed)
    return cleaning.typed_sales(records_df)
