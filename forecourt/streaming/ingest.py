"""Streaming file ingestion from staging to Bronze and from Bronze to Silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.cleaning import with_processed_timestamp, get_valid_sales
from forecourt.operators.dedup import dedup_within_batches
from forecourt.operators.files import parse_files
from forecourt.sources.bronze import BronzeStore
from forecourt.sources.layers import stream_to_layer
from forecourt.streaming.runner import LARGE_STATE_CONF, StreamRun

log = logging.getLogger(__name__)


def stream_land_bronze(
    staged_df: DataFrame, store: BronzeStore, run: StreamRun
) -> StreamingQuery:
    """Upload staged files to Bronze, keeping each file's highest run regardless of arrival order.

    The query is stateless: the store itself ignores lower upload runs and replayed batches.
    """
    spark = staged_df.sparkSession
    store.require(spark)

    def upload_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info("Batch %d uploaded %d files.", batch_id, store.upload(batch_df))

    return run.start(spark, staged_df.writeStream.foreachBatch(upload_batch))


def stream_bronze_to_silver(
    files: DataFrame, silver_path: str, run: StreamRun
) -> StreamingQuery:
    """Append each vehicle's first valid record to Silver, deduplicating across all batches.

    Each batch's progress reports a ``malformed_files`` count. Streaming deduplication has no
    map-side combine, so rows are first deduplicated locally to limit skew from hot VINs.
    """
    records = parse_files(files).observe(
        "parsing", count("corrupt_record").alias("malformed_files")
    )
    sales = dedup_within_batches(
        get_valid_sales(records).drop("file_name"), "vin_number"
    )
    first_records = sales.dropDuplicates(["vin_number"])
    writer = stream_to_layer(with_processed_timestamp(first_records), silver_path)
    return run.start(files.sparkSession, writer, LARGE_STATE_CONF)
