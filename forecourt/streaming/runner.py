"""Shared helpers for starting streaming queries and monitoring their progress."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from forecourt.session import session_defaults

log = logging.getLogger(__name__)

# Per-vehicle state outgrows the heap, so use RocksDB with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 10


@dataclass(frozen=True)
class StreamRun:
    """A query's ``checkpoint`` location and optional trigger interval, such as ``"1 minute"``.

    Without an interval, the query processes the available data and stops, which suits scheduled
    jobs.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        defaults: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query, applying ``defaults`` to config keys that the session has not set."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session config on start, so the defaults can be unset right after.
        with session_defaults(spark, defaults or {}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def monitor_query(query: StreamingQuery) -> None:
    """Log the metrics of each non-empty batch until the query terminates; raise if it failed."""
    last_logged_batch_id, running = -1, True
    while running:
        running = not query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_batch_id and progress.numInputRows:
                _log_batch(progress)
                last_logged_batch_id = progress.batchId


def _log_batch(progress: StreamingQueryProgress) -> None:
    counts = {"input_rows": progress.numInputRows}
    for metrics in progress.observedMetrics.values():
        counts.update(metrics.asDict())
    log.info("Batch %d: %s", progress.batchId, counts)
