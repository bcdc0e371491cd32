"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Multi-stage jobs exceed the default cache size of 100 classes, so many get compiled twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, storage credentials and JARs come from ``spark-submit``."""
    builder = SparkSession.builder.appName("forecourt")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
