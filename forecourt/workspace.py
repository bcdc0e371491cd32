"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from forecourt.session import session_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a result is stored, Spark may free its shuffle files without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only one machine can do without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="forecourt-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named aggregates over it in the same pass."""
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *agg_exprs)), observation.get


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation whose ``rows`` metric is available after the write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def write_scratch_table(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet and return the written table with its row count.

    Unlike a checkpoint, the table has accurate size statistics. Iterative algorithms need these,
    because the optimizer's size estimates multiply with every join.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, prefix)
    observed_df, observation = observe_row_count(df)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        observed_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]
