"""Read a data directory's input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.sources.storage import Location, escape_glob

BATCH_BYTES_SETTING = "spark.forecourt.streamBatchBytes"

# By default Spark ignores files over a week older than the newest, which can skip moved or restored
# files. Lifting that limit means a stream tracks the name of every file it has processed.
_MAX_FILE_AGE = "365000d"

TABLE_SCHEMAS = {
    "staged_files": schemas.STAGED_FILES,
    "bronze_files": schemas.BRONZE_FILES,
    "bronze_records": schemas.FEED,
    "silver_sales": schemas.SILVER,
    "silver_legacy": schemas.LEGACY_SILVER,
    "gold_models": schemas.GOLD,
    "serving_models": schemas.GOLD,
    "model_catalog": schemas.MODEL_CATALOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def silver_layout_paths(data_dir: str) -> dict[str, str]:
    """Return the Silver table paths keyed by name, with the current schema's table first."""
    return {
        name: table_path(data_dir, name) for name in ("silver_sales", "silver_legacy")
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a file stream using its declared schema."""
    path = table_path(data_dir, name)
    Location(spark, path).require(f"table {name}")
    return stream_parquet(spark, path, TABLE_SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet directory or file, which need not exist yet.

    Spark only accepts a single file or a missing directory if the path is a glob pattern.
    """
    parent, name = Location(spark, path).uri.rsplit("/", 1)
    pattern = f"{escape_glob(parent)}/{{{escape_glob(name)}}}"
    return file_stream_reader(spark, schema).parquet(pattern)


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a file stream reader limited to the configured micro-batch size.

    If no size is configured, the whole backlog is processed in one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
