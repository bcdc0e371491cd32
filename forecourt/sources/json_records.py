"""Read and write sales as UTF-8 JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import SALE, SALE_FIELDS
from forecourt.sources.layers import replacing


def write_json_records(
    sales_df: DataFrame, path: str, records_per_file: int | None = None
) -> None:
    """Overwrite ``path`` with the eight sale fields as JSON, including null values.

    With ``records_per_file=1`` each file is one JSON document, as Bronze expects.
    """
    with replacing(sales_df.sparkSession, path) as staging_path:
        writer = sales_df.select(*SALE_FIELDS).write.option(
            "maxRecordsPerFile", records_per_file or 0
        )
        writer.json(staging_path, encoding="UTF-8", ignoreNullFields=False)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported sales. Exports should be well-formed, so fail fast on malformed records."""
    return spark.read.json(path, schema=SALE, mode="FAILFAST")
