"""Deduplication that keeps one complete row per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from forecourt.functions import rules
from forecourt.functions.columns import quoted_column
from forecourt.schemas import SALE_FIELDS

# The fields that determine which sale survives deduplication and what it contributes to Gold.
METRIC_FIELDS = ("sale_id", "vin_number", "model_name", "price")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    *,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key in ascending order of ``order_by``, nulls last.

    The remaining columns break ties from left to right, so the result is deterministic regardless
    of row order or task retries. Uses a ``min`` aggregate instead of a window function: each task
    shuffles one candidate per key even for hot keys, and the same code works for streaming.

    ``columns`` limits the output columns, which also reduces the shuffle size. ``count_as`` names
    an extra column holding the number of input rows per key.
    """
    columns = df.columns if columns is None else columns
    sort_exprs = {
        f"_order_{i}": term
        for i, term in enumerate(order_by)
        if isinstance(term, Column)
    }
    sort_cols = [
        term if isinstance(term, str) else f"_order_{i}"
        for i, term in enumerate(order_by)
    ]
    sort_cols += [name for name in columns if name not in {*keys, *sort_cols}]

    fields = []
    output_exprs = {name: quoted_column(name) for name in keys}
    for position, name in enumerate(sort_cols):
        value = quoted_column(name)
        fields += [
            value.isNull().alias(f"null_{position}"),
            value.alias(f"value_{position}"),
        ]
        output_exprs[name] = col("_first")[f"value_{position}"]

    # Spark uses a sort-based aggregate here, which is only fast if keys differ in their first
    # 8 bytes. VINs share a common prefix, so group by a hash of the key first.
    key_columns = [quoted_column(name) for name in keys]
    count_cols = [] if count_as is None else [count_as]
    return (
        df.withColumns(sort_exprs)
        .withColumn("_candidate", struct(*fields))
        .groupBy(xxhash64(*key_columns).alias("_key_hash"), *key_columns)
        .agg(
            F.min("_candidate").alias("_first"),
            *(count("*").alias(name) for name in count_cols),
        )
        .select(*(output_exprs[name].alias(name) for name in columns), *count_cols)
    )


def dedup_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle or any state.

    Keeps one row per key per batch (10,000 rows by default), so keys may repeat across batches.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def get_earliest_sales(
    sales: DataFrame, columns: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """Return the earliest sale for each vehicle. Unparseable timestamps sort last."""
    return dedup_by_key(
        sales, ["vin_number"], rules.earliest_sale_first(), columns=columns
    )


def get_latest_landed_sales(
    sales: DataFrame, columns: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """Return the most recently landed sale for each vehicle."""
    return dedup_by_key(
        sales, ["vin_number"], rules.latest_delivery_first(), columns=columns
    )
