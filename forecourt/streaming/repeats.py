"""Detect repeated vehicles in the live feed: repeat-sale alerts and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.cleaning import get_valid_sales
from forecourt.schemas import COUNT, TIMESTAMP, SILVER, TEXT, build_schema
from forecourt.sources import layers
from forecourt.streaming.runner import StreamRun
from forecourt.streaming.stored_state import (
    BatchedTable,
    BatchKeys,
    data_skipping_writer,
)
from forecourt.workspace import checkpoint

ALERTS_SCHEMA = build_schema(
    vin_number=TEXT, sale_id=TEXT, stored_rows=COUNT, stored_sale_id=TEXT
)
SESSIONS_SCHEMA = build_schema(
    vin_number=TEXT,
    first_landed_at=TIMESTAMP,
    last_landed_at=TIMESTAMP,
    record_count=COUNT,
)

SESSION_GAP = timedelta(days=30)

_VIN_SALE_KEY = ["vin_number", "sale_id"]
_STORED_PAIRS_SCHEMA = build_schema(vin_number=TEXT, sale_id=TEXT, count=COUNT)
_STORED_VEHICLES_SCHEMA = build_schema(
    vin_number=TEXT, stored_rows=COUNT, stored_sale_id=TEXT
)


def stream_repeat_sale_alerts(
    records: DataFrame, silver_path: str, alerts_path: str, run: StreamRun
) -> StreamingQuery:
    """Append an alert when a VIN already in Silver arrives with a sale ID not stored for it.

    Each batch looks up its VINs in a cached Silver summary, which is rebuilt only when Silver
    changes. The alerts table doubles as deduplication state: an existing (VIN, sale ID) pair is
    never appended again, whether by a later batch or by one replayed after a restart.
    """

    def append_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        pairs, vehicles = _load_silver_summary(
            spark, silver_path, f"{run.checkpoint}/silver"
        )
        existing_alerts = layers.read_layer_or_empty(spark, alerts_path, ALERTS_SCHEMA)
        batch_pairs = checkpoint(
            get_valid_sales(batch_df).select(*_VIN_SALE_KEY).distinct()
        )
        keys = BatchKeys(batch_pairs)
        known_pairs = keys.narrow(
            pairs.select(*_VIN_SALE_KEY).unionByName(
                existing_alerts.select(*_VIN_SALE_KEY)
            )
        )
        new_alerts = batch_pairs.join(known_pairs, _VIN_SALE_KEY, "anti").join(
            keys.narrow(vehicles), "vin_number"
        )
        layers.require_batch_layer(spark, alerts_path)
        data_skipping_writer(new_alerts, _VIN_SALE_KEY).mode("append").parquet(
            alerts_path
        )

    return run.start(
        records.sparkSession, records.writeStream.foreachBatch(append_alerts)
    )


def _load_silver_summary(
    spark: SparkSession, silver_path: str, cache_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return Silver's summaries by (VIN, sale ID) and by VIN, cached per Silver version."""
    sales = layers.read_layer(spark, silver_path, SILVER)
    cache_dir = f"{cache_dir}/{layers.get_layer_version(spark, silver_path)}"
    if not layers.layer_exists(spark, cache_dir):
        with layers.replacing(spark, cache_dir) as tmp_dir:
            data_skipping_writer(
                sales.groupBy(*_VIN_SALE_KEY).count(), _VIN_SALE_KEY
            ).parquet(f"{tmp_dir}/pairs")
            pairs = spark.read.schema(_STORED_PAIRS_SCHEMA).parquet(f"{tmp_dir}/pairs")
            agg_exprs = F.sum("count").alias("stored_rows"), F.min("sale_id").alias(
                "stored_sale_id"
            )
            vehicles = pairs.groupBy("vin_number").agg(*agg_exprs)
            data_skipping_writer(vehicles, ["vin_number"]).parquet(
                f"{tmp_dir}/vehicles"
            )
    return (
        spark.read.schema(_STORED_PAIRS_SCHEMA).parquet(f"{cache_dir}/pairs"),
        spark.read.schema(_STORED_VEHICLES_SCHEMA).parquet(f"{cache_dir}/vehicles"),
    )


def stream_dedup_with_expiry(
    records: DataFrame,
    sessions_path: str,
    run: StreamRun,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Group each vehicle's valid records into sessions separated by an inactivity gap.

    There is no watermark, so every record is counted regardless of arrival order or batching. The
    query does not use Spark's state store: each batch reads the stored sessions of its VINs and
    writes only those it creates, extends or merges. A closed session is therefore updated only if
    a late record belongs to it. Read the result with :func:`read_sessions`.
    """
    gap_micros = session_gap // timedelta(microseconds=1)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _session_table(batch_df.sparkSession, sessions_path)
        partial_sessions = checkpoint(
            _build_partial_sessions(get_valid_sales(batch_df), gap_micros)
        )
        stored = table.after(
            batch_id - 1, among=BatchKeys(partial_sessions.select("vin_number"))
        )
        table.commit(
            batch_id,
            _merge_sessions(
                stored.filter(_is_not_tombstone()), partial_sessions, gap_micros
            ),
        )

    return run.start(
        records.sparkSession, records.writeStream.foreachBatch(merge_batch)
    )


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """Return the latest version of each session, open or closed. Safe while the query runs."""
    return _session_table(spark, sessions_path).latest().filter(_is_not_tombstone())


def _session_table(spark: SparkSession, path: str) -> BatchedTable:
    return BatchedTable(spark, path, SESSIONS_SCHEMA, ["vin_number", "first_landed_at"])


def _is_not_tombstone() -> Column:
    """Exclude tombstones: zero-count rows that mark sessions merged into an earlier one."""
    return col("record_count") > 0


def _build_partial_sessions(sales: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate by VIN and tumbling window of ``gap_micros``, which never spans two sessions."""
    return (
        sales.groupBy("vin_number", floor(unix_micros("landed_at") / gap_micros))
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            count("*").alias("record_count"),
        )
        .select(*SESSIONS_SCHEMA.names)
    )


def _merge_sessions(
    stored: DataFrame, partial_sessions: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the stored sessions merged into them.

    Each VIN has at most two input rows per gap interval, regardless of its record count.
    """
    window = Window.partitionBy("vin_number").orderBy("first_landed_at", "is_new")
    max_prev_end = F.max("last_landed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_landed_at") - unix_micros(max_prev_end) > gap_micros
    )
    first_landed_at = col("first_landed_at")
    record_count = when(col("start") == first_landed_at, col("record_count")).otherwise(
        0
    )
    return (
        stored.withColumn("is_new", lit(False))
        .unionByName(partial_sessions.withColumn("is_new", lit(True)))
        .withColumn("starts_anew", exceeds_gap)
        .withColumn("episode", count_if("starts_anew").over(window))
        .groupBy("vin_number", "episode")
        .agg(
            F.min(first_landed_at).alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.sum("record_count").alias("record_count"),
            collect_list(when(~col("is_new"), first_landed_at)).alias("stored_starts"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed")
        .withColumn(
            "start", explode(array_union(array(first_landed_at), "stored_starts"))
        )
        .select("vin_number", "start", "last_landed_at", record_count)
        .toDF(*SESSIONS_SCHEMA.names)
    )
