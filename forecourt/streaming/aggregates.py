"""Maintain aggregate tables from a stream. There is no watermark, so late data is never dropped.

Running totals are stored with the query's checkpoint, and the layers receive absolute values rather
than deltas. Replaying a micro-batch after a restart is therefore idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import retractions
from forecourt.operators.audit import hourly_quality
from forecourt.operators.cleaning import get_valid_sales
from forecourt.operators.metrics import compute_daily_series
from forecourt.operators.retractions import RUNNING_TOTALS, WINNERS
from forecourt.sources.layers import (
    create_empty_layer,
    read_layer,
    upsert_layer,
    write_layer,
)
from forecourt.streaming.runner import StreamRun
from forecourt.streaming.stored_state import BatchedTable, BatchKeys
from forecourt.workspace import checkpoint


def _upsert_changes(
    totals: DataFrame, key: str, path: str, run: StreamRun
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_layer(batch_df, path, [key])

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return run.start(totals.sparkSession, writer)


def stream_daily_revenue(
    sales: DataFrame, series: str, run: StreamRun
) -> StreamingQuery:
    """Aggregate a stream of Silver rows by day, upserting the days that each batch affects."""
    return _upsert_changes(compute_daily_series(sales), "sale_date", series, run)


def stream_cleaning_monitor(
    records: DataFrame, hours: str, run: StreamRun
) -> StreamingQuery:
    """Track rejected records per landing hour, with an alert for too many invalid prices."""
    return _upsert_changes(hourly_quality(records), "hour_start", hours, run)


def stream_gold_metrics(
    records: DataFrame, gold: str, run: StreamRun
) -> StreamingQuery:
    """Incrementally maintain the Gold metrics over each vehicle's earliest valid sale.

    Each batch looks up the currently counted sales of its vehicles and stores only those it
    changes. The new sales are added to the running totals and the superseded ones are retracted,
    so a late-arriving earlier sale corrects Gold even if it changes the model or replaces a NaN
    price.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        winners = BatchedTable(
            spark, f"{run.checkpoint}/winners", WINNERS, ["vin_number"]
        )
        candidates = checkpoint(
            retractions.get_batch_winners(get_valid_sales(batch_df))
        )
        existing = winners.after(
            batch_id - 1, among=BatchKeys(candidates.select("vin_number"))
        )
        changed = winners.commit(
            batch_id, retractions.find_changed_winners(candidates, existing)
        )

        prev_path, new_path = (
            f"{run.checkpoint}/totals/{n}" for n in (batch_id - 1, batch_id)
        )
        totals = create_empty_layer(spark, RUNNING_TOTALS)
        totals = read_layer(spark, prev_path, RUNNING_TOTALS) if batch_id else totals
        write_layer(retractions.update_running_totals(totals, changed), new_path)
        write_layer(
            retractions.totals_to_gold(read_layer(spark, new_path, RUNNING_TOTALS)),
            gold,
        )

    return run.start(
        records.sparkSession, records.writeStream.foreachBatch(process_batch)
    )
