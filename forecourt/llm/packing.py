"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., "Fewer truncations improve language modeling", ICML 2024) treats
pieces of equal length as interchangeable, so it can run on per-length counts, as in Krell et al.,
"Efficient sequence packing without cross-contamination" (2021). The plan size depends only on the
capacity. Pieces are assigned to slots by joining to the plan on length and rank within that length.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.workspace import write_scratch_table


class SlotRun(NamedTuple):
    """Slot assignments for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences starting at ``first_sequence`` each hold ``per_sequence`` of these pieces,
    laid out contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a histogram of piece lengths.

    Open sequences are tracked as ranges with equal free space. Each length adds at most three
    ranges, and filling a range at least halves its free space, so the plan has
    O(capacity * log(capacity)) runs.
    """
    runs: list[SlotRun] = []
    open_ranges: list[tuple[int, int, int]] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect_left(open_ranges, (length,))
            if best_fit < len(open_ranges):
                free, first_id, n_seqs = open_ranges.pop(best_fit)
            else:
                free = capacity
                first_id = next_id
                n_seqs = -(-remaining // (capacity // length))
                next_id += n_seqs
            # After receiving a piece, a sequence remains the best fit while it still has space.
            per_seq = min(free // length, remaining)
            n_used = min(n_seqs, remaining // per_seq)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + n_used * per_seq,
                    first_id,
                    per_seq,
                    capacity - free,
                )
            )
            rank += n_used * per_seq
            if free > per_seq * length:
                insort(open_ranges, (free - per_seq * length, first_id, n_used))
            if n_seqs > n_used:
                insort(open_ranges, (free, first_id + n_used, n_seqs - n_used))
    return runs


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, starting at 0 with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as returned by
    ``tokenize_and_chunk``. Other columns are passed through, except that an existing
    ``sequence_id`` or ``offset`` is overwritten. Duplicate rows and rows with null identifiers each
    get their own slot. Apart from tie-breaking among those rows, the result is independent of
    partitioning. Empty input returns an empty DataFrame. Raises ``ValueError`` if any length is
    null or outside ``[1, capacity]``.
    """
    keyed_df = pieces.select(
        struct("*").alias("carried"),
        "length",
        xxhash64("doc_id", "piece").alias("hash"),
        monotonically_increasing_id().alias("tie_break"),
    )
    staged_df, _ = write_scratch_table(keyed_df, "pieces")

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    runs = [run._asdict() for run in plan_slots(histogram, capacity)]
    schema = pa.schema(dict.fromkeys(SlotRun._fields, pa.int64()))
    plan_df = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(runs, schema))

    slots_df = (
        _rank_within_length(staged_df, histogram)
        .join(broadcast(plan_df), "length")
        .filter((col("first_rank") <= col("rank")) & (col("rank") < col("end_rank")))
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    output_row = (
        col("carried").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return slots_df.select(output_row.alias("placed")).select("placed.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` into sequences no longer than the token capacity.

    Returns ``sequence_id`` and ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length: the bucket's offset plus the position within it.

    A length with n pieces is salted into sqrt(n) hash buckets, so no window partition holds much
    more than sqrt(n) rows.
    """
    bucket_counts = [
        math.isqrt(histogram.get(n, 1)) for n in range(max(histogram, default=0) + 1)
    ]
    n_buckets = from_json(lit(json.dumps(bucket_counts)), "array<long>")[col("length")]
    pieces = pieces.withColumn("bucket", pmod("hash", n_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets_df = (
        pieces.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", (running_count - col("count")).alias("before"))
    )
    window = Window.partitionBy("length", "bucket")
    row_number = F.row_number().over(
        window.orderBy("carried.doc_id", "carried.piece", "tie_break")
    )
    rank = col("before") + row_number - 1
    return pieces.join(bucket_offsets_df, ["length", "bucket"]).withColumn("rank", rank)
