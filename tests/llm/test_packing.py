"""Tests that histogram-based sequence packing matches per-chunk best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm import queries
from forecourt.llm.packing import assemble_sequences, pack_best_fit, plan_slots
from forecourt.llm.token_ids import TOKEN_ID_DTYPE, tokenize_and_chunk
from forecourt.llm.vocabularies import tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts


def best_fit_fills(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def assert_best_fit(chunks: list[dict], capacity: int) -> None:
    bin_loads = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == bin_loads[chunk["sequence_id"]]
        bin_loads[chunk["sequence_id"]] += chunk["length"]
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == best_fit_fills(
        (c["length"] for c in chunks), capacity
    )


def reference_pieces(tokenizer, rows, capacity: int) -> list[tuple]:
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
        for (doc_id, _), encoding in zip(rows, encodings)
        for ids in [np.array([*encoding.ids, 1], TOKEN_ID_DTYPE)]
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    slots = [
        {
            "length": run.length,
            "rank": run.first_rank + n,
            "sequence_id": run.first_sequence + n // run.per_sequence,
            "offset": run.first_offset + n % run.per_sequence * run.length,
        }
        for run in plan_slots(histogram, 24)
        for n in range(run.end_rank - run.first_rank)
    ]
    expected = [
        (length, rank) for length, count in histogram.items() for rank in range(count)
    ]
    assert sorted((slot["length"], slot["rank"]) for slot in slots) == sorted(expected)
    assert_best_fit(slots, 24)


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = {length: 10**11 // length + 7 * length for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 4096 * 12


def test_edge_case_rows_round_trip_through_packed_sequences(spark, word_tokenizer):
    at_capacity, over_capacity = "a " * 63, "a " * 64
    texts = [
        *(generate_text(n, n % 40) for n in range(60)),
        generate_text(0, 3_000),
        at_capacity,
        over_capacity,
    ]
    rows = with_edge_case_rows([*texts, *["the same length"] * 200])
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows), tokenizer_path(queries.WORD_TOKENIZER), 64, 1
    )
    conflicting_columns = dict.fromkeys(
        ["rank", "bucket", "carried", "offset"], lit("clutter")
    )
    packed_df = pack_best_fit(chunks_df.withColumns(conflicting_columns), 64)

    expected = reference_pieces(word_tokenizer, rows, 64)
    assert_same_rows(packed_df.select(chunks_df.columns), expected)
    assert_best_fit(collect_dicts(packed_df), 64)
    unpacked = [
        (doc_id, ids.tobytes())
        for row in collect_dicts(assemble_sequences(packed_df))
        for chunks in [
            np.split(np.frombuffer(row["ids"], TOKEN_ID_DTYPE), row["offsets"][1:])
        ]
        for doc_id, ids in zip(row["doc_ids"], chunks)
    ]
    assert Counter(unpacked) == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_slots_do_not_depend_on_partitioning(spark):
    def pack_chunks(num_partitions):
        columns = "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
        return pack_best_fit(
            spark.range(0, 300, 1, num_partitions).selectExpr(*columns), 9
        )

    assert_same_rows(pack_chunks(1), pack_chunks(4))


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    empty_df = tokenize_and_chunk(
        make_documents_df(spark, []), tokenizer_path(queries.WORD_TOKENIZER), 8, 1
    )
    assert pack_best_fit(empty_df, 8).isEmpty()
    invalid_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, explode(array(0, 8, 9, NULL)) AS length"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(invalid_df, 8)


def test_query_packs_full_sample(spark, sample_dir, word_tokenizer):
    chunks = reference_pieces(
        word_tokenizer, read_columns(sample_dir, "documents", "doc_id", "text"), 4096
    )
    actual = collect_dicts(queries.best_fit_packing(spark, sample_dir))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert list(actual[0]) == [*columns, "sequence_id", "offset"]
    assert_same_rows(
        [[row[name] for name in columns] for row in actual],
        [(*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks],
    )
    assert_best_fit(actual, 4096)
