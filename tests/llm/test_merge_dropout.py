"""Tests that BPE dropout is lossless, from standard SentencePiece encoding to single characters."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from sentencepiece import SentencePieceProcessor

from forecourt.llm import merge_dropout, queries
from forecourt.llm.merge_dropout import (
    Segmentation,
    decode_piece_ids,
    encode_with_dropout,
)
from forecourt.llm.piece_model import SPACE_MARKER, PieceModel
from forecourt.llm.vocabularies import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

FRAGMENTS = (
    st.sampled_from(
        [*filter(None, EDGE_CASE_TEXTS), " " * 70, "the" * 30, generate_text(1, 9)]
    )
    | st.text(max_size=6)
    | st.text("aeinrst ", max_size=20)
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=3).map("".join), min_size=1, max_size=4)


def model_file() -> str:
    return tokenizer_path(queries.PIECE_MODEL)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file())


@cache
def model() -> PieceModel:
    return PieceModel(Path(model_file()).read_bytes())


def encode(texts: list[str], dropout: float) -> list[list[int]]:
    keys = np.arange(len(texts), dtype=np.uint64)
    return Segmentation(model(), texts, keys, dropout).piece_ids().to_pylist()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_zero_dropout_matches_sentencepiece(texts):
    texts = [text.replace(SPACE_MARKER, "") for text in texts]
    assert encode(texts, 0.0) == list(map(library().encode, texts))


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1.0]))
def test_sentencepiece_decodes_any_segmentation_to_original_text(texts, dropout):
    assert [
        library().decode(ids) if ids else "" for ids in encode(texts, dropout)
    ] == texts


def test_full_dropout_yields_single_characters():
    assert library().id_to_piece(encode(["the end"], 1.0)[0]) == list("▁the▁end")


def test_both_merge_queue_implementations_drop_same_candidates(monkeypatch):
    texts = [generate_text(seed, 200, "de") for seed in range(5)] + list(
        filter(None, EDGE_CASE_TEXTS)
    )
    expected = encode(texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_STRETCH_CLASSES", (1,))
    assert encode(texts, 0.3) == expected


def test_piece_count_approximates_sentencepiece_sampling():
    text = generate_text(3, 20_000)
    sampled_ids = library().encode(text, enable_sampling=True, alpha=0.1)
    assert len(encode([text], 0.1)[0]) == pytest.approx(len(sampled_ids), rel=0.015)
    assert len(sampled_ids) > 1.05 * len(library().encode(text))


def test_edge_case_and_long_rows_round_trip(spark):
    rows = with_edge_case_rows(
        [generate_text(1), generate_text(2, 30_000), "ab" * 20_000]
    )
    encoded_df = encode_with_dropout(make_documents_df(spark, rows), model_file(), 0.2)
    decoded_df = encoded_df.select(
        "doc_id", decode_piece_ids(spark, col("piece_ids"), model_file())
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert encode_with_dropout(make_documents_df(spark, []), model_file()).isEmpty()


def test_pieces_depend_on_seed_and_document_but_not_on_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(1)) for doc_id in range(6)]
    )

    def collect_piece_ids(df, seed):
        encoded_df = encode_with_dropout(df, model_file(), seed=seed)
        return {
            row["doc_id"]: tuple(row["piece_ids"]) for row in collect_dicts(encoded_df)
        }

    baseline = collect_piece_ids(docs_df, seed=1)
    assert (
        collect_piece_ids(
            docs_df.coalesce(1).sortWithinPartitions(desc("doc_id")), seed=1
        )
        == baseline
    )
    assert len({*baseline.values(), *collect_piece_ids(docs_df, seed=2).values()}) == 12


def test_decoding_handles_null_control_and_invalid_ids(spark):
    word_id, lead_byte_id = library().piece_to_id(["▁the", "<0xC3>"])
    arrays_sql = f"NULL, array(), array(1, {word_id}, 2), array({word_id}, NULL, -1), array({lead_byte_id})"
    ids_df = spark.sql(f"SELECT explode(array({arrays_sql})) AS ids")
    texts = [
        text
        for (text,) in collect_tuples(
            ids_df.select(decode_piece_ids(spark, ids_df.ids, model_file()))
        )
    ]
    assert texts == ["", "", "the", "the ⁇  ⁇ ", "�"]


def test_query_encodes_full_sample_losslessly(spark, sample_dir):
    actual = collect_dicts(queries.sentencepiece_dropout(spark, sample_dir))
    decoded = [(row["doc_id"], library().decode(row["piece_ids"])) for row in actual]
    assert sorted(decoded) == sorted(
        read_columns(sample_dir, "documents", "doc_id", "text")
    )
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"]) for row in actual
    )
