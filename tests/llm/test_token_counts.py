"""Tests that token counts match the encoding lengths from the `tokenizers` library."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.token_counts import TokenCounter, count_merges, count_tokens
from forecourt.llm.token_ids import TextEncoder
from forecourt.llm.vocabularies import tokenizer_path
from forecourt.llm.words import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = st.sampled_from([text for text in EDGE_CASE_TEXTS if text]) | st.text(
    max_size=8
)


@cache
def loaded(name: str) -> tuple[Tokenizer, TokenCounter, TextEncoder]:
    content = Path(tokenizer_path(name)).read_bytes()
    return Tokenizer.from_buffer(content), TokenCounter(content), TextEncoder(content)


def reference_token_counts(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    symbols = list("aaabc")
    assert (
        count_merges(
            symbols, {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("a", "bc"): 3}
        )
        == 3
    )
    assert list(filter(None, symbols)) == ["aa", "abc"]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.lists(FRAGMENTS, max_size=4).map("".join), min_size=1, max_size=4)
)
def test_counts_and_ids_match_reference_tokenizer(name, texts):
    tokenizer, counter, encoder = loaded(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert counter.count_all(pa.array(texts)).tolist() == list(map(len, expected))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_counts_tokens_in_edge_case_and_long_rows(spark, word_tokenizer):
    rows = with_edge_case_rows(
        [generate_text(1), generate_text(2, 30_000), "ab" * 50_000]
    )
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(queries.WORD_TOKENIZER)
    )
    assert_same_rows(counts_df, reference_token_counts(word_tokenizer, rows))


def test_handles_empty_input_and_invalid_utf8(spark, word_tokenizer):
    path = tokenizer_path(queries.WORD_TOKENIZER)
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()
    # These bytes are deliberately invalid UTF-8.
    invalid_df = make_documents_df(spark, [(1, "")]).withColumn(
        "text", lit(b"a\xffb").cast("string")
    )
    assert collect_tuples(count_tokens(invalid_df, path)) == reference_token_counts(
        word_tokenizer, [(1, "a�b")]
    )


def test_query_counts_tokens_in_full_sample(spark, sample_dir, word_tokenizer):
    expected = reference_token_counts(
        word_tokenizer, read_columns(sample_dir, "documents", "doc_id", "text")
    )
    result_df = queries.token_counts(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert_same_rows(result_df, [(*row, row[2] > 2048) for row in expected])


def test_rejects_unsupported_tokenizer_config(word_tokenizer):
    config = json.loads(word_tokenizer.to_str())
    config["model"]["ignore_merges"] = True
    with pytest.raises(ValueError, match="ignore_merges"):
        TokenCounter(json.dumps(config).encode())


def test_full_cache_retains_earliest_words_and_returns_correct_values():
    cache_misses = []
    word_cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), capacity=4
    )
    words = ["x" * length for length in range(1, 7)]
    assert word_cache(words) == word_cache(words) == [1, 2, 3, 4, 5, 6]
    assert cache_misses == words + words[2:]
