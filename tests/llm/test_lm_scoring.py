"""Tests that HMM recursions match brute-force enumeration and the model beats a unigram baseline."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import queries, queries_sql
from forecourt.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from forecourt.llm.lm_scoring import ModelConfig, score_documents
from forecourt.llm.sampling import is_in_fold
from forecourt.llm.tasks import lengths_to_offsets
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    run_sql,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts

SEQUENCES = [[0, 2], [3], [1, 1, 0, 3, 2], [2, 0, 1]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES).astype(SYMBOL_DTYPE), lengths_to_offsets(
    list(map(len, SEQUENCES))
)
TINY_MODEL_SIZE = ModelConfig(
    states=3, iterations=2, own_symbols=8, spelling_classes=4, broadcast_tokens=20
)
BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(model.transitions[transition] for transition in zip(path, path[1:]))
        * math.prod(model.emissions[emission] for emission in zip(symbols, path))
        for path in product(range(3), repeat=len(symbols))
    }


def test_likelihood_equals_sum_over_all_paths(model):
    expected = [
        sum(path_probabilities(model, symbols).values()) for symbols in SEQUENCES
    ]
    assert 10 ** model.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_paths_by_posterior(model):
    expected, actual = np.zeros((2, 1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        paths = path_probabilities(model, symbols)
        for path, probability in paths.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected,
                (row_indices, [*path, *path]),
                probability / sum(paths.values()),
            )
    model.add_expected_counts(actual, *FLAT_SEQUENCES)
    assert actual == pytest.approx(expected, rel=1e-12)


def test_base_score_matches_unigram_reference_for_edge_case_and_long_rows(spark):
    rows = with_edge_case_rows(
        [*(generate_text(n, 40) for n in range(20)), generate_text(0, 20_000)]
    )
    held_out_ids = {doc_id for doc_id, _ in rows if doc_id and doc_id % 3 == 1}
    doc_tokens = [
        (doc_id, [*words_of(text, lower=True), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in doc_tokens
        if doc_id not in held_out_ids
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            *(
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
            ),
            *(
                counts.total(),
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
            ),
        )
        for doc_id, tokens in doc_tokens
    ]
    scored = collect_dicts(
        score_documents(
            make_documents_df(spark, rows), col("doc_id") % 3 == 1, TINY_MODEL_SIZE
        )
    )
    assert_same_rows([[row[name] for name in BASE_COLUMNS] for row in scored], expected)
    assert all(-math.inf < row["score"] < 0 for row in scored)


def test_single_state_single_class_model_matches_base_score(spark):
    docs_df = make_documents_df(
        spark, with_edge_case_rows(generate_text(n, 40) for n in range(9))
    )
    config = ModelConfig(
        states=1, iterations=1, own_symbols=0, spelling_classes=1, broadcast_tokens=5
    )
    for row in collect_dicts(score_documents(docs_df, is_in_fold(3, 1), config)):
        assert row["score"] == pytest.approx(row["base_score"], rel=1e-9)


def test_handles_empty_training_set(spark):
    (row,) = collect_dicts(
        score_documents(
            make_documents_df(spark, [(1, "a b")]), lit(True), TINY_MODEL_SIZE
        )
    )
    assert [row[name] for name in BASE_COLUMNS] == [1, True, 3, 0, 0, 0.0]
    assert row["perplexity"] == pytest.approx(TINY_MODEL_SIZE.spelling_classes)
    assert score_documents(
        make_documents_df(spark, []), lit(False), TINY_MODEL_SIZE
    ).isEmpty()


def test_query_matches_sql_and_beats_baseline_on_held_out_documents(spark, sample_dir):
    scored = collect_dicts(queries.lm_scoring(spark, sample_dir))
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = run_sql(queries_sql.UNIGRAM_SCORES, documents=docs_df)
    assert list(scored[0]) == [*expected.column_names, "score", "perplexity"]
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in scored], expected.to_pylist()
    )

    held_out_rows = [row for row in scored if row["held_out"]]
    log_likelihood_gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert (
        10 ** (log_likelihood_gain / sum(row["n_tokens"] for row in held_out_rows))
        > 1.5
    )
