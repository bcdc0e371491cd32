"""Tests that the additive model learns main effects and interactions and predicts held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.additive_model import BoostingConfig, fit_additive_model
from forecourt.llm.quality_classifier import score_quality, train_quality_model
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    generate_text,
    read_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def make_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    rows = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def train_and_evaluate(label_fn, config: BoostingConfig):
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 3_000, 4))
    model = fit_additive_model(x_train, label_fn(x_train).astype(int), config)
    return model, np.mean((model.probabilities(x_test) >= 0.5) == label_fn(x_test))


def test_main_effects_learn_non_monotonic_function():
    _, accuracy = train_and_evaluate(
        lambda x: abs(x[:, 1]) < 0.4, BoostingConfig(pairs=0)
    )
    assert accuracy > 0.98


def test_learning_interaction_requires_pairwise_term():
    def has_opposite_signs(x):
        return x[:, 0] * x[:, 2] < 0

    assert train_and_evaluate(has_opposite_signs, BoostingConfig(pairs=0))[1] < 0.6
    model, accuracy = train_and_evaluate(has_opposite_signs, BoostingConfig(pairs=1))
    assert model.terms[-1].features == (0, 2) and accuracy > 0.9


def test_features_match_hand_computed_values_regardless_of_batching():
    texts = [
        "go go go go\nGO 4!\nGO 4!",
        *(text or "" for text in EDGE_CASE_TEXTS),
        "go",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()
    actual = dict(zip(FEATURES, batch_features[0]))
    expected = {"upper_case": 4 / 23, "plain_words": 6 / 8, "distinct_words": 3 / 8}
    expected |= {
        "doubled_words": 3 / 8,
        "distinct_trigrams": 5 / 6,
        "distinct_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark):
    train_rows = with_edge_case_rows(
        junk(n // 2) if n % 2 else generate_text(n, 60 + 4 * n) for n in range(80)
    )
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (81, None),
        (82, 7),
        (None, 0),
        (-1, 0),
    ]
    model = train_quality_model(
        make_documents_df(spark, train_rows), make_labels_df(spark, labels), 70
    )

    texts = [
        generate_text(100, 150),
        generate_text(101, 30_000),
        *(junk(n) for n in range(100, 104)),
    ]
    rows = with_edge_case_rows(texts)
    scored = collect_dicts(score_quality(make_documents_df(spark, rows), model))
    assert_same_rows([(row["doc_id"], row["text"]) for row in scored], rows)
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    rows_by_text = {row["text"]: row for row in scored}
    assert [rows_by_text[text]["predicted"] for text in texts] == [1, 1, 0, 0, 0, 0]
    assert rows_by_text[None]["score"] == rows_by_text[""]["score"]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0)], 1 / 3)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = make_documents_df(spark, [(1, "a")])
    model = train_quality_model(docs_df, make_labels_df(spark, labels))
    assert score_quality(docs_df, model).first().score == pytest.approx(score)
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_deterministic(spark):
    first, second = (
        collect_tuples(bounded_sample(spark.range(0, 9_000, 1, n), 50, 1))
        for n in (1, 5)
    )
    assert first == second and len(first) == 50


def test_query_meets_accuracy_target_on_held_out_labels(spark, sample_dir):
    scored = collect_dicts(queries.quality_classifier(spark, sample_dir))
    assert list(scored[0]) == ["doc_id", "held_out", "score", "predicted"]
    assert len(scored) == len(read_columns(sample_dir, "documents", "doc_id"))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in scored
    )
    predictions = {row["doc_id"]: row["predicted"] for row in scored if row["held_out"]}
    labels = read_columns(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == quality
                for doc_id, quality in labels
                if doc_id in predictions
            ]
        )
        > 0.97
    )
