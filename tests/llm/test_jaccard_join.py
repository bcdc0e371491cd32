"""Test that the Jaccard join exactly matches an all-pairs comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jaccard_join, queries
from forecourt.llm.jaccard_join import JaccardJoin, SimilarityConfig
from forecourt.llm.shingles import parity_bitmap
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows


def get_shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


class BruteForceJaccard:
    def __init__(self, rows: list[tuple], similarity: SimilarityConfig) -> None:
        self.rows = [
            (doc_id, get_shingles(text, similarity.shingle_words))
            for doc_id, text in rows
        ]
        rows_with_id = sorted(
            (row for row in self.rows if row[0] is not None), key=lambda row: -row[0]
        )
        self.first = {shingles: doc_id for doc_id, shingles in rows_with_id if shingles}
        self.pairs = [
            (*sorted([self.first[a], self.first[b]]), overlap, overlap / len(a | b))
            for a, b in combinations(sorted(self.first, key=len), 2)
            if 100 * len(a) >= similarity.percent * len(b)
            and 100 * (overlap := len(a & b))
            >= similarity.percent * (len(a) + len(b) - overlap)
        ]

    def membership(self) -> list[tuple]:
        return [
            (doc_id, len(shingles), self.first.get(shingles, doc_id))
            for doc_id, shingles in self.rows
        ]

    def components(self) -> list[tuple]:
        parent = {}

        def find_root(node):
            return find_root(parent[node]) if node in parent else node

        for a, b, *_ in self.pairs:
            if (roots := sorted({find_root(a), find_root(b)}))[1:]:
                parent[roots[1]] = roots[0]
        return [
            (doc_id, size, find_root(canonical_id))
            for doc_id, size, canonical_id in self.membership()
        ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of near-duplicates around the similarity threshold.

    Includes a transitive chain, lengths spanning size bands and bitmap widths, and a shared passage.
    """
    rng = random.Random(5)
    unique_words = [f"n{n}" for n in range(700)]
    texts = [
        apply_random_edits(generate_text(n % 3, 130), rng.randint(0, 5), rng)
        for n in range(90)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        " ".join(unique_words[:size])
        for size in (11, 12, 14, 91, 92, 102, 120, 131, 146)
    ]
    texts += [" ".join(unique_words[:size]) for size in (310, 330, 620, 680)]
    texts += [
        f"{generate_text(99, 60)} {generate_text(100 + n, n % 20)}" for n in range(40)
    ]
    texts += [
        generate_text(7, 12_000),
        apply_random_edits(generate_text(7, 12_000), 100, rng),
        generate_text(7, 12_000).upper(),
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80, 1)]
)
def test_join_results_match_brute_force(spark, similarity, monkeypatch, no_broadcast):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 7)
    rows = make_near_duplicate_corpus()
    docs = make_documents_df(spark, rows)
    expected = BruteForceJaccard(rows, similarity)
    join = JaccardJoin(docs, similarity)
    assert_same_rows(join.membership(), expected.membership())
    assert_same_rows(join.pairs(), expected.pairs)
    assert_same_rows(join.components(), expected.components())

    component_ids = {component_id for *_, component_id in expected.components()}
    expected_rows = {
        row
        for row in rows
        if row[0] in component_ids and (row[0] is not None or not row[1])
    }
    deduped_df = join.one_per_component()
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected_rows)


def test_query_components_match_brute_force_on_sample_data(spark, sample_dir):
    expected = BruteForceJaccard(
        read_columns(sample_dir, "documents", "doc_id", "text"), SimilarityConfig(3, 90)
    )
    actual = queries.ngram_jaccard_join(spark, sample_dir)
    assert actual.columns == ["doc_id", "n_shingles", "component_id"]
    assert_same_rows(actual, expected.components())


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)))
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(set_a, set_b):
    a, b = (
        parity_bitmap(np.array(sorted(values), np.uint64), 64)
        for values in (set_a, set_b)
    )
    assert np.unpackbits((a ^ b).view(np.uint8)).sum() <= len(set_a ^ set_b)


@pytest.mark.parametrize("arguments", [(0, 80), (5, 0), (5, 101), (5, 80, 0)])
def test_rejects_invalid_similarity_config(arguments):
    with pytest.raises(ValueError):
        SimilarityConfig(*arguments)
