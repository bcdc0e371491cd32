"""Tests that the permutation index has high recall against brute-force search, with exact scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.permutation_index import IndexConfig, PermutationIndex
from forecourt.llm.pivot_files import PivotShard, nearest_pivots
from tests.llm.corpus import make_df_with_conflicting_columns, read_columns
from tests.support import assert_same_rows, collect_tuples


def make_embeddings_df(spark, rows):
    return make_df_with_conflicting_columns(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def compute_recall(
    results: list[tuple], rows: list[tuple], query_ids: list[int], k: int
) -> float:
    """Return recall@k, asserting each query has k distinct, ordered results with exact scores."""
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        exact_scores = dict(zip(ids, vectors @ vectors[ids.index(query_id)]))
        del exact_scores[query_id]
        _, ranks, neighbours, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbours)) == k
        assert scores == pytest.approx(
            [exact_scores[vec_id] for vec_id in neighbours], rel=1e-12
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(
            {*neighbours}
            & {*sorted(exact_scores, key=lambda n: (-exact_scores[n], n))[:k]}
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_inverted_index_computes_footrule_distance():
    vectors, pivots = np.random.default_rng(0).normal(size=(2, 30, 5))
    permutations = nearest_pivots(vectors, pivots, 8)
    assert (permutations == np.argsort(-vectors @ pivots.T)[:, :8]).all()
    ranks = np.full((30, 30), 8)
    np.put_along_axis(ranks, permutations, np.arange(8), axis=1)
    shard = PivotShard.of(np.arange(30), vectors, pivots, 8)
    assert (
        shard.footrule_distances(permutations[0]) == abs(ranks - ranks[0]).sum(axis=1)
    ).all()


def test_recall_across_shards_with_skewed_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 32)) * rng.lognormal(0, 0.3, (6_000, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.01, (2_000, 32))
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    index = PermutationIndex.of(
        embeddings_df, IndexConfig(rows_per_shard=2_500, queries_per_block=40)
    )
    results = collect_tuples(
        index.search(embeddings_df.filter("vec_id % 100 = 0"), neighbours=10)
    )
    assert compute_recall(results, rows, list(range(0, 6_000, 100)), 10) >= 0.95


@pytest.mark.parametrize("shared_direction", [0, 1])
@pytest.mark.parametrize("lengths", ["equal", "a few long", "heavy tail"])
def test_recall_across_norm_and_direction_distributions(lengths, shared_direction):
    rng = np.random.default_rng(2)
    ids = np.arange(8_000)
    unit_vectors = rng.normal(shared_direction, 1, (len(ids), 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    norms = {
        "equal": np.ones(len(ids)),
        "a few long": np.where(ids % 200 == 0, 100, 1),
        "heavy tail": rng.lognormal(0, 3, len(ids)),
    }[lengths]
    vectors = (unit_vectors * norms[:, None]).astype(np.float32).astype(float)
    pivots = unit_vectors[-2048:]
    shard = PivotShard.of(ids, vectors, pivots, 96)
    query_ids = list(range(40))
    results = []
    for query_id, permutation in zip(
        query_ids, nearest_pivots(vectors[query_ids], pivots, 96)
    ):
        neighbours = zip(
            *shard.nearest(
                query_id, vectors[query_id], permutation, wanted=20, depth=320
            )
        )
        results += [
            (query_id, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    assert compute_recall(results, list(enumerate(vectors)), query_ids, 20) >= 0.95


def test_duplicate_vectors_do_not_exhaust_search_depth():
    unique_vectors = np.random.default_rng(3).normal(size=(3_200, 384))
    unique_vectors /= np.linalg.norm(unique_vectors, axis=1, keepdims=True)
    vectors = np.tile(unique_vectors.astype(np.float32).astype(float), (5, 1))
    pivots = unique_vectors[-2048:]
    shard = PivotShard.of(np.arange(16_000), vectors, pivots, 96)
    query_ids = list(range(40))
    results = []
    for query_id, permutation in zip(
        query_ids, nearest_pivots(vectors[query_ids], pivots, 96)
    ):
        neighbours = zip(
            *shard.nearest(
                query_id, vectors[query_id], permutation, wanted=20, depth=320
            )
        )
        results += [
            (query_id, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    assert compute_recall(results, list(enumerate(vectors)), query_ids, 20) >= 0.95


@pytest.mark.parametrize("wanted", [1, 2, 7, 100])
def test_duplicates_and_ties_return_smallest_ids_excluding_query_id(wanted):
    ids, pivots = 3 * np.arange(60), np.eye(3)
    vectors = np.random.default_rng(4).choice([-0.0, 0.0, 1.0], (60, 3)) + [0, 0, 1]
    shard = PivotShard.from_row(
        pa.table(PivotShard.of(ids, vectors, pivots, 3).as_columns())
    )
    for query_id, vector, permutation in zip(
        ids, vectors, nearest_pivots(vectors, pivots, 3)
    ):
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, vectors @ vector)
            if vec_id != query_id
        )
        neighbour_ids, scores = shard.nearest(
            query_id, vector, permutation, wanted, depth=8
        )
        assert list(zip(-scores, neighbour_ids)) == expected[:wanted]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (4, [2, 0]),
        (3, [2, 5]),
        (3, [2, 5]),
        (2, [-1]),
        (5, [0.5, 0, 9]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    df = make_embeddings_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9]), (4, [1, 0])],
    )
    result_df = PermutationIndex.of(df).search(
        df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert_same_rows(
        result_df, [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 5, 0.5), (1, 4, 2, -1.0)]
    )


def test_empty_input_or_only_self_match_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    assert PermutationIndex.of(empty_df).search(single_row_df, 3).isEmpty()
    index = PermutationIndex.of(single_row_df)
    assert (
        index.search(single_row_df, 3).isEmpty() and index.search(empty_df, 3).isEmpty()
    )


def test_query_meets_recall_target_on_sample(spark, sample_dir):
    rows = read_columns(sample_dir, "embeddings", "vec_id", "embedding")
    result_df = queries.nearest_neighbours(spark, sample_dir)
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_dtypes.items())
    assert (
        compute_recall(
            collect_tuples(result_df), rows, [n for n, _ in rows if n % 20 == 0], 20
        )
        >= 0.95
    )
