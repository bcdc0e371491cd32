"""A single permutation index shard, holding its vectors and one posting list per pivot."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from forecourt.llm.tasks import lengths_to_offsets

# A shard is serialized as one row, with a binary column for each of these arrays.
SHARD_ARRAY_DTYPES = dict(
    ids="<i8",
    id_starts="<i8",
    vectors="<f8",
    file_starts="<i8",
    rows="<i4",
    places="<i2",
)

# Target sample size for the per-query regression of cosine similarity on footrule distance.
CALIBRATION_ROWS = 128
# Number of standard errors added to each row's predicted cosine similarity.
OPTIMISM = 2.5

_BATCH_ROWS = 1_000


class PivotShard:
    """Deduplicated vectors, ordered by smallest id and indexed by their nearest pivots.

    The ids sharing the vector in row ``r`` are ``ids[id_starts[r]:id_starts[r + 1]]``, ascending.
    The posting list for pivot ``p`` is the slice ``file_starts[p]:file_starts[p + 1]`` of ``rows``
    and ``places`` (the pivot's rank in each row's permutation).
    """

    def __init__(self, ids, id_starts, vectors, file_starts, rows, places) -> None:
        self.ids, self.id_starts = ids, id_starts
        self.vectors = vectors.reshape(len(id_starts) - 1, -1)
        self._first_ids = ids[id_starts[:-1]]
        self._copies = np.diff(id_starts)
        self.file_starts = file_starts
        self.rows = rows
        self.places = places
        max_abs = np.abs(self.vectors).max(axis=1)
        scaled = self.vectors / max_abs[:, None]
        scaled_norms = np.linalg.norm(scaled, axis=1)
        self._norms = scaled_norms * (max_abs / max_abs.max())
        self._sample = slice(None, None, max(1, len(self.vectors) // CALIBRATION_ROWS))
        self._sample_units = scaled[self._sample] / scaled_norms[self._sample, None]

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, order_length: int
    ) -> PivotShard:
        ids, id_starts, vectors = _deduplicate_vectors(ids, vectors)
        perms = nearest_pivots(vectors, pivots, order_length)
        rows, places = np.divmod(
            np.argsort(perms, axis=None, kind="stable"), perms.shape[1]
        )
        file_starts = lengths_to_offsets(
            np.bincount(perms.ravel(), minlength=len(pivots))
        )
        return cls(ids, id_starts, vectors, file_starts, rows, places)

    @classmethod
    def from_row(cls, row: pa.Table) -> PivotShard:
        return cls(
            *(
                np.frombuffer(row[n][0].as_py(), dtype)
                for n, dtype in SHARD_ARRAY_DTYPES.items()
            )
        )

    def as_columns(self) -> dict[str, list[bytes]]:
        return {
            n: [getattr(self, n).astype(dtype).tobytes()]
            for n, dtype in SHARD_ARRAY_DTYPES.items()
        }

    def footrule_distances(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance. Unlisted pivots rank one past the end."""
        length = len(permutation)
        starts = self.file_starts[permutation]
        sizes = self.file_starts[permutation + 1] - starts
        postings = _concat_ranges(starts, sizes)
        max_ranks = np.maximum(
            self.places[postings], np.repeat(np.arange(length), sizes)
        )
        overlap = np.bincount(
            self.rows[postings], 2 * (length - max_ranks), len(self.vectors)
        )
        return length * (length + 1) - overlap

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        permutation: np.ndarray,
        wanted: int,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's top ids and scores. Duplicate vectors do not count towards ``depth``."""
        estimates = self._promise(query, self.footrule_distances(permutation))
        top_rows = np.empty(0, np.intp)
        scores = np.empty(0)
        for rows in _iter_doubling_batches(estimates, depth):
            rows = rows[(self._first_ids[rows] != query_id) | (self._copies[rows] > 1)]
            n_previous = len(top_rows)
            top_rows = np.concatenate([top_rows, rows])
            scores = np.concatenate([scores, (self.vectors[rows] * query).sum(axis=1)])
            min_ids = self.ids[
                self.id_starts[top_rows] + (self._first_ids[top_rows] == query_id)
            ]
            top_idx = _top_k_indices(scores, min_ids, wanted)
            top_rows = top_rows[top_idx]
            scores = scores[top_idx]
            if n_previous == wanted and top_idx.max() < n_previous:
                break
        n_ids = np.minimum(self._copies[top_rows], wanted + 1)
        ids = self.ids[_concat_ranges(self.id_starts[top_rows], n_ids)]
        scores = np.repeat(scores, n_ids)
        ids, scores = ids[ids != query_id], scores[ids != query_id]
        top_idx = _top_k_indices(scores, ids, wanted)
        return ids[top_idx], scores[top_idx]

    def _promise(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an optimistic estimate of each row's score, up to a common scale factor.

        A pivot permutation only approximates direction and says nothing about magnitude. For
        vectors of equal norm, the estimate preserves footrule order. A vector with a much larger
        norm ranks early even at a large distance, because a small positive cosine similarity is
        enough to give it the highest inner product.
        """
        cosines = self._sample_units @ (query / (np.abs(query).max() or 1))
        similarity = distances[self._sample].mean() - distances
        sample_sim = similarity[self._sample]
        slope = max(0.0, sample_sim @ cosines / (sample_sim @ sample_sim or 1))
        residual_std = (cosines - slope * sample_sim).std()
        return (
            cosines.mean() + OPTIMISM * residual_std + slope * similarity
        ) * self._norms


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    k, permutations = min(k, len(pivots)), []
    for start in range(0, len(vectors), _BATCH_ROWS):
        dists = (
            -pad_or_truncate(vectors[start : start + _BATCH_ROWS], pivots.shape[1])
            @ pivots.T
        )
        nearest = np.argpartition(dists, k - 1, axis=1)[:, :k]
        sort_idx = np.argsort(np.take_along_axis(dists, nearest, axis=1), axis=1)
        permutations.append(
            np.take_along_axis(nearest, sort_idx, axis=1).astype(np.int32)
        )
    return np.concatenate(permutations)


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate rows for inner products with vectors that are zero beyond ``width``."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(0, width - matrix.shape[1]))])


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ascending ``ids`` by vector; return the ids, group offsets and distinct vectors."""
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
    seen: dict[bytes, int] = {}
    groups = np.array(
        [seen.setdefault((vector + 0.0).tobytes(), len(seen)) for vector in vectors]
    )
    sort_idx = np.argsort(groups, kind="stable")
    offsets = lengths_to_offsets(np.bincount(groups))
    return ids[sort_idx], offsets, vectors[sort_idx[offsets[:-1]]]


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - lengths_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def _iter_doubling_batches(estimates: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Yield all row indices in doubling batches, highest estimates first, never splitting ties."""
    sorted_estimates = np.sort(estimates)
    upper_bound = np.inf
    n_yielded = 0
    while n_yielded < len(estimates):
        lower_bound = sorted_estimates[
            max(0, len(estimates) - max(depth, 2 * n_yielded))
        ]
        rows = np.flatnonzero((lower_bound <= estimates) & (estimates < upper_bound))
        yield rows
        upper_bound = lower_bound
        n_yielded = n_yielded + len(rows)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Return the indices of the top ``wanted`` scores, best first, breaking ties by smallest id."""
    indices = np.arange(len(scores))
    if len(scores) > wanted:
        indices = np.flatnonzero(scores >= np.partition(scores, -wanted)[-wanted])
    return indices[np.lexsort((ids[indices], -scores[indices]))[:wanted]]
