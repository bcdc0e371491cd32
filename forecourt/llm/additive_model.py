"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(KDD 2013). Cyclic boosting fits a shallow tree to one feature at a time, so each feature's trees
sum to a single lookup table over its bins. The feature pairs that best explain the residuals are
then fitted the same way, giving two-dimensional tables. A score is a sum of table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: ``cycles`` over all features, then ``pair_cycles`` over the top ``pairs``."""

    cycles: int = 40
    pairs: int = 8
    pair_cycles: int = 15
    bins: int = 128
    pair_bins: int = 16
    learning_rate: float = 0.1
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features; ``edges`` are upper bin bounds."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(e, rows[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables. Model size depends on bin count, not training set size."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If either class is missing, use only the smoothed class prior."""
    num_positive = int(labels.sum())
    intercept = float(np.log((num_positive + 1) / (len(labels) - num_positive + 1)))
    if num_positive in (0, len(labels)):
        return AdditiveModel(intercept, ())

    state = _BoostingState(rows, labels, intercept, config)
    main_effects = _init_terms(rows, 1, config.bins)
    state.boost(main_effects, config.cycles)
    interactions = sorted(
        _init_terms(rows, 2, config.pair_bins), key=state.promise, reverse=True
    )
    state.boost(interactions[: config.pairs], config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions[: config.pairs]))


class _BoostingState:
    """Training rows and their current log-odds, updated by Newton steps on the logistic loss."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ):
        self._rows = np.asfortranarray(rows)
        self._labels = labels
        self._boosting = config
        self._log_odds = np.full(len(rows), intercept)

    def boost(self, terms: list[Term], cycles: int) -> None:
        indices_by_term = [term.cells(self._rows) for term in terms]
        for _ in range(cycles):
            for term, indices in zip(terms, indices_by_term):
                step = self._boosting.learning_rate * self._best_tree(term, indices)[1]
                term.table[...] += step
                self._log_odds += step.take(indices)

    def promise(self, term: Term) -> float:
        """Return the gain (loss reduction) of the best tree over the term's features."""
        return self._best_tree(term, term.cells(self._rows))[0]

    def _best_tree(self, term: Term, indices: np.ndarray) -> tuple[float, np.ndarray]:
        probs = _logistic(self._log_odds)
        table = term.table
        ridge = self._boosting.ridge
        stats = (self._labels - probs, probs * (1 - probs))
        hist = np.stack(
            [np.bincount(indices, s, table.size).reshape(table.shape) for s in stats]
        )
        if table.ndim == 1:
            return _fit_single_feature_tree(hist, ridge)
        gain, values = _fit_interaction_tree(hist, ridge)
        swapped_gain, swapped_values = _fit_interaction_tree(hist.swapaxes(1, 2), ridge)
        return (
            (gain, values) if gain >= swapped_gain else (swapped_gain, swapped_values.T)
        )


def _init_terms(rows: np.ndarray, features_per_term: int, num_bins: int) -> list[Term]:
    """Create a zeroed, quantile-binned term per combination of ``features_per_term`` features."""
    edges = [_bin_edges(column, num_bins) for column in rows.T]
    return [
        Term(
            subset,
            tuple(edges[f] for f in subset),
            np.zeros([len(edges[f]) + 1 for f in subset]),
        )
        for subset in combinations(range(len(edges)), features_per_term)
    ]


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges midway between each quantile and the next distinct value, to split gaps evenly."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.arange(num_bins - 1) / (num_bins - 1), method="lower"
    )
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices + 1 < len(distinct)]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_stumps(
    hist: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best split along the last axis; return its gain, last left bin and per-bin values.

    ``hist[0]`` holds the per-bin sums of residuals and ``hist[1]`` the sums of Hessians.
    """
    left = hist.cumsum(axis=-1)
    right = left[..., -1:] - left
    left_value = left[0] / (left[1] + ridge)
    right_value = right[0] / (right[1] + ridge)
    gains = left[0] * left_value + right[0] * right_value
    split = gains.argmax(axis=-1, keepdims=True)
    leaves = (
        np.take_along_axis(value, split, axis=-1) for value in (left_value, right_value)
    )
    return (
        gains.max(axis=-1),
        split[..., 0],
        np.where(np.arange(hist.shape[-1]) <= split, *leaves),
    )


def _fit_single_feature_tree(
    hist: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree on one feature and return its gain and per-bin values."""
    _, split, _ = _fit_stumps(hist, ridge)
    stumps = [
        _fit_stumps(node, ridge)
        for node in np.split(hist, [split + 1], axis=1)
        if node.size
    ]
    return sum(stump[0] for stump in stumps), np.concatenate(
        [stump[2] for stump in stumps]
    )


def _fit_interaction_tree(hist: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits the root on the first feature and each child on the second."""
    left = hist.cumsum(axis=1)
    left_gains, _, left_values = _fit_stumps(left, ridge)
    right_gains, _, right_values = _fit_stumps(left[:, -1:] - left, ridge)
    split = np.argmax(left_gains + right_gains)
    is_left = np.arange(hist.shape[1])[:, None] <= split
    gain = left_gains[split] + right_gains[split]
    return gain, np.where(is_left, left_values[split], right_values[split])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
