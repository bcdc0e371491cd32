"""Hidden Markov models over integer symbols, trained by Baum-Welch across partitions.

Uses the scaled forward-backward recursions from Rabiner, "A tutorial on hidden Markov models"
(1989). Each task processes sequences in batches, so each time step is one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tasks import (
    unpack_bytes,
    map_partitions,
    lengths_to_offsets,
    slice_batches,
)

SYMBOL_DTYPE = np.dtype("<u2")

# Training splits each sequence into consecutive windows of this length to bound task memory.
TRAINING_WINDOW = 256

_TRAINING_SLICE_BYTES = 1 << 19
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, using the forward algorithm."""
        order, batch_sizes = _sort_by_length_desc(np.diff(offsets))
        starts = offsets[order]
        log_likelihoods = np.zeros(len(order))
        state_probs = self.start[None, :]
        ones = np.ones(len(self.start))
        for step, batch_size in enumerate(batch_sizes.tolist()):
            forward = self.emissions.take(symbols[starts[:batch_size] + step], axis=0)
            forward *= state_probs[:batch_size]
            scale = forward @ ones
            log_likelihoods[:batch_size] += np.log10(scale)
            state_probs = forward @ self.transitions
            state_probs /= scale[:, None]
        return log_likelihoods[np.argsort(order)]

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run forward-backward and add the expected counts to ``counts`` in place.

        Row 0 holds start counts, followed by one row of transition counts per state and one row of
        emission counts per symbol.
        """
        num_states = len(self.start)
        ones = np.ones(len(self.start))
        order, batch_sizes = _sort_by_length_desc(np.diff(offsets))
        starts = offsets[order]
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        steps = [
            slice(start, end) for start, end in zip(step_offsets, step_offsets[1:])
        ]
        observed = np.concatenate(
            [symbols[starts[:n] + step] for step, n in enumerate(batch_sizes)]
        )
        observed = observed.astype(np.intp)

        posterior = np.empty((len(observed), num_states))
        inverse_scale = np.empty((len(observed), 1))
        state_probs = self.start[None, :]
        for step in steps:
            forward = self.emissions.take(observed[step], axis=0)
            forward *= state_probs[: len(forward)]
            inverse_scale[step, 0] = 1 / (forward @ ones)
            np.multiply(forward, inverse_scale[step], out=posterior[step])
            state_probs = posterior[step] @ self.transitions

        transition_sums = np.zeros((num_states, num_states))
        weighted_backward = np.empty((0, num_states))
        posterior_by_state = np.empty((num_states, len(observed)))
        for step in reversed(steps):
            forward = posterior[step]
            transition_sums += forward[: len(weighted_backward)].T @ weighted_backward
            backward = np.ones_like(forward)
            np.matmul(
                weighted_backward,
                self.transitions.T,
                out=backward[: len(weighted_backward)],
            )
            weighted_backward = self.emissions.take(observed[step], axis=0)
            weighted_backward *= backward
            weighted_backward *= inverse_scale[step]
            forward *= backward
            posterior_by_state[:, step] = forward.T

        counts[0] += posterior[steps[0]].sum(axis=0)
        counts[1 : num_states + 1] += transition_sums * self.transitions
        for state, weights in enumerate(posterior_by_state):
            counts[num_states + 1 :, state] += np.bincount(
                observed, weights, len(self.emissions)
            )


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Train an HMM on the non-empty binary column ``symbols``, given each symbol's frequency.

    Each iteration broadcasts the model, accumulates expected counts per partition, and sums them
    in a shuffle. The model and counts each hold ``(1 + num_states + num_symbols) * num_states``
    values.
    """
    model = _init_model(frequencies, num_states, seed)
    for _ in range(iterations):
        counts = _expected_counts(sequences.select("symbols"), model)
        model = _estimate_model(counts)
    return model


def _init_model(
    frequencies: np.ndarray, num_states: int, seed: int
) -> HiddenMarkovModel:
    """Initialise a model with high self-transition probabilities and randomly perturbed emissions.

    This lets the states quickly specialise by language and topic.
    """
    noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), num_states))
    emissions = frequencies[:, None] * noise
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    return HiddenMarkovModel(
        np.full(num_states, 1 / num_states), transitions, emissions / emissions.sum(0)
    )


def _estimate_model(counts: np.ndarray) -> HiddenMarkovModel:
    """Smooth and normalise the expected counts into model probabilities (the M-step).

    Each symbol gets one pseudocount, split across the states in proportion to their occupancy.
    """
    num_states = counts.shape[1]
    start_and_transitions = counts[: num_states + 1] + 1 / num_states
    start_and_transitions /= start_and_transitions.sum(axis=1, keepdims=True)
    occupancy = counts[num_states + 1 :].sum(axis=0) + 1
    emissions = counts[num_states + 1 :] + occupancy / occupancy.sum()
    return HiddenMarkovModel(
        start_and_transitions[0],
        start_and_transitions[1:],
        emissions / emissions.sum(axis=0),
    )


def _expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    num_symbols, num_states = model.emissions.shape
    shape = (1 + num_states + num_symbols, num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(shape, order="F")
        for batch in slice_batches(batches, "symbols", _TRAINING_SLICE_BYTES):
            symbols, offsets = unpack_symbols(batch["symbols"])
            broadcast_model.value.add_expected_counts(
                counts, symbols, _window_offsets(offsets)
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield {"row": nonzero_rows, **dict(zip(state_cols, counts[nonzero_rows].T))}

    schema = ", ".join(["row int", *(f"{name} double" for name in state_cols)])
    sum_exprs = (F.sum(name).alias(name) for name in state_cols)
    totals = (
        map_partitions(sequences, accumulate_counts, schema)
        .groupBy("row")
        .agg(*sum_exprs)
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in state_cols]
    )
    return counts


def unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column as a flat symbol array and the offset of each sequence in it."""
    data, offsets = unpack_bytes(column)
    return data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize


def _window_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split sequences into windows of at most ``TRAINING_WINDOW`` symbols."""
    num_windows = -(-np.diff(offsets) // TRAINING_WINDOW)
    window_index = np.arange(num_windows.sum()) - np.repeat(
        lengths_to_offsets(num_windows)[:-1], num_windows
    )
    return np.append(
        np.repeat(offsets[:-1], num_windows) + window_index * TRAINING_WINDOW,
        offsets[-1],
    )


def _sort_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices by descending length, and the number of active sequences per step."""
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.bincount(lengths).cumsum()[:-1],
    )
