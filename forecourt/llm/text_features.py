"""Surface features that distinguish prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.tasks import unpack_bytes
from forecourt.llm.words import TokenizedTexts, mix64

# Each class produces one feature: its share of the text's bytes.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`|~",
    "brackets_and_quotes": b"\"'()[]{}",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
SHORT_WORD_BYTES = 3

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "plain_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_trigrams",
    "distinct_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, each computed independently from the full text.

    All features except ``log_words`` and ``mean_word_bytes`` are ratios. An empty text yields all
    zeros.
    """
    features = _byte_shares(texts) | _word_features(TokenizedTexts.of(texts))
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    distinct_lines, _ = _distinct_and_mode_counts(
        lines.codes, lines.offsets[:-1], lines.offsets[1:]
    )
    features["distinct_lines"] = distinct_lines / np.maximum(lines.counts, 1)
    return np.column_stack([features[name] for name in FEATURES])


def _byte_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack_bytes(texts)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return {
        name: counts[:, list(byte_values)].sum(axis=1) / sizes
        for name, byte_values in BYTE_CLASSES.items()
    }


def _word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    n_words = np.maximum(words.counts, 1)
    lengths = words.byte_lengths()
    is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    repeats_previous = words.codes == np.roll(words.codes, 1)
    repeats_previous[starts[starts < ends]] = False
    distinct_words, mode_counts = _distinct_and_mode_counts(words.codes, starts, ends)

    codes = words.codes.astype(np.uint64)
    trigrams = mix64(codes[:-2] << np.uint64(32) | codes[1:-1]) + codes[2:]
    distinct_trigrams, _ = _distinct_and_mode_counts(
        trigrams, starts, np.maximum(starts, ends - 2)
    )
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": words.sum_per_text(lengths) / n_words,
        "short_words": words.sum_per_text(is_alpha & (lengths <= SHORT_WORD_BYTES))
        / n_words,
        "plain_words": words.sum_per_text(is_alpha) / n_words,
        "distinct_words": distinct_words / n_words,
        "commonest_word": mode_counts / n_words,
        "doubled_words": words.sum_per_text(repeats_previous) / n_words,
        "distinct_trigrams": distinct_trigrams / np.maximum(n_words - 2, 1),
    }


def _distinct_and_mode_counts(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distinct count and the frequency of the mode for each range of ``values``."""
    stats = np.zeros((2, len(starts)))
    for i in np.flatnonzero(starts < ends):
        _, counts = np.unique(values[starts[i] : ends[i]], return_counts=True)
        stats[:, i] = len(counts), counts.max()
    return stats
