"""Word shingle sets as sorted arrays of 64-bit fingerprints, with their signatures and prefixes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import TokenizedTexts, mix64

# The high bits of a fingerprint decrease with shingle length, so long shingles, which are rarely
# shared by chance, sort first. The other 58 bits are a hash.
_LENGTH_BITS = 6
_MAX_LENGTH = (1 << _LENGTH_BITS) - 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the fingerprints of each text's distinct ``width``-word shingles, ASCII-lowercased.

    A text shorter than ``width`` words forms a single shingle, and a text without words has none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad after each text so that no shingle spans two texts.
    positions = np.arange(len(words.codes)) + (width - 1) * words.owners
    n_windows = len(words.codes) + (width - 1) * len(texts)
    word_hashes, word_lengths = np.zeros((2, n_windows + width), np.uint64)
    word_hashes[positions], word_lengths[positions] = (
        words.hashes(),
        words.byte_lengths(),
    )

    hashes, lengths = np.zeros((2, n_windows), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + n_windows])
        lengths += word_lengths[offset : offset + n_windows]
    inverted_lengths = np.uint64(_MAX_LENGTH) - np.minimum(
        lengths, np.uint64(_MAX_LENGTH)
    )
    fingerprints = inverted_lengths << np.uint64(
        64 - _LENGTH_BITS
    ) | hashes >> np.uint64(_LENGTH_BITS)

    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [_distinct(fingerprints[start:end]) for start, end in zip(starts, ends)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. ``second`` must not be empty."""
    return int(
        (second.take(np.searchsorted(second, first), mode="clip") == first).sum()
    )


def parity_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitmap signature, packed into 64-bit words, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two signatures is a lower bound on
    the size of their sets' symmetric difference.
    """
    bucket_counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(bucket_counts & 1).view(np.int64)


@dataclass(frozen=True)
class RarityOrder:
    """A global shingle ordering: rare shingles by fingerprint, then ``frequent`` ones by count."""

    frequent: np.ndarray
    counts: np.ndarray

    def first(self, shingles: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return the first ``prefix_length`` shingles of a sorted set under this ordering."""
        if not self._counts_of(shingles[:prefix_length]).any():
            return shingles[:prefix_length]
        return shingles[
            np.argsort(self._counts_of(shingles), kind="stable")[:prefix_length]
        ]

    def _counts_of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.zeros(len(shingles), np.int64)
        indices = np.minimum(
            np.searchsorted(self.frequent, shingles), len(self.frequent) - 1
        )
        return self.counts[indices] * (self.frequent[indices] == shingles)
