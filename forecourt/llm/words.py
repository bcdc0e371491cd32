"""Dictionary-encode the words in a batch of texts so that each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.tasks import lengths_to_offsets

Value = TypeVar("Value")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as flat, dictionary-encoded word arrays.

    Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build a batch from pre-split texts, dropping empty strings."""
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def byte_lengths(self) -> np.ndarray:
        """Return the UTF-8 byte length of each word."""
        return pc.binary_length(self.distinct).to_numpy()[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )
        return hashes[self.codes]

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text, independently of the other texts in the batch."""
        sums = np.zeros(len(self.counts), np.result_type(word_values, np.int64))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            word_values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordCache(Generic[Value]):
    """A bounded cache of per-word ``compute`` results.

    On overflow, the newest entries are evicted until the cache is half full, because frequent
    words tend to appear early in a corpus.
    """

    LONGEST_WORD = 64

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Value]], capacity: int = 600_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, Value] = {}

    def __call__(self, words: list[str]) -> list[Value]:
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices, self._compute([words[i] for i in miss_indices])
        ):
            values[i] = value
            if len(words[i]) <= self.LONGEST_WORD:
                self._known[words[i]] = value
        if len(self._known) > self._capacity:
            while len(self._known) > self._capacity // 2:
                self._known.popitem()
        return values
