"""Count byte-pair encoding (BPE) tokens without materialising token IDs.

Each pre-token starts as a linked list with one symbol per byte. A min-heap selects the lowest-rank
adjacent pair to merge until no mergeable pairs remain. Every merge removes one symbol, so the token
count is the initial symbol count minus the merge count, and no token ID lookup is needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forecourt.llm.tasks import map_slices, select_texts
from forecourt.llm.vocabularies import SharedVocabulary, encodes_words_independently
from forecourt.llm.words import WordCache, TokenizedTexts

PIECE_CACHE_SIZE = 100_000


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full ``text``, without a shuffle.

    ``tokenizer_file`` must be a byte-level BPE tokenizer in the ``tokenizers`` JSON format. Counts
    match that library's with ``add_special_tokens``, truncation and padding disabled. A special
    token that appears literally in the text counts as one token.

    Null or empty text has zero bytes and zero tokens. There is one output row per input row,
    including duplicates and rows with a null ``doc_id``, so empty input produces empty output.
    Other columns are ignored.
    """
    vocabulary = SharedVocabulary(docs.sparkSession, tokenizer_file, TokenCounter)

    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": vocabulary.get().count_all(batch["text"]),
        }

    return map_slices(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Merge ``symbols`` in place (lowest rank first, leftmost on ties) and return the merge count."""
    get_rank, end = ranks.get, len(symbols)
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # One sentinel terminates both ends of the linked list, at index ``end`` and at index -1.
    symbols.append(None)
    next_index = list(range(1, end + 2))
    prev_index = list(range(-1, end))
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        merge_count += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return merge_count


class TokenCounter:
    """Count tokens with ``count_merges``, using ``tokenizers`` only to normalise and pre-tokenize."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        _require_plain_bpe(config)
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""

        tokenizer = Tokenizer.from_buffer(content)
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

        self._by_word = encodes_words_independently(config)
        self._word_counts = WordCache(lambda words: map(self.count, words))
        self._count_short_piece = lru_cache(PIECE_CACHE_SIZE)(self._count_piece)

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        if not self._by_word:
            return np.fromiter(map(self.count, texts.to_pylist()), np.int64)
        words = TokenizedTexts.of(texts)
        counts = np.array(self._word_counts(words.spellings()), np.int64)
        return words.sum_per_text(counts[words.codes])

    def count(self, text: str) -> int:
        """Return the token count for a single text."""
        segments = self._added.split(text)
        total = len(segments) - 1
        for segment in segments:
            for piece, _ in self._split(self._normalize(segment)):
                is_cacheable = len(piece) <= WordCache.LONGEST_WORD
                total += (
                    self._count_short_piece(piece)
                    if is_cacheable
                    else self._count_piece(piece)
                )
        return total

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece)
        symbols[-1] += self._word_end
        return len(piece) - count_merges(symbols, self._ranks)


def _require_plain_bpe(config: dict) -> None:
    """Raise ``ValueError`` for settings that make merge-based counts differ from the library's."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("Token counts need a byte-level BPE tokenizer.")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ["single_word", "lstrip", "rstrip"]
    token_options += ["normalized"] if config["normalizer"] else []
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(f"Token counts do not support the settings {unsupported}.")
