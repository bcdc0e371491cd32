"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding.

Byte-pair encoding keeps a priority queue of candidate merges and always applies the best one. With
dropout (Provilkov, Emelianenko and Voita, "BPE-dropout", ACL 2020), a candidate may be skipped when
it is dequeued, exposing a model to many segmentations of each word. Here that decision is based on
a hash of the seed, the document id and the candidate's position. Results are therefore
deterministic across partitionings and retries, but vary with the seed (e.g. the epoch number).
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from forecourt.llm.piece_model import NO_PIECE, PieceModel
from forecourt.llm.tasks import (
    to_binary_array,
    unpack_bytes,
    map_slices,
    lengths_to_offsets,
    prepare_tasks,
    slice_batches,
    select_texts,
    sanitize_text,
)
from forecourt.llm.vocabularies import SharedVocabulary
from forecourt.llm.words import mix64

_SLICE_BYTES = 1 << 19
# Length bucket bounds, in characters. Spans in the same bucket are merged as a vectorized batch.
_STRETCH_CLASSES = (1, 4, 8, 16, 64)
_UINT64_MASK = (1 << 64) - 1


def encode_with_dropout(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each full ``text``; return ``doc_id``, ``piece_ids`` and ``text_hash`` (``xxhash64``).

    A dropout of 0 matches SentencePiece's encoding, and 1 yields single characters. The only
    difference is that U+2581 is encoded as bytes, because the library would decode it as a space.

    A null or empty text has no pieces. Duplicate rows get identical pieces, and a null ``doc_id``
    is a valid key. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability.")
    vocabulary = SharedVocabulary(docs.sparkSession, model_file, PieceModel)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        keys = batch["key"].to_numpy().view(np.uint64)
        segmentation = Segmentation(
            vocabulary.get(), batch["text"].to_pylist(), keys, dropout
        )
        pieces = segmentation.piece_ids()
        return {
            "doc_id": batch["doc_id"],
            "piece_ids": pieces,
            "text_hash": batch["text_hash"],
        }

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    texts = select_texts(
        docs, key.alias("key"), xxhash64(sanitize_text()).alias("text_hash")
    )
    schema = "doc_id long, piece_ids array<int>, text_hash long"
    return map_slices(texts, encode_batch, schema, size=_SLICE_BYTES)


def decode_piece_ids(spark: SparkSession, piece_ids: Column, model_file: str) -> Column:
    """Decode an array of piece ids to text.

    A null or empty array decodes to an empty string. Control pieces are omitted, null and
    out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    prepare_tasks(spark)
    vocabulary = SharedVocabulary(spark, model_file, PieceModel)

    @arrow_udf("binary")
    def decode_to_bytes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = vocabulary.get()
        batches = (pa.record_batch({"ids": column}) for column in columns)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            ids = batch["ids"].flatten().fill_null(model.unknown_id).to_numpy()
            ids = np.where(
                (0 <= ids) & (ids < len(model.surfaces)), ids, model.unknown_id
            )
            data, offsets = unpack_bytes(model.surfaces.take(ids))
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            texts = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
            without_prefix = pc.binary_replace_slice(texts, 0, len(model.prefix), "")
            yield pc.if_else(pc.starts_with(texts, model.prefix), without_prefix, texts)

    return make_valid_utf8(decode_to_bytes(piece_ids).cast("string"))


class Segmentation:
    """BPE segmentation of a batch of texts, with merge dropout applied.

    The working arrays have one element per character. Each symbol is stored at the index of its
    first character, where ``_width`` is its length and ``_behind`` is the previous symbol's length.
    The width is 0 elsewhere. No merge can cross two characters that are never adjacent in a piece,
    so texts are split there into spans (mostly words), each with its own merge queue.
    """

    def __init__(
        self, model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float
    ):
        self._model = model
        self._dropped_below = round(dropout * 2**32)
        texts = [text and model.prefix + text for text in texts]
        self._offsets = lengths_to_offsets(list(map(len, texts)))
        self._characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self._symbol = model.character_ids[self._characters]
        self._width, self._behind = np.ones((2, len(self._symbol) + 1), np.int32)
        text_keys = mix64(keys) - self._offsets[:-1].astype(np.uint64)
        self._key = np.repeat(text_keys, np.diff(self._offsets))
        self._key += np.arange(len(self._key), dtype=np.uint64)

        self._candidate = model.pairs.get(self._symbol, np.roll(self._symbol, -1))
        self._candidate[self._offsets[self._offsets > 0] - 1] = NO_PIECE
        ends = np.flatnonzero(self._candidate == NO_PIECE) + 1
        lengths = np.diff(ends, prepend=0)
        for prev_max_len, max_len in zip(_STRETCH_CLASSES, _STRETCH_CLASSES[1:]):
            in_bucket = (prev_max_len < lengths) & (lengths <= max_len)
            self._merge_side_by_side(
                ends[in_bucket] - lengths[in_bucket], ends[in_bucket], max_len
            )
        for span in np.flatnonzero(lengths > _STRETCH_CLASSES[-1]):
            self._merge_with_heap(ends[span] - lengths[span], ends[span])

    def piece_ids(self) -> pa.ListArray:
        """Return each text's piece ids, using byte fallback for out-of-vocabulary characters."""
        is_oov = self._symbol == NO_PIECE
        oov_chars = self._characters[is_oov]
        counts = (self._width[:-1] > 0).astype(np.int64)
        counts[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_chars, side="right"
        )
        ids = np.repeat(self._symbol, counts)
        utf8_bytes = np.frombuffer(
            oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == NO_PIECE] = self._model.byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[self._offsets], ids)

    def _survives(self, position_key, left_width, right_width):
        """Return whether a candidate merge survives dropout. Accepts ints or unsigned arrays."""
        hashed = (
            position_key * 0x9E3779B97F4A7C15 + (left_width << 16 | right_width)
            & _UINT64_MASK
        )
        hashed = (hashed ^ hashed >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
        hashed = (hashed ^ hashed >> 27) * 0x94D049BB133111EB & _UINT64_MASK
        return hashed >> 32 >= self._dropped_below

    def _merge_side_by_side(
        self, starts: np.ndarray, ends: np.ndarray, max_len: int
    ) -> None:
        """Apply merges to a batch of short spans. Each queue is a column, popped minimum first."""
        symbol = self._symbol
        width = self._width
        prev_width = self._behind
        candidate = self._candidate
        priorities = (self._model.ranks * max_len).astype(np.int32)
        sentinel = self._model.no_rank * max_len
        n_spans = len(starts)
        positions = np.arange(max_len, dtype=np.int32)[:, None]
        queues = (
            priorities[candidate[np.minimum(starts + positions, ends - 1)]] + positions
        )
        flat_queues = queues.reshape(-1)

        def enqueue_merges(
            spans: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            merged_ids = candidate[left] = self._model.pairs.get(
                symbol[left], symbol[right]
            )
            pos = left - starts[spans]
            flat_queues[pos * n_spans + spans] = priorities[merged_ids] + pos

        while len(spans := np.flatnonzero((best := queues.min(axis=0)) < sentinel)):
            pos = best[spans] & max_len - 1
            flat_queues[pos * n_spans + spans] = sentinel
            left = starts[spans] + pos
            right = left + width[left]
            pair_end = right + width[right]
            widths = (right - left).view(np.uint64), (pair_end - right).view(np.uint64)
            keep = np.flatnonzero(self._survives(self._key[left], *widths))
            spans, left, right, pair_end = (
                spans[keep],
                left[keep],
                right[keep],
                pair_end[keep],
            )

            symbol[left], width[left], width[right] = (
                candidate[left],
                pair_end - left,
                0,
            )
            prev_width[pair_end] = pair_end - left
            flat_queues[(right - starts[spans]) * n_spans + spans] = sentinel
            idx = np.flatnonzero(left > starts[spans])
            enqueue_merges(spans[idx], left[idx] - prev_width[left[idx]], left[idx])
            idx = np.flatnonzero(pair_end < ends[spans])
            enqueue_merges(spans[idx], left[idx], pair_end[idx])

    def _merge_with_heap(self, start: int, end: int) -> None:
        """Apply merges to one long span using a heap, in O(n log n)."""
        symbol = self._symbol[start:end].tolist()
        keys = self._key[start:end].tolist()
        width = [1] * len(symbol)
        prev_width = [1] * (len(symbol) + 1)
        heap = []

        def enqueue_merge(left: int, right: int) -> None:
            if left < 0 or right == len(symbol):
                return
            if (
                merged_id := self._model.merges.get((symbol[left], symbol[right]))
            ) is not None:
                rank = int(self._model.ranks[merged_id])
                heappush(heap, (rank, left, right, right + width[right], merged_id))

        for left in range(len(symbol)):
            enqueue_merge(left, left + 1)
        while heap:
            _, left, right, pair_end, merged_id = heappop(heap)
            is_current = (width[left], width[right]) == (right - left, pair_end - right)
            if is_current and self._survives(keys[left], width[left], width[right]):
                symbol[left], width[left], width[right] = merged_id, pair_end - left, 0
                prev_width[pair_end] = pair_end - left
                enqueue_merge(left - prev_width[left], left)
                enqueue_merge(left, pair_end)
        self._symbol[start:end], self._width[start:end] = symbol, width
