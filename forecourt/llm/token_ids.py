"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forecourt.llm.tasks import (
    to_binary_array,
    unpack_bytes,
    map_slices,
    lengths_to_offsets,
    select_texts,
)
from forecourt.llm.vocabularies import SharedVocabulary, encodes_words_independently
from forecourt.llm.words import WordCache, TokenizedTexts

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 2_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Encode each row's ``text``, append ``eos_id`` and split documents longer than ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's last chunk
    can be shorter than ``max_length``.

    Null or empty text produces one chunk containing only ``eos_id``. Duplicate rows and rows with a
    null ``doc_id`` are processed normally. Empty input produces no chunks. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("The capacity must be at least one token.")
    vocabulary = SharedVocabulary(docs.sparkSession, tokenizer_file, TextEncoder)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = vocabulary.get().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        )
        chunk_lengths = np.minimum(
            max_length, doc_lengths[doc_indices] - chunk_indices * max_length
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(chunk_lengths)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_texts(docs), chunk_batch, schema)


class TextEncoder:
    """Wrap a ``tokenizers`` tokenizer, caching token IDs per word when it is safe to do so."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = encodes_words_independently(json.loads(content))
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = TokenizedTexts.of(texts)
            encoded = pa.array(self._word_ids(words.spellings()), pa.large_binary())
            data, offsets = unpack_bytes(encoded.take(words.codes))
            offsets = offsets[words.offsets]
        else:
            encoded = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.large_binary()
            )
            data, offsets = unpack_bytes(encoded)
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            byte_offsets = (
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            encoded += [
                data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
            ]
        return encoded
