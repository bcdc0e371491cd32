"""Parse a SentencePiece BPE model into lookup arrays."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Sentinel for an out-of-vocabulary character, or a pair that is never adjacent in any piece.
NO_PIECE = -1
# Sentinel for two characters that do not form a piece but are adjacent within a longer one.
NEIGHBOURS = -2

# SentencePiece protobuf constants: field numbers, piece types and the BPE model type.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


class PieceModel:
    """Vocabulary and merge tables from a model file. Models that are not lossless are rejected."""

    def __init__(self, content: bytes) -> None:
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(_fields(dict(fields)[f])) for f in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        texts = [piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        _require_lossless_bpe(trainer, normalizer, kinds)

        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self.unknown_id = kinds.index(_UNKNOWN)
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.surfaces = pa.array(map(_surface_bytes, texts, kinds), pa.large_binary())

        vocab = {text: id_ for id_, text in enumerate(texts) if kinds[id_] == _NORMAL}
        self.character_ids = np.full(0x110000, NO_PIECE, np.int32)
        for text in filter(lambda text: len(text) == 1, vocab):
            self.character_ids[ord(text)] = vocab[text]
        self.merges = {
            (vocab[text[:split]], vocab[text[split:]]): id_
            for text, id_ in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        bigrams = (
            (vocab[a], vocab[b]) for text in vocab for a, b in zip(text, text[1:])
        )
        self.pairs = PairTable(dict.fromkeys(bigrams, NEIGHBOURS) | self.merges)

        # Higher scores merge first. The last two ranks are for NEIGHBOURS and NO_PIECE.
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        self.no_rank = len(pieces)
        self.ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], [self.no_rank] * 2
        )


class PairTable:
    """A linear-probing hash table from piece id pairs to integers, with vectorized lookups."""

    _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, entries: Mapping[tuple[int, int], int]) -> None:
        self._bits = (16 * len(entries)).bit_length() + 1
        self._keys = np.zeros(len(entries) + 1, np.int64)
        self._keys[1:] = self._key(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        self._values = np.array([NO_PIECE, *entries.values()], np.int32)
        # Slots hold an entry index, or 0 if empty. Trailing padding avoids wraparound when probing.
        self._slots = np.zeros((1 << self._bits) + len(self._keys), np.int32)
        for entry, slot in enumerate(self._home(self._keys[1:]).tolist(), 1):
            while self._slots[slot]:
                slot += 1
            self._slots[slot] = entry

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``NO_PIECE`` if the pair is missing."""
        keys = self._key(left, right)
        slots = self._home(keys)
        entries = self._slots.take(slots)
        collisions = np.flatnonzero((entries > 0) & (self._keys.take(entries) != keys))
        while len(collisions):
            slots[collisions] += 1
            probed = entries[collisions] = self._slots[slots[collisions]]
            collisions = collisions[
                (probed > 0) & (self._keys[probed] != keys[collisions])
            ]
        return self._values.take(entries)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) + right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * self._MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: UNKNOWN_TEXT, _CONTROL: ""}[kind].encode()


def _require_lossless_bpe(trainer: dict, normalizer: dict, kinds: list[int]) -> None:
    requirements = {
        "is of the BPE type": trainer.get(_MODEL_TYPE) == _BPE,
        "falls back on bytes": kinds.count(_BYTE) == 256,
        "has no user-defined or unused pieces": set(kinds)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "does not normalise characters": not normalizer.get(_CHARACTER_MAP),
        "keeps repeated spaces": not normalizer.get(_SQUEEZE_SPACES, True),
        "marks spaces": normalizer.get(_ESCAPE_SPACES, True),
        "puts spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"Lossless merge dropout needs a model that {' and '.join(unmet)}."
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + size]
            position += size
