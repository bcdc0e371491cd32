"""Read tokenizer files on the driver, broadcast them, and load them once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, Generic, TypeVar

import xxhash
from pyspark.sql import SparkSession

Loaded = TypeVar("Loaded")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenizer used by BPE vocabularies with an end-of-word suffix. It keeps only the regex
# matches, which never contain whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_PRE_TOKENIZERS = [
    _WORD_SPLIT,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_vocabulary_cache: dict[tuple[Callable, str], Any] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(directory, name)


class SharedVocabulary(Generic[Loaded]):
    """Broadcast a fixed-size tokenizer file so that executors do not need it on local disk."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], Loaded]
    ):
        content = Path(path).read_bytes()
        self._content = spark.sparkContext.broadcast(content)
        self._load = loader
        self._digest = xxhash.xxh3_128_hexdigest(content)

    def get(self) -> Loaded:
        """Return the loaded tokenizer.

        Each worker caches the most recent one, so its word cache is reused across tasks.
        """
        key = (self._load, self._digest)
        if key not in _vocabulary_cache:
            _vocabulary_cache.clear()
            _vocabulary_cache[key] = self._load(self._content.value)
        return _vocabulary_cache[key]


def encodes_words_independently(config: dict) -> bool:
    """Return whether encoding each word separately is guaranteed to match encoding the full text."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(token.split() == [token] for token in added_tokens)
    )
