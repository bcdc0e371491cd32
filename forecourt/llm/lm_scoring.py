"""Score document likelihood with a hidden Markov language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. The hidden states emit
symbols. Frequent tokens get a dedicated symbol. All other tokens are hashed into spelling classes
by their first and last bytes, and receive ``(count + 1) / weight`` of their class's probability
mass. One unit of each class's weight is reserved for unseen tokens.

This keeps the model size fixed, while the full token counts stay in a table that grows with the
corpus. Counts for the most frequent tokens are broadcast, which also keeps hot keys out of the join
that looks up the remaining counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from forecourt.llm.hidden_markov import SYMBOL_DTYPE, baum_welch, unpack_symbols
from forecourt.llm.sampling import most_frequent
from forecourt.llm.tasks import (
    BATCH_BYTES,
    to_binary_array,
    unpack_bytes,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    slice_batches,
    select_texts,
)
from forecourt.llm.words import TokenizedTexts, mix64
from forecourt.workspace import write_scratch_table

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

_MAX_BROADCAST_TOKEN_LENGTH = 64
_MAX_PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class ModelConfig:
    """Model and training settings. ``broadcast_tokens`` caps the size of the broadcast lexicon."""

    states: int = 12
    iterations: int = 6
    own_symbols: int = 8192
    min_count_of_own_symbol: int = 5
    spelling_classes: int = 2048
    broadcast_tokens: int = 200_000


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent tokens and their counts. The first ``own`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own: int
    spelling_classes: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> DataFrame:
    """Train on rows where ``held_out`` is not true, then score the full ``text`` of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one
    smoothing), ``score`` (log10 probability under the HMM) and the HMM's per-token ``perplexity``.

    A null or empty text contains only the end token. Duplicate rows and rows with a null ``doc_id``
    are scored and used for training like any other row. With no training rows, all tokens are
    unknown. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    if config.own_symbols + config.spelling_classes > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(f"A model has at most {np.iinfo(SYMBOL_DTYPE).max} symbols.")
    sc = docs.sparkSession.sparkContext
    texts = select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))

    counts_df, vocab_size = write_scratch_table(
        _token_counts(texts.filter(~col("held_out")), config.spelling_classes),
        "token-counts",
    )
    lexicon = _build_lexicon(counts_df, config)
    weights, train_tokens = _symbol_weights(counts_df, lexicon)
    encoded_df, _ = write_scratch_table(
        _encode(texts, sc.broadcast(lexicon)), "sequences"
    )

    train_df = encoded_df.filter(~col("held_out"))
    model_bc = sc.broadcast(
        baum_welch(train_df, weights, config.states, config.iterations, seed)
    )
    log_weights = np.log10(weights)

    def score_batch(batch: pa.RecordBatch) -> dict:
        symbols, offsets = unpack_symbols(batch["symbols"])
        log_likelihoods = model_bc.value.log10_likelihoods(symbols, offsets)
        log_unit = log_likelihoods - np.add.reduceat(log_weights[symbols], offsets[:-1])
        return {"row": batch["row"], "log_unit": log_unit}

    sequences_df = encoded_df.select("row", "symbols")
    schema = "row long, log_unit double"
    unit_scores_df = map_slices(
        sequences_df, score_batch, schema, "symbols", BATCH_BYTES
    )
    rare_stats_df = (
        encoded_df.select("row", explode("rare_tokens").alias("token"))
        .join(counts_df.select("token", "count"), "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    # Both scores include a factor of count + 1 for each token.
    log_counts = col("log_frequent") + coalesce("log_rare", lit(0.0))
    log_total = float(np.log10(train_tokens + vocab_size + 1))
    return (
        encoded_df.join(unit_scores_df, "row")
        .join(rare_stats_df, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_unit")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return TokenizedTexts(
        distinct=pa.concat_arrays(
            [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
        ),
        codes=np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        offsets=words.offsets + np.arange(len(words.offsets)),
    )


def _spelling_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each token into a spelling class by its first two and last two bytes."""
    data, offsets = unpack_bytes(tokens)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    ends = offsets[1:]
    key = np.zeros(len(tokens), np.uint64)
    for pos in (starts, starts + 1, ends - 2, ends - 1):
        key = (
            key << np.uint64(8)
            | data[np.where((starts <= pos) & (pos < ends), pos, -1)]
        )
    return (mix64(key) % np.uint64(n_classes)).astype(np.int32)


def _token_counts(texts: DataFrame, n_classes: int) -> DataFrame:
    """Return ``token``, ``spelling`` and ``count``, aggregating map-side before the shuffle."""

    def merge_counts(pending: list[pa.Table]) -> dict:
        sums = (
            pa.concat_tables(pending)
            .group_by("token", False)
            .aggregate([("count", "sum")])
        )
        spelling = _spelling_classes(sums["token"].combine_chunks(), n_classes)
        return {
            "token": sums["token"],
            "spelling": spelling,
            "count": sums["count_sum"],
        }

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending: list[pa.Table] = []
        for batch in slice_batches(batches):
            tokens = _tokenize(batch["text"])
            pending.append(
                pa.table({"token": tokens.distinct, "count": np.bincount(tokens.codes)})
            )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    df = map_partitions(
        texts.select("text"), count_tokens, "token string, spelling int, count long"
    )
    return df.groupBy("token", "spelling").agg(F.sum("count").alias("count"))


def _build_lexicon(counts_df: DataFrame, config: ModelConfig) -> _Lexicon:
    short_tokens_df = counts_df.filter(
        octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    top_tokens = most_frequent(
        short_tokens_df.select("token", "count"), config.broadcast_tokens
    )
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    counts = top_tokens["count"].to_numpy()
    n_own = min(
        config.own_symbols, int((counts >= config.min_count_of_own_symbol).sum())
    )
    return _Lexicon(
        top_tokens["token"].combine_chunks(), counts, n_own, config.spelling_classes
    )


def _symbol_weights(counts_df: DataFrame, lexicon: _Lexicon) -> tuple[np.ndarray, int]:
    """Return the sum of ``count + 1`` over each symbol's tokens, and the training token count."""
    class_stats = (
        counts_df.groupBy("spelling").agg(F.sum("count"), count("*")).collect()
    )
    weights = np.ones(lexicon.spelling_classes)
    for spelling, n_occurrences, n_distinct in class_stats:
        weights[spelling] += n_occurrences + n_distinct
    own_weights = lexicon.counts[: lexicon.own] + 1
    own_classes = _spelling_classes(
        lexicon.tokens[: lexicon.own], lexicon.spelling_classes
    )
    weights -= np.bincount(own_classes, own_weights, len(weights))
    return np.concatenate([own_weights, weights]), sum(row[1] for row in class_stats)


def _encode(texts: DataFrame, lexicon_bc: Broadcast[_Lexicon]) -> DataFrame:
    """Encode each text as symbols, frequent-token totals and rare tokens, keyed by ``row``."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        lexicon = lexicon_bc.value
        tokens = _tokenize(batch["text"])
        matches = pc.index_in(tokens.distinct, lexicon.tokens)
        indices = matches.fill_null(len(lexicon.tokens)).to_numpy()
        counts = np.append(lexicon.counts, 0)[indices]
        class_symbols = lexicon.own + _spelling_classes(
            tokens.distinct, lexicon.spelling_classes
        )
        symbols = np.where(indices < lexicon.own, indices, class_symbols).astype(
            SYMBOL_DTYPE
        )
        is_rare = (counts == 0)[tokens.codes]
        n_rare = tokens.sum_per_text(is_rare)
        rare = tokens.distinct.take(tokens.codes[is_rare])
        return {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": tokens.counts,
            "n_frequent": tokens.counts - n_rare,
            "log_frequent": tokens.sum_per_text(np.log10(counts + 1)[tokens.codes]),
            "symbols": to_binary_array(symbols[tokens.codes], tokens.offsets),
            "rare_tokens": pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare),
        }

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_frequent double, "
        "symbols binary, rare_tokens array<string>"
    )
    return map_slices(texts, encode_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )
