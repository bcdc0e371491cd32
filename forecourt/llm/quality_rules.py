"""Quality rules that compare document histograms with per-language reference distributions.

Each text has two histograms: one of character classes, and one of words, with a bin for each of a
language's common words, one for separators (words with no letter or digit) and one for the rest.
Low-quality text is far from every language in at least one histogram, measured by Jensen-Shannon
distance (base 2, so from 0 to 1). Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode_outer,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    map_from_arrays,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.functions.columns import with_pushdown_barrier
from forecourt.llm.tasks import sanitize_text
from forecourt.workspace import write_scratch_table

SYMBOLS = "[#*$%&|<>]"
# Classes of non-whitespace characters; unmatched characters fall into a final "other" class.
# Caseless letters count as lower case.
CHARACTER_CLASSES = {
    "lower_case": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "upper_case": r"[\p{Lu}\p{Lt}]",
    "stops_and_commas": "[.,;:'\"()-]",
    "symbols": SYMBOLS,
    "exclamations": "[!?]",
    "digits": r"\p{N}",
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Bins in the merged word histogram: common words, separators and other words.
_WORD_KINDS = 3

# A near-duplicate cluster is large once it reaches this share of a language's rows.
LARGE_CLUSTER_SHARE = 0.05
_LENGTH_BANDS_PER_DOUBLING = 4
# Round shares so they do not depend on floating-point summation order across tasks.
_SHARE_DIGITS = 9
# Sentinel keys for two totals aggregated with the word counts; neither can be a real word.
_ALL_WORDS, _SEPARATORS = "", " "


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference character and word distributions, each ending with an "other" bin.

    ``word_shares`` is ordered as common words, separators, then other words.
    """

    lang: str | None
    character_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance allowed for a histogram of at least ``min_length`` items.

    Sampling noise inflates the distance of short texts, since a sample's squared distance grows
    with the number of bins per item. The squared threshold rises by ``chance`` times that ratio.
    """

    distance: float
    min_length: int
    chance: float

    def exceeded(self, distance: Column, length: Column, bins: Column) -> Column:
        max_squared = self.distance**2 + self.chance * bins / greatest(length, lit(1))
        return (
            (length >= self.min_length) & (distance * distance > max_squared)
        ).eqNullSafe(True)


# Character classes occur in runs (e.g. a long number), so their shares have more sampling noise.
CHARACTER_THRESHOLD = DistanceThreshold(distance=0.18, min_length=100, chance=4.0)
WORD_THRESHOLD = DistanceThreshold(distance=0.28, min_length=50, chance=0.3)

_REFERENCES_SCHEMA = (
    "array<struct<lang: string, character_shares: array<double>, common_words: array<string>, "
    "word_shares: array<double>>>"
)


def learn_references(
    docs: DataFrame,
    common_words: int = 24,
    max_word_length: int = 4,
    max_languages: int = 32,
) -> list[LanguageReference]:
    """Learn one reference per ``lang`` from the full ``text`` of all rows.

    Common words are the most frequent short words, which are topic-independent; ties are broken by
    sort order. Character shares are averaged as square roots for robustness to a minority of
    low-quality texts. To bound the result size, languages outside the top ``max_languages``, or
    with under 0.1% of the rows, are pooled into one extra reference. Each large cluster of exact
    and near duplicates is weighted as a single document so it cannot dominate its language. Texts
    without words contribute nothing, and a corpus without words yields no references.

    Rows with a null language mix several languages and would skew the pooled reference, so they are
    included in it only if they are the largest group. Regardless of their share, any prose among
    them that matches no reference yields up to ``max_languages`` more, also with a null ``lang``.
    """

    def fit_references(texts: DataFrame) -> list[LanguageReference]:
        texts = texts.withColumn(
            "weight", _document_weight(_find_large_clusters(texts))
        )
        char_shares = _character_shares(texts)
        word_stats = _common_words(texts, common_words, max_word_length)
        return [
            LanguageReference(name, char_shares[name], *word_stats[name])
            for name in sorted(char_shares, key=lambda name: (name is None, name))
        ]

    lang = col("lang").cast("string")
    lang_counts = (
        docs.groupBy(lang.alias("lang")).count().orderBy(desc("count"), "lang")
    )
    top_counts = dict(lang_counts.take(max_languages))
    major_langs = [
        name
        for name, n_rows in top_counts.items()
        if 1000 * n_rows >= sum(top_counts.values())
    ]
    labelled = (
        docs if next(iter(top_counts), None) is None else docs.filter(lang.isNotNull())
    )
    references = fit_references(
        labelled.select(
            when(lang.isin(major_langs), lang).alias("lang"), sanitize_text()
        )
    )
    unlabelled = docs.filter(lang.isNull()).select(lang.alias("lang"), sanitize_text())
    return references + _discover_unlabelled_languages(
        unlabelled, references, fit_references, max_languages
    )


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    character_limit: DistanceThreshold = CHARACTER_THRESHOLD,
    word_limit: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add a ``quality`` struct column computed from each row's full ``text``, without a shuffle.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated trigram),
    ``base_failed`` (under 50 words, or over half of them repeated), ``nearest_lang`` with its
    ``character_distance`` and ``word_distance``, and ``kept``. A text is kept if it passes the base
    rules and is within both thresholds of some reference; the row's own ``lang`` is ignored.
    The word threshold must also hold with all common words merged into one bin: sampling noise
    explains which common words a short text contains, but not their complete absence.

    Null or empty text has zero counts and null distances, and is rejected. With no references, only
    the base rules apply. Distance ties go to the first reference. Duplicate rows are preserved,
    empty input gives empty output, and an existing ``quality`` column is overwritten.
    """

    def build_quality_struct(
        text: Column, words: Column, char_counts: Column, n_repeated: Column
    ) -> Column:
        n_words = size(words).cast("long")
        word_chars = _array_sum(char_counts)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        return _bind_once(
            _match_nearest_reference(
                references, words, char_counts, character_limit, word_limit
            ),
            lambda nearest: struct(
                n_words.alias("n_words"),
                word_chars.alias("word_chars"),
                char_counts[list(CHARACTER_CLASSES).index("symbols")]
                .cast("long")
                .alias("n_symbols"),
                _count_duplicate_lines(text).alias("n_dup_lines"),
                n_repeated.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & ~nearest["too_far"].eqNullSafe(True)).alias("kept"),
                nearest["lang"].alias("nearest_lang"),
                nearest["characters"].alias("character_distance"),
                nearest["words"].alias("word_distance"),
            ),
        )

    def evaluate_text(text: Column, words: Column) -> Column:
        metrics = struct(
            _character_counts(text).alias("classes"),
            _count_repeated_words(words).alias("repeated"),
        )
        return _bind_once(
            metrics, lambda m: build_quality_struct(text, words, m.classes, m.repeated)
        )

    quality = _bind_once(
        sanitize_text(),
        lambda text: _bind_once(_split_words(text), lambda w: evaluate_text(text, w)),
    )
    return docs.withColumn("quality", with_pushdown_barrier(quality))


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance between arrays of counts and shares, or null if the counts sum to 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(counts: Column, total: Column) -> Column:
        observed = transform(counts, lambda count: count / total)
        terms = zip_with(
            observed, shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
        )
        divergence = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        return when(total > 0, sqrt(greatest(divergence, lit(0.0))))

    return _bind_once(
        counts,
        lambda c: _bind_once(_array_sum(c), lambda total: compute_distance(c, total)),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def _replace_whitespace(text: Column, replacement: str) -> Column:
    """Replace whitespace other than spaces. Five literal replacements are faster than one regex."""
    for character in "\t\n\v\f\r":
        text = replace(text, lit(character), lit(replacement))
    return text


def _split_words(text: Column) -> Column:
    return array_remove(split(_replace_whitespace(text, " "), " "), "")


def _character_counts(text: Column) -> Column:
    """Count characters per class, stripping each in turn so only the first scans the full text."""

    def remaining_lengths(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(F.length(remaining), lit(0))
        stripped = regexp_replace(remaining, f"{patterns[0]}+", "")
        return concat(
            array(F.length(remaining)),
            _bind_once(stripped, lambda s: remaining_lengths(s, patterns[1:])),
        )

    n_bins = len(CHARACTER_CLASSES) + 1
    patterns = list(CHARACTER_CLASSES.values())
    non_whitespace = _replace_whitespace(replace(text, lit(" ")), "")
    lengths = _bind_once(
        non_whitespace, lambda chars: remaining_lengths(chars, patterns)
    )
    return _bind_once(
        lengths, lambda n: array(*(n[i] - n[i + 1] for i in range(n_bins)))
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _bind_once(lines, lambda xs: size(xs) - size(array_distinct(xs))).cast(
        "long"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting trigram hashes is cheap and leaves few candidates, which are then compared by text.
    """
    n_trigrams = size(words) - 2

    def find_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def equals_neighbour(items: Column, item: Column, i: Column) -> Column:
            return (key(item) == key(get(items, i - 1))) | (
                key(item) == key(get(items, i + 1))
            )

        return _bind_once(
            sorted_items,
            lambda xs: F.filter(xs, lambda x, i: equals_neighbour(xs, x, i)),
        )

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, words[start + 1], words[start + 2])
        return shiftleft(trigram_hash.cast("long"), 32) + start

    def resolve_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    packed_hashes = sort_array(
        transform(F.slice(words, 1, n_trigrams), pack_hash_and_start)
    )
    candidates = find_duplicates(packed_hashes, lambda packed: shiftright(packed, 32))
    duplicates = find_duplicates(
        sort_array(transform(candidates, resolve_trigram)), lambda t: t["run"]
    )
    positions = flatten(transform(duplicates, lambda t: sequence(t.start, t.start + 2)))
    return (
        when(n_trigrams > 1, size(array_distinct(positions))).otherwise(0).cast("long")
    )


def _match_nearest_reference(
    references: Sequence[LanguageReference],
    words: Column,
    char_counts: Column,
    character_limit: DistanceThreshold,
    word_limit: DistanceThreshold,
) -> Column:
    """Return the comparison with the nearest reference, preferring those within the thresholds."""

    def compare_to_reference(stats: Column, reference: Column, index: Column) -> Column:
        common_counts = transform(
            reference.common_words, lambda w: coalesce(stats.tally[w], lit(0))
        )
        known_counts = array_append(common_counts, stats.separators)
        histogram = _bind_once(
            known_counts,
            lambda n: array_append(n, (size(words) - _array_sum(n)).cast("int")),
        )
        distances = _bind_once(
            histogram,
            lambda n: array(
                jensen_shannon_distance(char_counts, reference.character_shares),
                jensen_shannon_distance(n, reference.word_shares),
                jensen_shannon_distance(
                    _merge_common_word_bins(n),
                    _merge_common_word_bins(reference.word_shares),
                ),
            ),
        )
        return _bind_once(
            distances,
            lambda d: struct(
                (
                    character_limit.exceeded(
                        d[0], _array_sum(char_counts), size(char_counts)
                    )
                    | word_limit.exceeded(
                        d[1], size(words), size(reference.word_shares)
                    )
                    | word_limit.exceeded(d[2], size(words), lit(_WORD_KINDS))
                ).alias("too_far"),
                (d[0] + d[1]).alias("sum"),
                index.alias("place"),
                when(size(words) > 0, reference.lang).alias("lang"),
                d[0].alias("characters"),
                d[1].alias("words"),
            ),
        )

    reference_array = from_json(
        lit(json.dumps(list(map(asdict, references)))), _REFERENCES_SCHEMA
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    word_stats = struct(
        _bind_once(
            F.filter(words, lambda word: word.isin(vocabulary)), _word_count_map
        ).alias("tally"),
        size(F.filter(words, _is_separator)).alias("separators"),
    )
    return _bind_once(
        word_stats,
        lambda stats: array_min(
            transform(reference_array, lambda r, i: compare_to_reference(stats, r, i))
        ),
    )


def _is_separator(word: Column) -> Column:
    return word.rlike(r"\A[^\p{L}\p{N}]++\z")


def _merge_common_word_bins(histogram: Column) -> Column:
    """Merge all common-word bins of a word histogram into one."""
    common_bins = F.slice(histogram, 1, size(histogram) - 2)
    zero = 0 * histogram[0]
    return array_prepend(
        F.slice(histogram, -2, 2), aggregate(common_bins, zero, lambda acc, x: acc + x)
    )


def _word_count_map(words: Column) -> Column:
    """Map each word to its count. Intended for arrays with few distinct words."""

    def count_word(word: Column) -> Column:
        return size(words) - size(array_remove(words, word))

    distinct_words = array_distinct(words)
    return _bind_once(
        distinct_words, lambda keys: map_from_arrays(keys, transform(keys, count_word))
    )


def _discover_unlabelled_languages(
    texts: DataFrame,
    known_references: list[LanguageReference],
    fit_references: Callable[[DataFrame], list[LanguageReference]],
    max_languages: int,
) -> list[LanguageReference]:
    """Learn references for unlabelled prose that matches none of ``known_references``.

    Each iteration separates one language by selecting the remaining texts that contain their most
    frequent short word. The final iteration pools all remaining texts.
    """
    discovered = []
    if texts.isEmpty():
        return discovered
    for steps_left in reversed(range(max_languages)):
        texts, n_rows = write_scratch_table(
            _unmatched_prose(texts, known_references + discovered), "unmatched"
        )
        seed_words = fit_references(texts)[0].common_words[:1] if n_rows else None
        if not seed_words:
            break
        is_selected = (
            array_contains(_split_words(col("text")), seed_words[0])
            if steps_left
            else lit(True)
        )
        discovered += filter(
            _distinguishes_prose_from_lists, fit_references(texts.filter(is_selected))
        )
        texts = texts.filter(~is_selected)
    return discovered


def _unmatched_prose(
    texts: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Return texts that match a language's character distribution but fail on word distance.

    Texts must pass the base rules, which are the only filter when there are no references.
    """
    quality = col("quality")
    characters_match = quality.character_distance <= CHARACTER_THRESHOLD.distance
    is_unmatched = (~quality.kept & characters_match) if references else lit(True)
    evaluated = apply_quality_rules(texts, references)
    return evaluated.filter(~quality.base_failed & is_unmatched).drop("quality")


def _distinguishes_prose_from_lists(reference: LanguageReference) -> bool:
    """Return whether a text lacking the reference's common words exceeds the word threshold."""
    other_share = 1 - sum(reference.word_shares[:-2])
    kl_term = (
        other_share * math.log2(2 * other_share / (1 + other_share))
        if other_share > 0
        else 0.0
    )
    return (
        1 - other_share + kl_term + math.log2(2 / (1 + other_share))
    ) / 2 > WORD_THRESHOLD.distance**2


def _near_duplicate_key() -> Column:
    """Hash language, length bucket and min and max word into a key most near duplicates share."""

    def build_key(words: Column) -> Column:
        length_bucket = floor(_LENGTH_BANDS_PER_DOUBLING * log2(size(words)))
        return xxhash64("lang", length_bucket, array_min(words), array_max(words))

    return _bind_once(_split_words(col("text")), build_key)


def _find_large_clusters(texts: DataFrame) -> dict[int, int]:
    """Map the key of each large near-duplicate cluster to its size.

    A language has at most ``1 / LARGE_CLUSTER_SHARE`` such clusters.
    """
    min_size = lit(None)
    for lang, n_rows in texts.groupBy("lang").count().collect():
        min_size = when(
            col("lang").eqNullSafe(lang), max(2, LARGE_CLUSTER_SHARE * n_rows)
        ).otherwise(min_size)
    cluster_sizes = texts.groupBy("lang", _near_duplicate_key().alias("family")).count()
    return dict(cluster_sizes.filter(col("count") >= min_size).drop("lang").collect())


def _document_weight(cluster_sizes: Mapping[int, int]) -> Column:
    """Return a document's weight: 1 / cluster size if it is in a large cluster, otherwise 1."""
    if not cluster_sizes:
        return lit(1.0)
    size_map = from_json(lit(json.dumps(cluster_sizes)), "map<string, long>")
    return with_pushdown_barrier(
        1 / coalesce(size_map[_near_duplicate_key().cast("string")], lit(1))
    )


def _normalize_to_shares(values: Sequence[float]) -> list[float]:
    return [round(value / sum(values), _SHARE_DIGITS) for value in values]


def _character_shares(texts: DataFrame) -> dict[str | None, list[float]]:
    with_counts = texts.withColumn(
        "n", with_pushdown_barrier(_character_counts(col("text")))
    )
    counts = [col("n")[i].cast("long") for i in range(len(CHARACTER_CLASSES) + 1)]
    total = sum(counts)
    sqrt_sums = [F.sum(col("weight") * sqrt(count / total)) for count in counts]
    return {
        lang: _normalize_to_shares([sqrt_sum**2 for sqrt_sum in sums])
        for lang, *sums in with_counts.filter(total > 0)
        .groupBy("lang")
        .agg(*sqrt_sums)
        .collect()
    }


def _common_words(
    texts: DataFrame, top_k: int, max_word_length: int
) -> dict[str | None, tuple]:
    """Return each language's ``top_k`` most frequent short words and its word distribution."""
    word = col("word")
    words = (
        texts.withColumn("words", _split_words(col("text")))
        .withColumns({"all": size("words"), "words": array_append("words", _ALL_WORDS)})
        .select("lang", "weight", "all", explode_outer("words").alias("word"))
        .withColumn("word", when(_is_separator(word), _SEPARATORS).otherwise(word))
    )
    occurrences = when(word == _ALL_WORDS, col("all")).otherwise(1)
    totals_first = word.isin(_ALL_WORDS, _SEPARATORS).desc()
    rank_window = Window.partitionBy("lang").orderBy(
        totals_first, F.round("count", 3).desc(), "word"
    )
    top_words = (
        words.filter(F.length("word") <= max_word_length)
        .groupBy("lang", "word")
        .agg(F.sum(col("weight") * occurrences).alias("count"))
        .filter(col("count") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k + 2)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "count"))))
    )
    stats_by_lang = {}
    for lang, rows in top_words.collect():
        counts = {row["word"]: row["count"] for row in rows}
        total = counts.pop(_ALL_WORDS)
        separator_count = counts.pop(_SEPARATORS, 0.0)
        common_words = list(counts)[:top_k]
        known_counts = [*map(counts.get, common_words), separator_count]
        stats_by_lang[lang] = common_words, _normalize_to_shares(
            [*known_counts, max(0.0, total - sum(known_counts))]
        )
    return stats_by_lang
