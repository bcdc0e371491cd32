"""Tests that quality rules compute exact counts, keep prose in any language and reject junk."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import queries, queries_sql
from forecourt.llm.quality_rules import (
    DistanceThreshold,
    apply_quality_rules,
    jensen_shannon_distance,
    learn_references,
)
from tests.llm.corpus import (
    FUNCTION_WORDS,
    make_documents_df,
    junk,
    generate_text,
    run_sql,
    read_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in text or ""),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def evaluate_quality(spark, rows, references, **thresholds) -> list[dict]:
    result_df = apply_quality_rules(
        make_documents_df(spark, rows), references, **thresholds
    )
    return collect_dicts(result_df.select("doc_id", "quality.*"))


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang)
        for lang in FUNCTION_WORDS
        for n in range(30)
    ]
    rows += [(n, junk(n), "en") for n in range(2)] + [(0, None, "en"), (0, " ", "mute")]
    rows += [(0, generate_text(0), None)]
    return learn_references(make_documents_df(spark, rows), common_words=12)


def test_counts_match_reference_for_edge_case_long_and_boundary_rows(spark):
    words = [f"w{n}" for n in range(60)]
    boundary_cases = [words[:49], words[:50], words + words[:20], words + words[:21]]
    texts = [
        generate_text(1, 150_000),
        "x " * 20_000,
        *map(junk, range(4)),
        *map(" ".join, boundary_cases),
    ]
    rows = with_edge_case_rows(texts)
    results = evaluate_quality(spark, rows, references=[])
    expected = [reference_counts(*row) for row in rows]
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in results], expected
    )
    assert all(row["kept"] != row["base_failed"] for row in results)


def test_jensen_shannon_distance_matches_hand_computed_values(spark):
    histograms_df = spark.sql(
        "VALUES array(3, 0), array(0, 7), array(1, 1), array(0, 0)"
    ).toDF("col")
    result_df = histograms_df.select(
        jensen_shannon_distance(col("col"), lit([1.0, 0.0]))
    )
    assert_same_rows(
        result_df, [(0.0,), (1.0,), (math.sqrt(1.5 - 0.75 * math.log2(3)),), (None,)]
    )


def test_references_contain_function_words_per_language(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    for reference in references:
        assert set(reference.common_words) < set(FUNCTION_WORDS[reference.lang])
        assert sum(reference.word_shares) == pytest.approx(1)
        assert sum(reference.character_shares[:3]) > 0.99


def test_keeps_prose_with_any_language_label_and_rejects_junk(spark, references):
    sizes = (50, 80, 200, 5_000)
    labels = ("en", "de", None, "xx")
    clean_rows = [
        (1, generate_text(50 + n, sizes[n % 4], "de"), labels[n // 4])
        for n in range(16)
    ]
    results = evaluate_quality(
        spark, clean_rows + [(0, junk(n), "en") for n in range(10, 18)], references
    )
    assert all(row["kept"] == bool(row["doc_id"]) for row in results)
    assert {row["nearest_lang"] for row in results if row["kept"]} == {"de"}


@pytest.mark.parametrize("separator", [" | ", " • ", ", ", " "])
def test_rejects_short_word_lists_when_one_language_has_none_in_training(
    spark, separator
):
    def make_word_list(seed: int, size: int, lang: str) -> str:
        # Synthetic junk: the long words of a generated text, joined by the separator.
        long_words = [
            word
            for word in generate_text(seed, 4 * size, lang).split()
            if len(word) > 5
        ]
        return " ".join(separator.join(long_words).split()[:size])

    cases = [(size, lang) for lang in FUNCTION_WORDS for size in range(50, 301, 10)]
    clean_rows = [(1, generate_text(size, size, lang), lang) for size, lang in cases]
    list_rows = [(0, make_word_list(size, size, lang), lang) for size, lang in cases]
    results = evaluate_quality(
        spark,
        clean_rows + list_rows,
        learn_references(make_documents_df(spark, clean_rows + list_rows[:3])),
    )
    confusion_matrix = Counter((row["doc_id"], row["kept"]) for row in results)
    assert confusion_matrix == {(1, True): len(clean_rows), (0, False): len(list_rows)}


def test_separators_are_binned_separately_from_common_words(spark):
    (reference,) = learn_references(
        make_documents_df(spark, [(1, "a | a | ----- b 7 longer", "en")]), 2
    )
    assert reference.common_words == ["a", "7"]
    assert reference.word_shares == [2 / 8, 1 / 8, 3 / 8, 2 / 8]


@pytest.mark.parametrize("kind", range(4))
def test_near_duplicates_do_not_dominate_reference(spark, kind):
    clean_rows = [
        (1, generate_text(n, 400 + 9 * n, lang), lang)
        for lang in FUNCTION_WORDS
        for n in range(40)
    ]
    junk_rows = [(0, junk(kind, 1_000).replace(" ", "  ", n), "en") for n in range(60)]
    results = evaluate_quality(
        spark,
        clean_rows + junk_rows,
        learn_references(make_documents_df(spark, clean_rows + junk_rows)),
    )
    confusion_matrix = Counter((row["doc_id"], row["kept"]) for row in results)
    assert confusion_matrix == {(1, True): len(clean_rows), (0, False): len(junk_rows)}


def to_cyrillic(text: str) -> str:
    """Simulate another language by lowercasing the text and mapping a-z to Cyrillic letters."""
    return text.lower().translate({ord("a") + n: 0x430 + n for n in range(26)})


@pytest.mark.parametrize("unlabelled_english", [0, 200])
def test_keeps_languages_with_only_unlabelled_documents(spark, unlabelled_english):
    clean_rows = [(1, generate_text(n, 300 + 9 * n), "en") for n in range(60)]
    clean_rows += [
        (1, generate_text(100 + n, 300 + n), None) for n in range(unlabelled_english)
    ]
    clean_rows += [(1, generate_text(n, 300 + 90 * n, "de"), None) for n in range(5)]
    clean_rows += [(1, to_cyrillic(generate_text(n, 400)), None) for n in range(4)]
    junk_rows = [(0, junk(n), None) for n in range(8)]
    results = evaluate_quality(
        spark,
        clean_rows + junk_rows,
        learn_references(make_documents_df(spark, clean_rows + junk_rows)),
    )
    confusion_matrix = Counter((row["doc_id"], row["kept"]) for row in results)
    assert confusion_matrix == {(1, True): len(clean_rows), (0, False): len(junk_rows)}


def test_unlabelled_junk_does_not_create_language_reference(spark):
    rows = [(1, generate_text(n, 300 + 9 * n), "en") for n in range(40)]
    rows += [(0, junk(n), None) for n in range(12)]
    rows += [(0, "tags " + junk(2 + 4 * n).replace(" | ", " "), None) for n in range(9)]
    assert [
        reference.lang for reference in learn_references(make_documents_df(spark, rows))
    ] == ["en"]


def test_distance_threshold_is_skipped_below_min_length(spark, references):
    rows = [
        (size, " ".join(f"word{chr(0x4E00 + n)}" for n in range(size)))
        for size in (99, 100)
    ]
    results = evaluate_quality(
        spark,
        rows,
        references,
        word_limit=DistanceThreshold(0.2, min_length=100, chance=0),
    )
    assert {row["doc_id"]: row["kept"] for row in results} == {99: True, 100: False}


def test_max_languages_limits_reference_count(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 20), f"lang {n}" if n else None) for n in range(9)]
    )
    assert [r.lang for r in learn_references(docs_df, max_languages=3)] == [
        "lang 1",
        "lang 2",
        None,
    ]
    assert (
        learn_references(make_documents_df(spark, []))
        == evaluate_quality(spark, [], [])
        == []
    )


def test_rules_run_in_jvm_without_shuffle(spark, references, capsys):
    apply_quality_rules(make_documents_df(spark, [(1, "a")]), references).filter(
        "quality.kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_query_matches_sql_and_agrees_with_labels(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir).select(*BASE_COLUMNS, "kept")
    rows = collect_tuples(result_df)
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = run_sql(queries_sql.BASE_QUALITY_COUNTS, documents=docs_df)
    assert_same_rows([row[:-1] for row in rows], expected.to_pylist())

    labels = dict(read_columns(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row[0]), row[-1]) for row in rows if not row[-2]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
