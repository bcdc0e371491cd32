"""Tests for the helpers that bound memory use in tasks and on the driver."""

from __future__ import annotations

import pyarrow as pa
import pytest

from forecourt.llm import tasks
from forecourt.llm.sampling import most_frequent
from forecourt.llm.words import TokenizedTexts
from forecourt.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tests.support import settings


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = ["x" * size for size in (0, 3, 3, 3, 50, 0, 1, 9, 0)]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist()
        for part in tasks.slice_batches([batch[:0], batch], size=8)
    ]
    assert sum(slices, []) == texts
    assert all(part and len("".join(part[:-1])) < 8 for part in slices)


def test_tokenization_splits_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts])[1:])
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    actual = [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]
    assert actual == list(map(words_of, texts))


@pytest.mark.parametrize(
    ("max_rows", "head"), [(0, []), (2, [9]), (4, [5, 5, 9]), (5, None)]
)
def test_most_frequent_respects_max_rows_without_splitting_ties(spark, max_rows, head):
    counts = spark.sql("VALUES 1, 1, 5, 5, 9").toDF("count")
    actual = sorted(most_frequent(counts, max_rows)["count"].to_pylist())
    assert actual == ([1, 1, 5, 5, 9] if head is None else head)


def test_repartitions_only_small_tables(spark, sample_dir, monkeypatch):
    docs = spark.read.parquet(table_path(sample_dir, "documents"))
    monkeypatch.setattr(tasks, "_LEAST_BYTES_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    assert tasks.repartition_if_small(docs).rdd.getNumPartitions() == cores
    monkeypatch.setattr(tasks, "_WELL_SPLIT_BYTES_PER_CORE", 1)
    assert tasks.repartition_if_small(docs) is docs


def test_prepare_tasks_preserves_configured_batch_size(spark):
    with settings(spark, {tasks.BATCH_BYTES_SETTING: "12345"}):
        tasks.prepare_tasks(spark)
        assert spark.conf.get(tasks.BATCH_BYTES_SETTING) == "12345"
