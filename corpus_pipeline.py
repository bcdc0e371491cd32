"""Build packed training sequences from raw documents: classify, filter, deduplicate, pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last only filter rows, leaving values and
schema unchanged. Null text is treated as empty, a null id or language alone does not cause a row
to be dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from forecourt.llm.cli import main
from forecourt.llm.jaccard_join import JaccardJoin, SimilarityConfig
from forecourt.llm.quality_classifier import score_quality
from forecourt.llm.quality_rules import apply_quality_rules, learn_references
from forecourt.llm.queries import (
    build_packing_manifest,
    build_quality_model,
    read_corpus_table,
)
from forecourt.workspace import write_scratch_table

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)


def keep_accepted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir`` labels; a no-op without labels."""
    scored_df = score_quality(
        _wrap_rows_in_struct(docs), build_quality_model(docs, sf_dir)
    )
    return scored_df.filter(col("predicted") == 1).select("row.*")


def keep_like_a_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are short, repetitive or match no language profile from ``docs``."""
    evaluated_df = apply_quality_rules(
        _wrap_rows_in_struct(docs), learn_references(docs)
    )
    return evaluated_df.filter("quality.kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per cluster."""
    return JaccardJoin(docs, NEAR_DUPLICATE_SIMILARITY).one_per_component()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences and return one row per chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_accepted),
    ("quality_rules", keep_like_a_language),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that operators cannot overwrite the input columns."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    main(jobs=[run])
