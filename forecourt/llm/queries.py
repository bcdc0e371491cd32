"""Queries that run each corpus operator on a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, xxhash64

from forecourt.llm.additive_model import AdditiveModel
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.jaccard_join import JaccardJoin, SimilarityConfig
from forecourt.llm.lm_scoring import score_documents
from forecourt.llm.merge_dropout import decode_piece_ids, encode_with_dropout
from forecourt.llm.packing import pack_best_fit
from forecourt.llm.permutation_index import PermutationIndex
from forecourt.llm.quality_classifier import score_quality, train_quality_model
from forecourt.llm.quality_rules import apply_quality_rules, learn_references
from forecourt.llm.sampling import is_in_fold
from forecourt.llm.tasks import repartition_if_small
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.token_ids import tokenize_and_chunk
from forecourt.llm.vocabularies import tokenizer_path
from forecourt.llm.warc import read_warc, write_warc
from forecourt.sources.tables import table_path
from forecourt.workspace import new_workspace_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 2048
NUM_NEIGHBOURS = 20
QUERY_SPACING = 20
MERGE_DROPOUT = 0.1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing site boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on 6/7 of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=is_in_fold(7, 2)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or chunk of a long one, a position in a 4,096-token sequence."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 2,048 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest language and keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, learn_references(docs)).select(
        "doc_id", "quality.*"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_SPACING == 0)
    return PermutationIndex.of(embeddings).search(query_vectors, NUM_NEIGHBOURS)


def sentencepiece_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that it decodes losslessly."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_path = tokenizer_path(PIECE_MODEL)
    decoded_text = decode_piece_ids(spark, col("piece_ids"), model_path)
    return encode_with_dropout(docs, model_path, MERGE_DROPOUT).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        (xxhash64(decoded_text) == col("text_hash")).alias("lossless"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-trigram Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, SimilarityConfig(shingle_words=3, percent=90)).components()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive in the shared workspace and read the records back."""
    archive_dir = new_workspace_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, build_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the classifier on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_in_fold(3, 1)))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack ``docs``, replacing each chunk's token IDs with a checksum."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    chunks = tokenize_and_chunk(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    with_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(with_checksums, SEQUENCE_TOKENS)
