"""Small test corpora. All text, including the low-quality and corrupted samples, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.sources.tables import table_path

FUNCTION_WORDS = {
    "en": "the of and to in a is that for it with as was on be by".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem ein".split(),
}
SYLLABLES = {
    "en": "th er on an re ing ly st".split(),
    "de": "sch ung ei keit ver äu ch tz".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "word",
    "Two words",
    "two  WORDS\n",
    "  three\twords\vhere  ",
    "a a a a a a a",
    "no break em\u0085next\x1cfile line",
    "nul\x00byte ﻿mark �",
    "ÀÉÎ İstanbul ΟΔΟΣ ẞ ǅ Café ́alone",
    "日本語のテキスト 한국어 한 🚗👨‍👩‍👧 \U0001e290",
    "it's I'LL don't ''s 12,345.6 ²½ #$%&*|<> a|b",
    "<|endoftext|>x<|startoftext|><|endoftext|> <|ENDOFTEXT|> <s></s><unk><0x41>",
    "line\nline\n\n \n \nline\r\nline",
    "low▁mark ▁",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row node key count score quality length words token host paths digest shard id vector _carried"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix pseudo-words with the language's function words."""
    rng, tokens = random.Random(seed), []
    for i in range(words):
        if rng.random() < 0.4:
            word = FUNCTION_WORDS[lang][int(16 * rng.random() ** 2)]
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(3, 4)))
        word = word.capitalize() if i % 12 == 0 else word
        tokens.append(word + (".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "))
    return "".join(tokens).strip()


def junk(seed: int, words: int = 200) -> str:
    """Generate low-quality text with one of four defects, selected by ``seed``."""
    clean_words = generate_text(seed, words).split()
    return [
        " ".join(word + "#$%&"[len(word) % 4] * 3 for word in clean_words),
        " ".join(word.upper() + "!!" for word in clean_words),
        " | ".join(
            word for word in generate_text(seed, 3 * words).split() if len(word) > 5
        ),
        " ".join(word for word in clean_words[:4] for _ in range(words // 4)),
    ][seed % 4]


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows, plus edge cases, a duplicate of the first row and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1]), (None, None)]


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame of up to two partitions, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clutter"))
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) tuples; ``lang`` defaults to null."""
    return make_df_with_conflicting_columns(
        spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


def make_pages_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.from_arrow(table.toArrow()).create(name)
        return conn.sql(sql).to_arrow_table()
