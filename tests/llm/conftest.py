from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from forecourt.llm.queries import WORD_TOKENIZER
from forecourt.llm.vocabularies import tokenizer_path
from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Reduce the shared session's shuffle partitions; most tables here have a few hundred rows."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
