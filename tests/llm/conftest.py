from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from curbhouse.llm.inputs import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
