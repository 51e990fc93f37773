import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimloom.llm.pieces import read_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
