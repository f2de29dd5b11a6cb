import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, with_clashing_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Documents with nulls in every column, empty/long texts, duplicate rows/ids, extra columns."""
    return with_clashing_columns(make_docs_df(spark, EDGE_CASE_DOCS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return make_docs_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(shop_dir) -> str:
    """Data directory with 1,000 documents, plus labels, pages and conversations."""
    return shop_dir
