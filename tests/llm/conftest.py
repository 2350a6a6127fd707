"""Shared DataFrame fixtures for the corpus operator tests."""

import pytest

from ladderbook.llm.queries import read_table
from ladderbook.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")
