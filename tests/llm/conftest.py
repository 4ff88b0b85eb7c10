"""Shared corpus fixtures for the LLM tests."""

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return a session and data directory for the sample, edge-case (broadcasts disabled) or empty corpus."""
    session_fixture = "strained_spark" if request.param == "odd_corpus" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        request.param
    )
