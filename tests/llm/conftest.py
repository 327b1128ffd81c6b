"""Corpus fixtures for the text operator tests."""

import pytest
from pyspark.sql import SparkSession

from halfstar.sources.dataset import Dataset
from tests.llm.corpora import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """An edge-case corpus with nulls, duplicates, unusual text and conflicting column names."""
    return Dataset(spark, write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus")))


@pytest.fixture(scope="session")
def empty_corpus(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """A corpus in which every table is empty."""
    return Dataset(spark, write_corpus(tmp_path_factory.mktemp("empty_corpus")))


@pytest.fixture(params=["medium", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> Dataset:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_broadcast(
    shuffling: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """A session that treats every table that scales with the corpus as too large to broadcast."""
    monkeypatch.setattr("halfstar.llm.corpus.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("halfstar.llm.line_dedup.MAX_BROADCAST_FILTER_BYTES", -1)
    monkeypatch.setattr("halfstar.llm.substring_dedup.MAX_BROADCAST_AUTOMATA_BYTES", -1)
    monkeypatch.setattr("halfstar.llm.components.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("halfstar.operators.joins.MAX_BROADCAST_ROWS", -1)
    return shuffling
