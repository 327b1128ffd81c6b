"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from halfstar.session import local_session
from halfstar.sources.dataset import Dataset
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session with a large UTC offset, to expose any dependence on the session time zone."""
    session = local_session(
        settings={
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Tests run thousands of tiny stages, where the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shuffling(spark: SparkSession) -> SparkSession:
    """A session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small(spark: SparkSession) -> Dataset:
    """The sample dataset with 6,000 ratings."""
    return Dataset(spark, _get_test_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark: SparkSession) -> Dataset:
    """The sample dataset with 60,000 ratings."""
    return Dataset(spark, _get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A small edge-case dataset with nulls, duplicates, hot keys and unusual text."""
    return Dataset(spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A dataset in which every table is empty."""
    return Dataset(spark, write_empty_tables(tmp_path_factory.mktemp("empty")))


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"Set TEST_DATA_DIR to the folder that holds {name}",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
