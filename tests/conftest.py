"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flowlens.session import create_session
from tests.awkward import make_edge_case_tables
from tests.parallel import ProcessPool
from tests.tables import write_input_tables


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.register(ProcessPool(config))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that mimics large inputs by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def setting(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return a session and data directory: ``spark`` with sample data, then ``strained_spark`` with edge-case data."""
    session_fixture = "spark" if request.param == "sample" else "strained_spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_dir"
    )
