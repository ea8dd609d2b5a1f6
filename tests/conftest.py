"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session with task retries. Its time zone observes DST, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    """Dataset with about 3,000 transactions."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with about 30,000 transactions, including enough fraud cases to train models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case dataset with hot keys, ties, boundary values and malformed records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
