"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tripfunnel.session import (
    MAX_BROADCAST_BYTES_KEY,
    MIN_SLICE_ROWS_KEY,
    TASK_ROWS_KEY,
    session_builder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a daylight saving time zone. Results must not depend on the time zone."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Session that forces the large-table code paths (slicing, salted joins) on small inputs."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "40")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    return session


@pytest.fixture(scope="session")
def sliced(spark) -> SparkSession:
    """Session with a minimum slice size of two rows, so even tiny inputs are split."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "2")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark) -> SparkSession:
    """Session configured like ``cramped``, with a target of about 100 rows per sort task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "100")
    session.conf.set(MIN_SLICE_ROWS_KEY, "40")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Data directory containing the edge-case tables."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"))
