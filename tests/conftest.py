"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketsquare.session import ROWS_PER_TASK_CONF_KEY, build_session, changed_settings
from tests.awkward_data import write_edge_case_tables, write_empty_tables


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run the slow tests that repeat every query",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        slow_items = [item for item in items if item.get_closest_marker("thorough")]
        config.hook.pytest_deselected(items=slow_items)
        items[:] = [item for item in items if item not in slow_items]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A time zone with daylight saving exposes any step that treats a wall-clock time as an instant.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(
        "marketsquare-tests", "local[*]", settings | {"spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_tasks(spark):
    """Lower the hot-key threshold to a few dozen rows and disable AQE coalescing of small shuffle partitions."""
    settings = {
        ROWS_PER_TASK_CONF_KEY: "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, data_root, tmp_path_factory) -> str:
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_data(data_root, tmp_path_factory) -> str:
    return write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
