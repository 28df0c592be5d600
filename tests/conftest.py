"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from homeledger.runtime import BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from homeledger.session import build_session
from tests.awkward_data import make_edge_case_tables
from tests.support import append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the task and broadcast limits so small tables exercise the large-table code paths."""
    configure({TASK_ROWS_CONF: 25, BROADCAST_BYTES_CONF: 64})


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request):
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path):
    """Return a function that appends rows to a per-test data directory and returns its path."""
    return lambda name="data", **tables: append_rows(tmp_path / name, **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")
