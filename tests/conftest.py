from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.builders import MicroBatchSource, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig) -> Iterator[SparkSession]:
    # Use a non-UTC time zone with a DST change in the test data's week. It must not affect results.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.executorEnv.PYTHONPATH", str(pytestconfig.rootpath))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def recorded_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return recorded_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return recorded_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return recorded_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables, except for `job_settings`, which jobs need to start."""
    settings = make_edge_case_tables()["job_settings"]
    return write_tables(tmp_path_factory.mktemp("empty"), job_settings=settings)


@pytest.fixture
def inbox(tmp_path) -> MicroBatchSource:
    return MicroBatchSource(tmp_path / "inbox")
