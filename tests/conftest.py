"""Shared fixtures for the Spark session and the test datasets."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up_tables import write_tables
from tests.support import Tables

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=SYNTHETIC,
        help=f"comma-separated folders under TEST_DATA_DIR, or '{SYNTHETIC}', on which to check the queries",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a small session with one task retry, in a temp directory so that workers cannot import the package."""
    work_dir = tmp_path_factory.mktemp("spark")
    with contextlib.chdir(work_dir):
        session = (
            SparkSession.builder.master("local[3, 2]")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", "3")
            .config("spark.sql.session.timeZone", "Pacific/Auckland")
            .config("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
            .config("spark.python.sql.dataFrameDebugging.enabled", "false")
            .config("spark.checkpoint.dir", str(work_dir / "shared"))
            .getOrCreate()
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    write_tables(data_dir)
    return Tables(data_dir)


def load_provided_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_tables():
    return load_provided_tables("sf0.001")


@pytest.fixture(scope="session")
def tables(request):
    if request.param == SYNTHETIC:
        return request.getfixturevalue("made_up_tables")
    return load_provided_tables(request.param)
