"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the TEST_DATA_DIR
environment variable. Each test session checkpoints into a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablelens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tablelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_dir) -> str:
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tablelens-run-")
