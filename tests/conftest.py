"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001 / sf0.01 / sf0.1 tables comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path


@pytest.fixture(scope="session")
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="fundlake-tests-")


@pytest.fixture(scope="session")
def spark(work_dir):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fundlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the configured shared folder; only a session without one gets ours.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(work_dir, "checkpoints"))
    yield session
    session.stop()
