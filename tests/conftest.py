"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.  The session keeps whatever
spark.checkpoint.dir the installation sets; the library picks a private
folder only when none is set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test table sets", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    """The smallest table set."""
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """A small table set rich in nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="thermoload-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("thermoload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
