"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from table_views import data_dir
from textmill.session import recommended_conf


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="textmill-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("textmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(data_dir(), "sf0.001")
