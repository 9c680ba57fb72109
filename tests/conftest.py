"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("subflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
