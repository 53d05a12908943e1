"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from motefield.session import (
    HOT_GROUP_ROWS,
    TASK_GROUP_ROWS,
    build_session,
    temporary_settings,
)
from motefield.workspace import CHECKPOINT_DIR_KEY
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session that exposes dependencies on the session time zone or on worker packages.

    It uses a time zone far from UTC and starts in an empty directory so Python workers cannot import the library.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Create a fresh data directory for the test."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def crowded(spark) -> Iterator[None]:
    """Lower the skew thresholds so that any group of more than 40 rows is too large for one task."""
    with temporary_settings(spark, {HOT_GROUP_ROWS: "40", TASK_GROUP_ROWS: "40"}):
        yield


@pytest.fixture(params=["ordinary", "crowded"])
def either_plan(request) -> None:
    """Run a test with both the default plan and the plan for skewed groups."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")
