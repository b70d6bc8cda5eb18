"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from segmenta.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="segmenta-tests", shuffle_partitions=4,
                            **{"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="segmenta-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables_01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="segmenta-test-")
