"""Shared fixtures: one local Spark session, the sample data folders and a DuckDB twin."""

from __future__ import annotations

import os
import tempfile

import pytest

from mempulse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="mempulse-test-")
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")
