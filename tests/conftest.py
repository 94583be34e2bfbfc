"""Shared fixtures: one local Spark session, the test-table folder, scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfmark.session import build_session

# The ten-loan library fixture used by the golden and edge-case tests.
pytest_plugins = ["library_fixture"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfmark-tests-")
    session = build_session(
        "local[4]",
        app_name="shelfmark-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
