"""Shared fixtures: one local Spark session and the folder holding sf0.001, sf0.01, sf0.1."""

from __future__ import annotations

import os
import tempfile

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "encore-tests", shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="encore-test-")
