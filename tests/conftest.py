"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from tillpoint.session import get_session

    session = get_session("local[8]", 8, {"spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillpoint-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir.parent / "odd") if not (data_dir / "odd").exists() else str(data_dir / "odd")
