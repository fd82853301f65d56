"""Shared fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import SALT
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("tillroll-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def salt_in_environment():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("PII_SALT", SALT)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset, which has 20,000 feed rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output directory path that does not exist yet and needs escaping in a URI."""
    return str(tmp_path / "out put")
