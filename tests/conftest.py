"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from covermap.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a job over a full test dataset")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="covermap-test-")
    session = build_session(
        "local[*]",
        app_name="covermap-tests",
        shuffle_partitions=8,
        extra={
            "spark.ui.showConsoleProgress": "false",
            "spark.covermap.outputDir": os.path.join(out, "output"),
            "spark.checkpoint.dir": os.path.join(out, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="covermap-case-")
