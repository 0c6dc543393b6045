"""Shared fixtures: one local Spark session and the sample releases.

The folder holding the sample releases (sf0.001, sf0.01, sf0.1 and the
small ``odd`` release with nulls and repeats) is named by the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from carelens.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def release(name: str) -> str:
    path = os.path.join(data_dir(), name)
    if not os.path.isdir(path):
        pytest.skip(f"sample release {name} is not available")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="carelens-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
