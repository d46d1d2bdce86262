"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 (and ``odd``) comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from refillwise.session import local_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="refillwise-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return data_dir("odd")
