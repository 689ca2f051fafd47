"""Session fixtures shared by the tests."""

import os
import sys

import pytest

os.environ["TRIPZONE_AS_OF"] = "2025-12-10"   # the test tables hold trips until then
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from frames import DuckCache, make_spark


@pytest.fixture(scope="session")
def spark():
    s = make_spark()
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    return DuckCache()
