"""Fixtures for a local Spark session, the sample tables and a temporary folder per test."""

import os

import pytest

from firmrisk.sources.storage import Location
from tests.support import local_session


def sample_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "sf0.1"])
def growing_data_dir(request):
    return sample_tables(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))
