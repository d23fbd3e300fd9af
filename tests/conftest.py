"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from linernotes.session import build_session
from tests import awkward
from tests.support import LARGE_SCALE_CONFIG, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "linernotes-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request):
    """Run a test with the default limits, then with the lowered ``LARGE_SCALE_CONFIG`` limits."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
