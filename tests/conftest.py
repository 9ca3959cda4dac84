"""Shared fixtures for the Spark session and sample tables."""

import pytest

from featureline.operators.slicing import MIN_SLICE_ROWS_SETTING
from featureline.session import build_session
from tests.odd_tables import write_empty_copy, write_edge_case_copy
from tests.support import sample_data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "featureline-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return write_edge_case_copy(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["whole groups", "sliced groups"])
def slicing(request, spark):
    """Run a test twice: with default settings, and with even small groups treated as skewed."""
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: "1"} if request.param == "sliced groups" else {}
    ):
        yield
