"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from starwright.runtime.session import get_or_create_session
from tests.support.awkward_tables import write_edge_case_tables


def get_test_data_dir(scale_factor: str) -> str:
    """Return the test data folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_or_create_session(
        "starwright tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest generated dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path of a dataset large enough for estimates to differ from exact results."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return the path of an edge-case dataset with nulls, duplicates, ties and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(tmp_path):
    """Return a warehouse root path that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
