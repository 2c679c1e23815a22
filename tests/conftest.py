"""Shared Spark session and catalog fixtures."""

import os

import pytest

from reeldex.session import get_session
from tests import small_catalog
from tests.odd_catalog import EdgeCaseCatalog
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to catch time zone dependencies."""
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic generated catalog."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a small catalog of edge cases and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseCatalog(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a catalog of empty tables and return its path."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    originals = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory) -> str:
    """Write a six-film catalog, small enough to compute expected values by hand, and return its path."""
    return write_tables(tmp_path_factory.mktemp("small"), **small_catalog.TABLES)
