"""Fixtures for the shared Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimfold.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with 1,500 labelled policies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with 15,000 labelled policies, enough for the learners to find the signal."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(medium_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy of the medium tables with hot keys, many nulls, duplicates and unusual model names."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(medium_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config values for one test; unset them on teardown."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_slices(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
