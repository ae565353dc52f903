"""Shared fixtures for the Spark session, test datasets and empty lakes."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from farehouse.lake import Lake
from farehouse.session import build_session
from tests.compare import create_duckdb_connection
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a shared local SparkSession tuned for many short jobs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("farehouse tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def zone_with_clock_changes(spark: SparkSession) -> None:
    """Run all tests in a time zone with DST, since no result may depend on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the small source dataset (about 4,000 trips)."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path to a dataset with 10x the trips, for estimation and model tests."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic tables with nulls, duplicates, boundary values and one hot trip key."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_dir", "larger_data_dir"])
def either_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the synthetic edge-case dataset and the larger source dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection over the tables in `data_dir`."""
    return create_duckdb_connection(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))
