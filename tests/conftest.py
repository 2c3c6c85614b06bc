"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rooftree.session import start_session
from rooftree.sources.schemas import SCHEMAS
from rooftree.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.tables import INPUT_TABLES, write_parquet_file


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving to expose jobs whose dates depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def make_dir(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that builds a data directory from rows per table. Omitted input tables are written empty."""

    def create_data_dir(**tables: Sequence[Sequence]) -> str:
        directory = tmp_path_factory.mktemp("tables")
        for name in INPUT_TABLES:
            write_parquet_file(
                directory / f"{name}.parquet", tables.pop(name, []), SCHEMAS[name]
            )
        assert not tables, f"unknown tables: {sorted(tables)}"
        return str(directory)

    return create_data_dir


@pytest.fixture(scope="session")
def awkward_dir(make_dir) -> str:
    return make_dir(**generate_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(make_dir) -> str:
    return make_dir()


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "out")
