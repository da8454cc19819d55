"""Fixtures for the shared Spark session and the sample data folders."""

import os
from pathlib import Path

import pytest

from lotledger.session import build_session
from tests.helpers import LARGE_TABLE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = build_session(
        "lotledger-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(folder)


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Return the edge-case data folder (extra nulls and duplicates), falling back to sf0.01."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.is_dir() else data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield
