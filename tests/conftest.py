"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from driftline.session import build_session
from tests.market import write_market_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Thousands of tiny Spark jobs run faster without the optimising JIT compiler and verbose query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("driftline tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_market_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_market_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def folder(tmp_path):
    """Return a function that builds a named path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
