"""Fixtures for the Spark session and the tables used to check each job against its brute-force reference."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gableworks.session import build_session
from tests.naive.city import City
from tests.naive.town import Town
from tests.odd_rows import add_edge_case_rows

SMALLEST_SCALE_FACTOR = "sf0.001"
# At the smallest scale factor, the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=SMALLEST_SCALE_FACTOR,
        help="the sample in TEST_DATA_DIR to test on",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    java_options = (
        FAST_STARTUP_JVM_OPTIONS
        if request.config.getoption("tables", SMALLEST_SCALE_FACTOR)
        == SMALLEST_SCALE_FACTOR
        else ""
    )
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{java_options} -XX:+UseParallelGC -Dderby.system.home={tmp_dir}",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory):
    """Return a directory of sample input tables with hand-written edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    add_edge_case_rows(
        samples / request.config.getoption("tables", SMALLEST_SCALE_FACTOR), tables_dir
    )
    return str(tables_dir)


@pytest.fixture(scope="session")
def town(data_dir):
    return Town(data_dir)


@pytest.fixture(scope="session")
def city(data_dir):
    return City(data_dir)
