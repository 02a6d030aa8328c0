"""Shared fixtures: a single Spark session, the sample tables, and a fresh lake per test."""

from __future__ import annotations

import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import connect_duckdb, create_input_folder
from waymark.runtime import build_session
from waymark.sources.tables import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST gap in the sample data, to expose time-zone-dependent expressions."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Africa/Cairo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def pytest_generate_tests(metafunc):
    """Parametrize `sample` from `TEST_SAMPLES` if set, otherwise from the test's `samples` marker or 'awkward'."""
    if "sample" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("samples")
        env_samples = os.environ.get("TEST_SAMPLES")
        sample_names = (
            env_samples.split(",")
            if env_samples
            else marker.args if marker else ["awkward"]
        )
        metafunc.parametrize("sample", sample_names, indirect=True)


@pytest.fixture
def sample(request, tmp_path_factory):
    """Return an input directory: generated edge cases for 'awkward', otherwise a subdirectory of `TEST_DATA_DIR`."""
    if request.param == "awkward":
        return create_input_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def duck(sample):
    """Yield a DuckDB connection with the sample tables registered as views."""
    with connect_duckdb(sample) as connection:
        yield connection


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs execute like large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
