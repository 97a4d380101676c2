"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.cluster import SESSION_SETTINGS
from tallyhouse.queries.catalog import get_queries
from tests.awkward import write_edge_case_tables
from tests.support import collect_rows

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose code that treats wall-clock times as instants.
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of landed tables with realistic sample data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_queries(spark, request):
    """Yield a function that submits the queries of a module's selected tests to a thread pool."""
    query_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )

    def run_query(name, data_dir):
        return collect_rows(get_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        yield lambda data_dir: {
            name: pool.submit(run_query, name, data_dir) for name in query_names
        }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings, restoring them after the test."""
    original_values = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
