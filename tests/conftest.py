"""Shared fixtures for the Spark session and input directories."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import large_data_paths, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # The suite runs thousands of tiny jobs, so codegen and per-job overhead dominate runtime.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Provide sample tables with default settings, then edge-case tables on large-data code paths."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes the given tables to a new input directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )
