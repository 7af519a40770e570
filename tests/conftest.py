import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import frame, write_tables
from tripflow import schema
from tripflow.operators.prepare import canonical_trips


@pytest.fixture(scope="session")
def spark():
    """Yield a SparkSession in a time zone with DST, to expose time-zone-dependent behaviour."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest shared dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the largest shared dataset, used for accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def zones(spark):
    return frame(spark, awkward.ZONES, schema.ZONES)


@pytest.fixture(scope="session")
def make_trips(spark):
    """Return a factory that builds a canonical trips DataFrame from ``support.make_trip`` rows."""
    return lambda rows: canonical_trips(frame(spark, rows, schema.TRIPS))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
