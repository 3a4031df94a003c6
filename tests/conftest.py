import os

import pytest

from chandlery.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_source_tables

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Return the path to a generated dataset with enough sales to train models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write small source tables with a high proportion of edge-case values."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Write an empty version of every source table."""
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(spark, tmp_path_factory):
    """Return a factory that creates a source directory from rows keyed by table name."""
    return lambda **rows_by_table: write_source_tables(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
