import os

import pytest
from pyspark.sql import SparkSession

from tests.beetles import create_spec_with_exports
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import treated_as_large


@pytest.fixture(scope="session")
def spark():
    """Create a session with default SQL semantics, a time zone that observes DST, and a JVM tuned for short jobs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(small_data_dir, tmp_path_factory):
    return write_edge_case_tables(small_data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data_dir(small_data_dir, tmp_path_factory):
    return write_empty_tables(small_data_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture
def spec(tmp_path):
    return create_spec_with_exports(tmp_path)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "published"
