import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.forums import generate_edge_case_tables, write_forum_tables
from threadmood.session import configure_session

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce planning and compilation overhead, which dominates across thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def odd_forum(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small forum dataset with nulls, duplicates, ties and orphaned rows."""
    return write_forum_tables(
        tmp_path_factory.mktemp("odd-forum"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_forum(sample_tables: str) -> str:
    """Return the path to a forum dataset with enough hand labels to train a model."""
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def large_forum(sample_tables: str) -> str:
    """Return the path to a forum dataset with more than 10,000 labelled examples."""
    return os.path.join(sample_tables, "sf0.1")
