"""Shared fixtures, including a local Spark session and the sample tables under TEST_DATA_DIR."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farflung.plans.tours import RoutedQueries
from farflung.settings import Limit
from tests.helpers import write_tables
from tests.odd_tables import write_edge_case_tables

# The tests run many tiny jobs, which these options make about twice as fast.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:InitialHeapSize=3g -XX:MetaspaceSize=512m"
)

_TINY_LIMITS = {Limit.BLOCK_ROWS: 32, Limit.TIER_ROWS: 200, Limit.BROADCAST_BYTES: 120}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the sample data folder. Set TEST_TABLES to select a different folder under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Create a data folder in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Create a data folder with all tables, holding a few edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_limits(spark) -> Iterator:
    """Yield a function that overrides size limits for the duration of one test."""

    def override_limits(limits: dict[Limit, int]) -> None:
        for limit, value in limits.items():
            spark.conf.set(limit.value[0], str(value))

    yield override_limits
    for limit in Limit:
        spark.conf.unset(limit.value[0])


@pytest.fixture(params=["default-limits", "tiny-limits"])
def both_limits(request, set_limits) -> None:
    """Run a test with default and tiny limits. Tiny limits let a few hundred rows exercise large-scale code paths."""
    set_limits(_TINY_LIMITS if request.param == "tiny-limits" else {})


@pytest.fixture
def shuffled_visitors(monkeypatch) -> list[int]:
    """Record the number of replicated query points shuffled in each index search."""
    counts = []
    original_method = RoutedQueries.travellers

    def counting_wrapper(routed_queries: RoutedQueries) -> tuple:
        rows, tasks = original_method(routed_queries)
        counts.append(rows.filter("visitor IS NOT NULL").count())
        return rows, tasks

    monkeypatch.setattr(RoutedQueries, "travellers", counting_wrapper)
    return counts
