"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.shop import SourceBuilder
from tests.side_by_side import ParallelCaseRunner
from tests.tables import make_dirty_sources

# The tests run many short jobs, which do not benefit from the optimising JIT compiler.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session whose time zone has a DST change in the data; results must be unaffected."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough(data_dir, tmp_path_factory) -> str:
    """Copy the smallest sample tables, adding nulls, duplicates and one very large order."""
    return make_dirty_sources(f"{data_dir}/sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def shop(tmp_path) -> SourceBuilder:
    """Return a builder that a test can use to populate small source tables."""
    return SourceBuilder(tmp_path / "shop")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def case_runner() -> ParallelCaseRunner:
    return ParallelCaseRunner()


@pytest.fixture
def side_by_side(request, case_runner) -> Callable:
    """``side_by_side(check, name)`` runs ``check(name)`` in parallel with the test's other cases."""
    return partial(case_runner.run, request)
