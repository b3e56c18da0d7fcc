"""Shared fixtures for the Spark session, store and test snapshots."""

import os
from contextlib import chdir

import pytest

from postlens.session import get_spark_session
from postlens.sources.store import Store
from tests.snapshots import write_edge_case_snapshot, write_snapshot

# Tests run many short queries, so JVM startup time matters more than peak throughput.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _JVM_OPTIONS)
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual time zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("session")):
        session = get_spark_session(options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_snapshot():
    return _get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot():
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_snapshot():
    return _get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


def _get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
