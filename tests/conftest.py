"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from addrforge import build_session
from addrforge.sources.jdbc import JdbcTable
from tests import awkward
from tests.support import rows_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Tests generate a lot of short-lived code, so full JIT optimisation is not worth the cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("addrforge-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Provide a function that returns a query's result rows for a data directory.

    A small query leaves most cores idle, so all ``query`` and ``data_dir`` combinations used by the
    module's selected tests are submitted up front and run concurrently.
    """

    def run_query(query, path):
        return rows_of(query(spark, path))

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["query"], request.getfixturevalue(params["data_dir"]))
        for params in test_params
    ]
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(run_query, *case) for case in cases}
    yield lambda query, path: futures[query, path].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def scattered(settings):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def tiny_partitions(settings):
    """Disable AQE coalescing so small tables are written as several key ranges, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def database(spark, tmp_path):
    """Return a JDBC table in an embedded, in-memory Derby database (bundled with Spark)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcTable(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "codes", connections=3
    )
