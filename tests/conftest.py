"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from plaudit.runtime.session import build_session
from tests import awkward_data
from tests.brute_force import ReferenceArchive

DEFAULT_DATA_SETS = ("awkward",)


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        help="Check the queries on this folder of TEST_DATA_DIR, or on 'awkward'. Repeatable.",
    )
    parser.addoption("--spark-conf", action="append", default=[], metavar="KEY=VALUE")


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-set") or DEFAULT_DATA_SETS
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        # A large, half-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    spark_conf.update(
        pair.split("=", 1) for pair in request.config.getoption("--spark-conf")
    )
    # Use three cores and retry failed tasks once.
    session = build_session("plaudit-tests", "local[3,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(overrides):
            for key, value in overrides.items():
                previous_value = spark.conf.get(key, None)
                if previous_value is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as at scale."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the data sets")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.make_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return os.path.join(request.getfixturevalue("data_root"), request.param)


@pytest.fixture(scope="session")
def archive(data_dir):
    """Load the data directory into the pure-Python reference implementation."""
    return ReferenceArchive(data_dir)
