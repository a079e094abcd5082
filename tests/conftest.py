"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from milepost.session import BROADCAST_ROWS, MIN_SLICE_ROWS, build_session
from milepost.storage.location import Location
from milepost.streaming.job import HDFS_STATE_STORE
from tests import awkward_fleet
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On small inputs, writing checksum files takes longer than processing the data.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # The RocksDB state store does not work with RawLocalFileSystem.
        "spark.sql.streaming.stateStore.providerClass": HDFS_STATE_STORE,
        # As on a cluster, Python workers must run without importing the package.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Split even tiny inputs into slices, so that every test exercises slice boundaries.
        MIN_SLICE_ROWS: "3",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def home(spark, tmp_path):
    return Location(spark, str(tmp_path / "home"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, setting):
    """Run a test with the default broadcast threshold, then with lookup broadcasting disabled."""
    if request.param == "shuffled":
        setting(BROADCAST_ROWS, 0)


@pytest.fixture(scope="session")
def recorded():
    """Return a function that maps a scale factor to its recorded dataset directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture(scope="session")
def small_dir(recorded):
    return recorded("0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.build_tables()
    )


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    """Run a test on both the synthetic edge-case dataset and the small recorded dataset."""
    return request.getfixturevalue(request.param)
