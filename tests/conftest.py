"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tapeloom.session import build_session
from tapeloom.streaming.store import StreamStore

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    # Whole-stage codegen takes longer to compile than to run on a few rows. The query tests re-enable it.
    "spark.sql.codegen.wholeStage": "false",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> StreamStore:
    return StreamStore(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
