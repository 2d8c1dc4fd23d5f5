"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest
from shelfcast.runtime.session import build_session, session_settings
from tests import awkward_data
from tests.helpers import NON_UTC_CONF, NO_BROADCAST_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfcast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """A data folder with about 10,000 sales."""
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A data folder with about 100,000 sales, enough to evaluate models and estimates."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A data folder with a few thousand synthetic rows covering edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write(folder, awkward_data.build_tables())
    return str(folder)


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, NON_UTC_CONF):
        yield


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
