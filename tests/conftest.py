from __future__ import annotations

import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
