"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_data_dir
from touchledger import build_session

# On tiny inputs, the optimizing JIT compiler, large memory pages and per-partition shuffle files only add overhead.
SMALL_INPUT_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session in a time zone with DST. Results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **SMALL_INPUT_CONF,
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which contains about 26,000 realistic touchpoints."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with the edge-case tables, each split into three files."""
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(params=["odd", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test on both the edge-case and sample datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Run the test with the query plans for skewed keys and large tables."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["as small", "as if huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run the test twice: with the query plans for small data, and with those for skewed keys and large tables."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as if huge" else {}):
        yield
