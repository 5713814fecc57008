"""Spark settings that exercise multi-batch processing and shuffle joins with only a few hundred rows."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture(autouse=True, scope="module")
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and disable automatic broadcast joins."""
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf):
        yield
