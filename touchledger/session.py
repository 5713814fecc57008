"""Spark session setup, library configuration, and concurrent execution of actions."""

from __future__ import annotations

import contextvars
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HEAVY_KEY_ROWS = "spark.touchledger.heavyKeyRows"
SMALL_GRAPH_EDGES = "spark.touchledger.smallGraphEdges"
SMALL_TABLE_BYTES = "spark.touchledger.smallTableBytes"
TASK_INPUT_BYTES = "spark.touchledger.taskInputBytes"
DEFAULT_LIMITS = {
    HEAVY_KEY_ROWS: 50_000,
    SMALL_GRAPH_EDGES: 1_000_000,
    SMALL_TABLE_BYTES: 16 << 20,
    TASK_INPUT_BYTES: 8 << 20,
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# For each overridden setting: the original session value, followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect results."""
    builder = SparkSession.builder.appName("touchledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_limit(spark: SparkSession, setting: str) -> int:
    """Return the session's value for a ``DEFAULT_LIMITS`` setting. Limits affect query plans, not results."""
    return int(spark.conf.get(setting, str(DEFAULT_LIMITS[setting])))


@contextmanager
def overriding(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a tuning setting. The original is restored even if overrides overlap across threads."""
    with _overrides_lock:
        previous_value = spark.conf.get(setting, None)
        spark.conf.set(setting, str(value))
        values = _overrides.setdefault((spark, setting), [previous_value])
        values.append(str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(str(value), 1)]
            if len(values) == 1:
                del _overrides[spark, setting]
            if values[-1] is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, values[-1])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Returns their results in input order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(contextvars.copy_context().run, target)
            for target in thread_targets
        ]
    return [future.result() for future in futures]
