"""Scratch space in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchledger.sources.files import TemporaryFolder
from touchledger.sources.tables import is_small

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchledger-"))
    return sc.getCheckpointDir()


@cache
def _get_run_folder(spark: SparkSession, checkpoint_dir: str) -> TemporaryFolder:
    return TemporaryFolder(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. Its data is deleted when the current scope or the application ends."""
    folder = _scope.get() or _get_run_folder(spark, _get_checkpoint_dir(spark))
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and delete it on exit, so long-running jobs do not accumulate scratch data."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, truncating its lineage.

    Unlike an RDD checkpoint, the copy gives the optimizer accurate size statistics and supports column
    pruning.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless its inputs are small."""
    return df if is_small(df) else materialize(df)
