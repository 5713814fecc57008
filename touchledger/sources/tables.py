"""Read and size input tables. A data directory holds one Parquet file or folder ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.session import (
    SMALL_TABLE_BYTES,
    TASK_INPUT_BYTES,
    overriding,
    get_shuffle_partitions,
    get_size_limit,
)
from touchledger.sources.files import Folder
from touchledger.sources.schemas import TABLES

_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_SCAN_TASKS_PER_CORE = 8
_MAX_SIZED_TASKS = 20_000
_UNKNOWN_BYTES = 2**63 - 1


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files with old modification times."""
    reader = spark.readStream.schema(TABLES[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table)
    # A file stream source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path if Folder(spark, path).exists() else f"{path[:-1]}[{path[-1]}]"
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is below ``SMALL_TABLE_BYTES``.

    Sizes come from Spark's file listing, so no job runs. An input of unknown size is treated as large.
    """
    return _estimate_input_bytes(df) < get_size_limit(
        df.sparkSession, SMALL_TABLE_BYTES
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count for ``df`` that caps each task's input at ``TASK_INPUT_BYTES`` and keeps all cores busy.

    Falls back to the shuffle partition count if the input size is unknown. The result is capped at the larger of
    that count and ``_MAX_SIZED_TASKS``.
    """
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    shuffle_partitions = get_shuffle_partitions(spark)
    if input_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    max_tasks = max(shuffle_partitions, _MAX_SIZED_TASKS)
    return min(
        max(input_bytes // get_size_limit(spark, TASK_INPUT_BYTES) + 1, min_tasks),
        max_tasks,
    )


def get_row_group_bytes(spark: SparkSession) -> int:
    """Return the Parquet row group size for large stored tables. Scans cannot be split below a row group."""
    return get_size_limit(spark, TASK_INPUT_BYTES) // 2


def fine_grained_scan(table: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise scan parallelism to several tasks per core, limited by the row groups in ``table``.

    A table clustered by user stores a heavy user's rows contiguously. With one task per core, a single task would
    read them all and become a straggler.
    """
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        _estimate_input_bytes(table) // get_row_group_bytes(spark),
        _SCAN_TASKS_PER_CORE * num_cores,
    )
    increases_parallelism = num_tasks > int(
        spark.conf.get(_MIN_SCAN_TASKS, None) or num_cores
    )
    return (
        overriding(spark, _MIN_SCAN_TASKS, num_tasks)
        if increases_parallelism
        else nullcontext()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows of parameters or fitted values. Reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
