"""DataFrame helpers shared across operators: checkpointing, deduplication and joining results back to the input."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from touchledger.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the writer must start checking its buffer size at the first row.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, where it survives executor loss, and read it back.

    The upstream shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


def checkpoint_bucketed(
    df: DataFrame, label: str, bucket_col: str, buckets: int
) -> DataFrame:
    """Checkpoint ``df`` as a bucketed table so it can be grouped or joined on ``bucket_col`` without a shuffle.

    Spark reads bucketing metadata only from the catalog, so an external table is registered and dropped once resolved.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, label)
    table_name = f"touchledger_{label}_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.write.bucketBy(buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=path, **_PARQUET_OPTIONS
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up this context's checkpoints on exit. Yields a function that persists a result beyond the context."""
    path = new_scratch_path(spark, label)
    counter = count()
    with scratch_scope(spark):
        yield lambda result: _write_and_reload(result, f"{path}-{next(counter)}")


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a join key."""
    return unhex(sha2(text, 256))


def deduplicate_texts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Checkpoint one row per distinct ``text``, with ``aggregates``, its ``size`` in bytes and a unique ``text_id``.

    Duplicates are combined map-side, so even a text that makes up a third of the table shuffles only one row per task.
    """
    texts = df.groupBy("text").agg(*aggregates)
    columns = {"size": octet_length("text"), "text_id": monotonically_increasing_id()}
    return checkpoint_to_parquet(texts.withColumns(columns), "texts")


def deduplicate_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Apply ``deduplicate_texts`` to documents, adding each text's ``digest`` and lowest document id (``first_id``)."""
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return deduplicate_texts(
        texts, F.min("id").alias("first_id"), digest("text").alias("digest")
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add the given fields of ``struct_expr`` as top-level columns."""
    temp_col = _unique_column_name(df, "_result")
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({field: col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``df`` on ``join_key`` and add the columns returned by ``build_columns``.

    The first column of ``results`` is its key and must be unique. ``build_columns`` receives the remaining columns as
    a struct, which is null for unmatched rows.

    ``results`` must be checkpointed. Both sides of the join are then plain shuffles, which lets adaptive query
    execution split a partition skewed by a heavily duplicated key across many tasks.
    """
    key_col = _unique_column_name(df, "_key")
    result_col = _unique_column_name(df, "_result")
    lookup = results.select(
        col(results.columns[0]).alias(key_col),
        struct(*results.columns[1:]).alias(result_col),
    )
    joined = df.withColumn(key_col, join_key).join(lookup, key_col, "left")
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)
