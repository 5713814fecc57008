"""Exactly-once streaming writes to a store, with helpers for applying micro-batches to stored tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchledger.functions.columns import Expression, column_map, aliased_columns
from touchledger.operators.skew import join_on
from touchledger.sources.scratch import scratch_scope
from touchledger.sources.store import Store
from touchledger.sources.tables import create_local_df, stream_table
from touchledger.sources.warehouse import Publication, Warehouse, job_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger. The stream stops once caught up, unless ``every`` is an interval such as '1 minute'."""

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()


class StreamJob:
    """A streaming job that reads tables from a data directory and checkpoints inside its output store."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        trigger: Pace,
        warehouse: Warehouse | str | None,
    ):
        self._open_store = partial(job_store, spark, store_dir, warehouse)
        self._spark = spark
        self._data_dir = data_dir
        self._pace = trigger

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return stream_table(
            self._spark, self._data_dir, table, self._pace.files_per_batch
        )

    def run(
        self,
        publication: Publication,
        stream: DataFrame,
        apply_batch: Callable[[Store, DataFrame], object],
        output_mode: str = "append",
    ) -> DataFrame:
        """Apply each micro-batch in one transaction, and return the ``publication`` table when the stream stops.

        The batch ID is committed with its writes, so a batch that Spark replays after a restart is skipped. If a
        warehouse is configured, it publishes the table after every batch.
        """
        store = self._open_store(publication)
        output_table = publication.table
        last_batch_key = f"last batch of {publication.table}"

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= store.notes.get(last_batch_key, -1):
                # Stateful operators only commit their state once the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(self._spark), store.transaction():
                apply_batch(store, batch)
                store.notes[last_batch_key] = batch_id
            log.info("Applied batch %d to %s.", batch_id, output_table)
            store.compact()

        trigger = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        query = writer.start(
            checkpointLocation=f"{store.path}/_checkpoints/{output_table}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if output_table not in store:
            # No input files have arrived yet, so apply an empty batch to create the tables.
            with scratch_scope(self._spark), store.transaction():
                apply_batch(store, create_local_df(self._spark, [], stream.schema))
        return store.read(output_table).selectExpr(*publication.columns or ["*"])


def append_unseen(
    store: Store,
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Deduplicate ``df``, then append and return the rows whose key is not already in the table.

    Rows with the same key must be exact duplicates. They then share a ``date_column`` value, so stored files for
    other dates are skipped. The batch's distinct dates are collected to the driver.
    """
    new_rows = df.distinct()
    if table in store:
        batch_dates = [
            row[date_column] for row in df.select(date_column).distinct().collect()
        ]
        existing_keys = (
            store.read(table)
            .where(col(date_column).isin(batch_dates))
            .select(*key_columns)
        )
        new_rows = join_on(
            new_rows, existing_keys, key_columns, "left_anti", null_safe=True
        )
    return store.append(table, new_rows).rows


@dataclass(frozen=True)
class RunningTotals:
    """A small hourly or daily aggregate table. Each batch updates ``sums``, from which ``figures`` are derived."""

    table: str
    key: tuple[str, ...]
    sums: dict[str, Expression]
    figures: dict[str, Expression]

    def add(self, store: Store, increments: DataFrame) -> None:
        """Merge the increments into the stored totals, upserting only the affected rows."""
        combined = increments.selectExpr(*self.key, *self.sums, "true AS is_changed")
        if self.table in store:
            combined = combined.union(
                store.read(self.table).selectExpr(*self.key, *self.sums, "false")
            )
        totals = combined.groupBy(*self.key).agg(
            *aliased_columns(**self.sums, is_changed="any(is_changed)")
        )
        changed_totals = (
            totals.where("is_changed")
            .drop("is_changed")
            .withColumns(column_map(**self.figures))
        )
        store.upsert(self.table, changed_totals, self.key)
