"""Incremental feeds that update the raw tables after loading: new touchpoints, order changes and spend restatements.

Each batch is checked against the stored data, so batches are idempotent and can be applied in any order.
A feed migrates a table populated by the CSV load; files loaded later are treated as if they preceded the feed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from touchledger.functions.columns import column_map, aliased_columns
from touchledger.functions.names import normalise_name_sql
from touchledger.models.lineage import Models, ModelSource
from touchledger.operators.skew import join_on, lookup_join
from touchledger.session import run_concurrently
from touchledger.sources.glossary import RAW_DESCRIPTIONS
from touchledger.sources.schemas import RAW_TABLES
from touchledger.sources.scratch import materialize, scratch_scope
from touchledger.sources.store import TableLayout, Store
from touchledger.sources.warehouse import RAW, Publication, Warehouse, job_store

log = logging.getLogger(__name__)

_SOURCE_FILE_COL = "file_name"


@dataclass(frozen=True)
class Feed:
    """An append-only feed for a raw table. Records with the same ``id`` are duplicates and are ingested once."""

    name: str
    table: str
    id: str
    time: str

    @property
    def publication(self) -> Publication:
        """The table's catalog definition, which exposes only the raw schema's columns to SQL users."""
        columns = tuple(RAW_TABLES[self.table].names)
        return Publication(
            self.table, RAW, self.table, RAW_DESCRIPTIONS[self.table], columns
        )

    def maintains(self, store: Store) -> bool:
        """Return whether the table exists in the store with the feed schema required to apply batches."""
        return self.table in store and self.id in store.schema(self.table).names

    def _dated(self, df: DataFrame) -> DataFrame:
        """Add ``delivered_on`` to enable file skipping, which works on dates but not on ``timestamp_ntz`` columns."""
        return df.selectExpr("*", f"date({self.time}) AS delivered_on")

    def _stored_form(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert raw rows to the feed schema, keeping ``extra_cols``. They did not come from the feed, so ``id`` is null."""
        null_metadata_exprs = (
            f"bigint(NULL) AS {self.id}",
            f"cast(NULL AS timestamp_ntz) AS {self.time}",
        )
        return self._dated(
            raw_df.selectExpr(
                *null_metadata_exprs, *RAW_TABLES[self.table].names, *extra_cols
            )
        )

    def _merge(
        self, store: Store, batch_df: DataFrame, applied_df: DataFrame | None
    ) -> None:
        new_df = batch_df.distinct()
        if applied_df is not None:
            new_df = new_df.join(applied_df.select(self.id), self.id, "left_anti")
        store.append(self.table, new_df)

    def _replace(self, store: Store, df: DataFrame) -> None:
        has_user_id = "user_id" in df.columns
        store.lay_out(
            self.table,
            (
                TableLayout.by_user(store.spark)
                if has_user_id
                else TableLayout.by_date("spend_date")
            ),
        )
        store.replace(self.table, df)

    def start(self, store: Store, inputs: Models) -> None:
        """Bootstrap the feed's target table with a copy of the raw table."""
        self._replace(store, self._stored_form(inputs.raw(self.table)))

    def take_over(self, store: Store) -> None:
        """Migrate a table populated by the CSV load to the feed schema, preserving source file names."""
        self._replace(
            store, self._stored_form(store.read(self.table), _SOURCE_FILE_COL)
        )

    def add_loaded(self, store: Store, records_df: DataFrame) -> None:
        """Append records from files loaded after the table was migrated to the feed schema."""
        store.append(self.table, self._stored_form(records_df, _SOURCE_FILE_COL))

    def batch(self, inputs: Models, days: Sequence[date]) -> DataFrame:
        """Return the feed records delivered on the given days."""
        return self._dated(inputs.raw(self.name)).where(col("delivered_on").isin(*days))

    def apply(self, store: Store, inputs: Models, days: Sequence[date]) -> None:
        """Merge the records delivered on the given days into the stored table.

        A record can only be duplicated or superseded by one from the same day or later, so an in-order batch
        does not need to scan the table.
        """
        watermark_key = f"latest day of {self.name}"
        high_watermark = store.notes.get(watermark_key, "")
        applied_df = None
        if high_watermark >= str(min(days)):
            applied_df = store.history(self.table).where(
                col("delivered_on") >= min(days)
            )
        store.notes[watermark_key] = max(high_watermark, str(max(days)))
        batch_df = self.batch(inputs, days)
        if _SOURCE_FILE_COL in store.schema(self.table).names:
            batch_df = batch_df.withColumn(_SOURCE_FILE_COL, lit(None).cast("string"))
        self._merge(store, batch_df, applied_df)

    def current(self, store: Store) -> DataFrame:
        """Return the current state of the stored table."""
        return store.read(self.table)

    def folded(self, inputs: Models) -> DataFrame:
        """Compute what :meth:`current` would return after applying the entire feed, in one pass and without a store."""
        return self._stored_form(inputs.raw(self.table)).unionByName(
            self._dated(inputs.raw(self.name)).distinct()
        )


@dataclass(frozen=True)
class ChangeFeed(Feed):
    """A change data capture (CDC) feed of full rows. Keeps the latest change per key, breaking ties by highest ID.

    Deletes are stored as tombstones so that an older change cannot restore a deleted key.
    """

    key: Mapping[str, str]
    is_deletion: str = "false"

    @property
    def publication(self) -> Publication:
        return replace(super().publication, condition="NOT is_deleted")

    def _stored_form(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        return (
            super()
            ._stored_form(raw_df, *extra_cols)
            .withColumns(column_map(**self.key, is_deleted="false"))
        )

    def _winners(self, feed_df: DataFrame) -> DataFrame:
        changes_df = feed_df.withColumns(
            column_map(**self.key, is_deleted=self.is_deletion)
        )
        value_cols = [
            name
            for name in changes_df.columns
            if name not in (*self.key, self.time, self.id)
        ]
        latest_change_agg = aliased_columns(
            winner=f"max(struct({self.time}, {self.id}, {', '.join(value_cols)}))"
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(*latest_change_agg)
            .select(*self.key, "winner.*")
        )

    def deleted_keys(self, inputs: Models) -> DataFrame:
        """Return the keys whose latest change across the entire feed is a delete."""
        return (
            self._winners(inputs.raw(self.name)).where("is_deleted").select(*self.key)
        )

    def _merge(
        self, store: Store, batch_df: DataFrame, applied_df: DataFrame | None
    ) -> None:
        key_cols = tuple(self.key)
        latest_df = self._winners(batch_df)
        if applied_df is not None:
            # Skip a change if an equal or newer version was already applied, even if that version is now superseded.
            version_sql = f"struct({self.time}, {self.id})"
            applied_versions_df = applied_df.selectExpr(
                *key_cols, f"{version_sql} AS rival"
            )
            latest_df = join_on(
                latest_df,
                applied_versions_df,
                key_cols,
                "left_anti",
                expr(f"rival >= {version_sql}"),
                null_safe=True,
            )
        store.upsert(self.table, latest_df, key_cols)

    def add_loaded(self, store: Store, records_df: DataFrame) -> None:
        """Append records for keys the feed has not changed. Feed changes take precedence regardless of arrival order."""
        changed_keys_df = (
            store.history(self.table).where(col(self.id).isNotNull()).select(*self.key)
        )
        loaded_df = self._stored_form(records_df, _SOURCE_FILE_COL)
        store.append(
            self.table,
            lookup_join(loaded_df, changed_keys_df, tuple(self.key), "left_anti"),
        )

    def current(self, store: Store) -> DataFrame:
        return store.read(self.table).where("NOT is_deleted")

    def folded(self, inputs: Models) -> DataFrame:
        base_df = self._stored_form(inputs.raw(self.table))
        latest_df = materialize(
            self._winners(self._dated(inputs.raw(self.name))), "winners"
        )
        unchanged_df = lookup_join(
            base_df, latest_df.select(*self.key), tuple(self.key), "left_anti"
        )
        return unchanged_df.unionByName(latest_df).where("NOT is_deleted")


EVENT_FEED = Feed("event_feed", "raw_events", id="message_id", time="received_at")
CONVERSION_CHANGES = ChangeFeed(
    "conversion_changes",
    "conversions",
    id="change_id",
    time="changed_at",
    key={"user_id": "user_id"},
    is_deletion="is_deleted",
)
SPEND_RESTATEMENTS = ChangeFeed(
    "spend_restatements",
    "ad_spend",
    id="restatement_id",
    time="reported_at",
    key={
        "spend_date": "spend_date",
        "channel_key": normalise_name_sql("channel"),
        "campaign_key": normalise_name_sql("campaign"),
    },
)
FEEDS = (EVENT_FEED, CONVERSION_CHANGES, SPEND_RESTATEMENTS)


def _collect_daily_fingerprints(
    inputs: Models, feeds: Sequence[Feed]
) -> dict[date, str]:
    """Map each delivery date to a fingerprint that changes when records arrive. Collects one row per day to the driver."""
    id_hash_dfs = (
        inputs.raw(feed.name).select(
            *aliased_columns(
                day=f"date({feed.time})", id_hash=f"xxhash64('{feed.name}', {feed.id})"
            )
        )
        for feed in feeds
    )
    fingerprint_agg = aliased_columns(
        fingerprint="concat_ws(':', count(*), bit_xor(id_hash))"
    )
    return dict(
        sorted(
            reduce(DataFrame.union, id_hash_dfs)
            .groupBy("day")
            .agg(*fingerprint_agg)
            .collect()
        )
    )


def apply_batches(
    store: Store,
    inputs: Models,
    feeds: Sequence[Feed],
    apply_batch: Callable[[Sequence[date]], object],
    days_per_batch: int = 1,
) -> None:
    """Call ``apply_batch`` for the days with unprocessed feed records, using one transaction per batch.

    Processed days are checkpointed in the same transaction. A day is reprocessed if more records arrive for it.
    """
    if days_per_batch < 1:
        raise ValueError("A batch must hold at least one day.")
    feed_names = ", ".join(feed.name for feed in feeds)
    fingerprints = _collect_daily_fingerprints(inputs, feeds)
    pending_days = [
        day
        for day, fingerprint in fingerprints.items()
        if store.notes.get(f"{feed_names} of {day}") != fingerprint
    ]
    for start in range(0, len(pending_days), days_per_batch):
        days = pending_days[start : start + days_per_batch]
        with scratch_scope(store.spark), store.transaction():
            apply_batch(days)
            store.notes.update(
                {f"{feed_names} of {day}": fingerprints[day] for day in days}
            )
        log.info("Applied %s up to %s.", feed_names, days[-1])
        store.compact()


def build_corrected_models(spark: SparkSession, inputs: Models) -> Models:
    """Return models built from the raw tables with all three feeds applied."""
    corrected_dfs = run_concurrently(
        spark, *[partial(feed.folded, inputs) for feed in FEEDS]
    )
    return Models.from_frames(
        **{feed.table: df for feed, df in zip(FEEDS, corrected_dfs, strict=True)}
    )


def bootstrap_missing_tables(
    store: Store, inputs: Models, feeds: Sequence[Feed]
) -> None:
    """Copy each feed's raw table into the store if it does not exist there yet."""
    feeds_to_bootstrap = [feed for feed in feeds if feed.table not in store]
    if feeds_to_bootstrap:
        with store.transaction():
            run_concurrently(
                store.spark,
                *[partial(feed.start, store, inputs) for feed in feeds_to_bootstrap],
            )


def open_feed_store(
    spark: SparkSession,
    store_dir: str | None,
    warehouse: Warehouse | str | None,
    feeds: Sequence[Feed],
    *publications: Publication,
) -> Store:
    """Open the :func:`job_store` for applying ``feeds``, migrating their CSV-loaded tables to the feed schema."""
    warehouse = warehouse and Warehouse.of(spark, warehouse)
    store = job_store(spark, store_dir, warehouse, *publications)
    feeds_to_migrate = [
        feed for feed in feeds if feed.table in store and not feed.maintains(store)
    ]
    if feeds_to_migrate:
        with store.transaction():
            run_concurrently(
                spark, *[partial(feed.take_over, store) for feed in feeds_to_migrate]
            )
    if warehouse:
        warehouse.follow(*(feed.publication for feed in feeds))
    return store


def _ingest_feed(
    source: ModelSource, store: Store, feed: Feed, days_per_batch: int
) -> DataFrame:
    inputs = Models.of(store.spark, source)
    bootstrap_missing_tables(store, inputs, [feed])
    apply_batches(
        store, inputs, [feed], partial(feed.apply, store, inputs), days_per_batch
    )
    return feed.current(store)


def append_event_feed(
    spark: SparkSession,
    source: ModelSource,
    store_dir: str | None = None,
    days_per_batch: int = 1,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Append deduplicated touchpoint messages, including late arrivals, to the stored raw events, and return the table."""
    store = open_feed_store(spark, store_dir, warehouse, [EVENT_FEED])
    events_df = _ingest_feed(source, store, EVENT_FEED, days_per_batch)
    return events_df.select("message_id", *RAW_TABLES["raw_events"].names)


def merge_conversion_changes(
    spark: SparkSession,
    source: ModelSource,
    store_dir: str | None = None,
    days_per_batch: int = 1,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Apply new orders, corrections, refunds and deletions to the stored conversions, and return the table."""
    store = open_feed_store(spark, store_dir, warehouse, [CONVERSION_CHANGES])
    conversions_df = _ingest_feed(source, store, CONVERSION_CHANGES, days_per_batch)
    return conversions_df.selectExpr(
        *RAW_TABLES["conversions"].names, "change_id AS last_change_id"
    )


def merge_spend_restatements(
    spark: SparkSession,
    source: ModelSource,
    store_dir: str | None = None,
    days_per_batch: int = 1,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Upsert new and restated daily spend from the ad platforms into the stored spend table, and return the table."""
    store = open_feed_store(spark, store_dir, warehouse, [SPEND_RESTATEMENTS])
    spend_df = _ingest_feed(source, store, SPEND_RESTATEMENTS, days_per_batch)
    return spend_df.select(*RAW_TABLES["ad_spend"].names, "restatement_id")
