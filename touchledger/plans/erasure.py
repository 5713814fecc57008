"""Erase deleted users from a built warehouse: their touchpoints, orders, journeys and attributed revenue in the marts.

Tombstones only hide rows, so the tables are rewritten without those rows in a single transaction. Attribution is
independent per user, so the remaining journeys are copied rather than recomputed.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from touchledger.models.lineage import Models, ModelSource
from touchledger.operators.skew import lookup_join
from touchledger.plans import build
from touchledger.plans.build import (
    JOURNEYS,
    MODEL_LAYERS,
    REPORT,
    REVENUE,
    TABLE_MODELS,
)
from touchledger.plans.feeds import (
    CONVERSION_CHANGES,
    EVENT_FEED,
    FEEDS,
    open_feed_store,
    bootstrap_missing_tables,
)
from touchledger.quality.schema_tests import ValidationError
from touchledger.session import run_concurrently
from touchledger.sources.scratch import materialize, scratch_scope
from touchledger.sources.store import Store
from touchledger.sources.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

_PERSONAL_DATA_TABLES = (EVENT_FEED.table, CONVERSION_CHANGES.table, JOURNEYS.name)
_LAYERS = {feed.table: RAW for feed in FEEDS} | MODEL_LAYERS


def _contains_any_user(store: Store, table: str, users_df: DataFrame) -> bool:
    """Return whether the table's files contain any rows for these users, including superseded rows."""
    return not lookup_join(
        store.history(table).select("user_id"), users_df, ["user_id"], "left_semi"
    ).isEmpty()


def _rewrite_without_users(store: Store, users_df: DataFrame) -> None:
    def rewrite_table(table: str) -> None:
        store.rewrite_without(table, users_df, "user_id")

    with store.transaction():
        run_concurrently(
            store.spark,
            *[partial(rewrite_table, table) for table in _PERSONAL_DATA_TABLES],
        )
        read_raw = Models.from_store(store).raw
        built_tables = {JOURNEYS.name: store.read(JOURNEYS.name)}
        for mart in (REVENUE, REPORT):
            built_tables[mart.name] = mart.replace(
                store, Models(read_raw, built_tables)[mart.name]
            )


def erase_users(warehouse: Warehouse, users_df: DataFrame) -> list[str]:
    """Erase users by ``user_id`` from a built warehouse that stores its own raw tables, and publish the result.

    IDs must match exactly; null and unknown IDs are ignored, and the operation is idempotent. Superseded files are
    deleted only if the current run wrote them. Files from earlier runs are never deleted, and tables owned by streaming
    jobs are not modified. Returns the folders of either kind that may still contain the users' rows; an empty list
    means no file contains them.
    """
    store = open_feed_store(warehouse.spark, None, warehouse, FEEDS)
    build.publish_stored_tables(warehouse)
    user_tables = {
        table for table in store.tables() if "user_id" in store.schema(table).names
    }
    with scratch_scope(warehouse.spark):
        users_df = materialize(
            users_df.select("user_id").dropna().distinct(), "erased_users"
        )
        if any(
            _contains_any_user(store, table, users_df)
            for table in _PERSONAL_DATA_TABLES
        ):
            _rewrite_without_users(store, users_df)
        unpurged_tables = [
            table
            for table in sorted(user_tables - set(_PERSONAL_DATA_TABLES))
            if _contains_any_user(store, table, users_df)
        ]
    store.remove_own_unused()
    active_folders = [
        f"{store.path}/{part.folder}"
        for table in unpurged_tables
        for part in store.parts(table)
    ]
    return [
        *store.unused_folders(except_of=set(store.tables()) - user_tables),
        *active_folders,
    ]


def _snapshot_control_totals(warehouse: Warehouse, suffix: str) -> DataFrame:
    totals_df = reduce(
        DataFrame.union,
        (
            build.compute_control_totals(warehouse, layer, name)
            for name, layer in _LAYERS.items()
        ),
    )
    return totals_df.toDF("relation_name", f"rows_{suffix}", f"total_{suffix}")


def erase_deleted_users(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Erase users whose latest change is a delete from every layer, and return each table's before and after totals.

    Missing tables are first copied from ``source`` or built. Any remaining folders that :func:`erase_users` is not
    allowed to delete are listed in a warning or, if ``strict`` is set, in a ``ValidationError``.
    """
    inputs = Models.of(spark, source)
    warehouse = Warehouse.of(spark, warehouse)
    store = open_feed_store(spark, None, warehouse, FEEDS)
    bootstrap_missing_tables(store, inputs, FEEDS)
    if all(model.name in store for model in TABLE_MODELS):
        build.publish_stored_tables(warehouse)
    else:
        build.build_models(warehouse)
    before_df = materialize(_snapshot_control_totals(warehouse, "before"), "figures")
    if remaining_folders := erase_users(
        warehouse, CONVERSION_CHANGES.deleted_keys(inputs)
    ):
        message = f"The erasure is published, but these folders may still hold erased rows: {', '.join(remaining_folders)}"
        if strict:
            raise ValidationError(message)
        log.warning("%s", message)
    totals_df = before_df.join(
        _snapshot_control_totals(warehouse, "after"), "relation_name"
    )
    return totals_df.select(
        "relation_name", "rows_before", "rows_after", "total_before", "total_after"
    )
