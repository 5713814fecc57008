"""Incrementally refresh the journey table and both marts.

Attribution depends only on each user's own rows, and every metric in the revenue mart, including distinct converted
users, is additive across users. Each batch therefore recomputes the affected users' journeys, subtracts their old
credit from the mart and adds the new credit. Credit is in whole cents, so rounding errors do not accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns
from touchledger.functions.weights import REVENUE_COLUMNS
from touchledger.models import marts, staging
from touchledger.models.credit import attribute_pairs, revenue_sum_exprs
from touchledger.models.lineage import (
    JOURNEY_TABLE,
    REPORT_MART,
    REVENUE_MART,
    Models,
    ModelSource,
)
from touchledger.models.marts import REPORT_KEY, REVENUE_KEY
from touchledger.models.touchpoints import (
    TOUCHPOINT_COLUMNS,
    find_affected_users,
    join_touches_to_orders,
)
from touchledger.operators.groups import GroupedRows
from touchledger.plans.build import JOURNEYS, REPORT, REVENUE, TABLE_MODELS
from touchledger.plans.feeds import (
    CONVERSION_CHANGES,
    EVENT_FEED,
    FEEDS,
    SPEND_RESTATEMENTS,
    apply_batches,
    open_feed_store,
)
from touchledger.session import run_concurrently
from touchledger.sources.scratch import materialize_if_large
from touchledger.sources.store import Store, WriteResult
from touchledger.sources.tables import fine_grained_scan
from touchledger.sources.warehouse import Warehouse

_CREDIT_COLUMNS = ("converted_users", *REVENUE_COLUMNS)
_HAS_CREDIT = " OR ".join(f"{column} <> 0" for column in _CREDIT_COLUMNS)


def _select_journey_rows(attributed: GroupedRows) -> DataFrame:
    """Select the journey columns plus each touchpoint's attributed revenue, which later refreshes need to subtract."""
    return attributed.rows().select(*TOUCHPOINT_COLUMNS, *REVENUE_COLUMNS)


def _bootstrap_store(store: Store, inputs: Models) -> None:
    """Create any missing tables. Reuse the tables from an earlier build, adding attributed revenue to its journeys."""
    feeds_to_bootstrap = [feed for feed in FEEDS if feed.table not in store]
    is_built = all(model.name in store for model in TABLE_MODELS)
    if (
        is_built
        and not feeds_to_bootstrap
        and set(REVENUE_COLUMNS) <= set(store.schema(JOURNEY_TABLE).names)
    ):
        return
    stored_models = Models.from_store(store)
    raw_dfs = {
        feed.table: (inputs if feed in feeds_to_bootstrap else stored_models).raw(
            feed.table
        )
        for feed in FEEDS
    }
    models = stored_models if is_built else Models.from_frames(**raw_dfs)

    def build_models() -> None:
        journeys_df = JOURNEYS.replace(store, _select_journey_rows(models.credited))
        if not is_built:
            revenue_df = REVENUE.replace(
                store,
                marts.aggregate_revenue(marts.buyer_revenue(journeys_df), *REVENUE_KEY),
            )
            REPORT.replace(store, marts.build_roas_report(revenue_df, models.spend))

    with store.transaction(), fine_grained_scan(
        models.touchpoints if is_built else models.events
    ):
        run_concurrently(
            store.spark,
            build_models,
            *[partial(feed.start, store, inputs) for feed in feeds_to_bootstrap],
        )


def _replace_journeys(store: Store, affected_users: WriteResult) -> DataFrame:
    """Recompute, upsert and return the affected users' journeys. Skew detection scans only their touchpoints."""
    event_history_df = store.history(EVENT_FEED.table)
    with fine_grained_scan(event_history_df):
        raw_events_df = store.matching(EVENT_FEED.table, affected_users.rows, "user_id")
        events_df = materialize_if_large(staging.EVENTS.stage(raw_events_df))
    orders_df = store.matching(
        CONVERSION_CHANGES.table, affected_users.rows, "user_id"
    ).where("NOT is_deleted")
    pairs = join_touches_to_orders(
        events_df, materialize_if_large(staging.CONVERSIONS.stage(orders_df))
    )
    with fine_grained_scan(event_history_df):
        return store.upsert(
            JOURNEY_TABLE,
            _select_journey_rows(attribute_pairs(pairs)),
            ["user_id"],
            replacing=affected_users,
        ).rows


def _compute_credit_deltas(
    old_journeys_df: DataFrame, new_journeys_df: DataFrame
) -> DataFrame:
    """Compute the change in each user's contribution to the revenue mart. Most deltas are zero and are dropped."""
    group_key = ("user_id", *REVENUE_KEY)
    additions_df = new_journeys_df.selectExpr(
        *group_key, "true AS is_new", *REVENUE_COLUMNS
    )
    retractions_df = old_journeys_df.selectExpr(
        *group_key, "false", *[f"-{column}" for column in REVENUE_COLUMNS]
    )
    delta_aggs = aliased_columns(
        converted_users="bigint(any(is_new)) - bigint(any(NOT is_new))",
        **revenue_sum_exprs(),
    )
    return (
        additions_df.union(retractions_df)
        .groupBy(*group_key)
        .agg(*delta_aggs)
        .where(_HAS_CREDIT)
        .drop("user_id")
    )


def _compute_mart_deltas(
    old_journeys_df: DataFrame, new_journeys_df: DataFrame, restatements_df: DataFrame
) -> DataFrame:
    """Compute the revenue mart deltas, with one row per day and campaign whose attribution or spend changed."""
    restated_keys_df = restatements_df.selectExpr(
        *SPEND_RESTATEMENTS.key.values(), "true"
    ).toDF(*REVENUE_KEY, "is_restated")
    delta_aggs = aliased_columns(
        converted_users="sum(converted_users)",
        **revenue_sum_exprs(),
        is_restated="any(is_restated)",
    )
    return (
        _compute_credit_deltas(old_journeys_df, new_journeys_df)
        .unionByName(restated_keys_df, allowMissingColumns=True)
        .groupBy(*REVENUE_KEY)
        .agg(*delta_aggs)
        # Skip unchanged rows: adding a touchpoint to a long journey leaves most of its credit the same to the cent.
        .where(f"is_restated OR {_HAS_CREDIT}")
        .selectExpr(*REVENUE_KEY, *_CREDIT_COLUMNS, "event_date AS report_date")
    )


def _apply_mart_deltas(store: Store, deltas: WriteResult) -> None:
    """Upsert changed rows in both marts. Delete rows with no converted users, keeping report rows that have spend.

    Report rows are recomputed from the revenue mart and spend, overwriting anything a backfill wrote in the meantime.
    """
    combined_df = store.matching(REVENUE_MART, deltas.rows, *REVENUE_KEY).unionByName(
        deltas.rows.drop("report_date")
    )
    revenue_df = marts.aggregate_revenue(combined_df, *REVENUE_KEY).where(
        "converted_users > 0"
    )
    revenue_df = store.upsert(
        REVENUE_MART, revenue_df, REVENUE_KEY, replacing=deltas
    ).rows
    spend_keys_df = deltas.rows.select(*REVENUE_KEY).toDF(*SPEND_RESTATEMENTS.key)
    spend_df = store.matching(
        SPEND_RESTATEMENTS.table, spend_keys_df, *spend_keys_df.columns
    ).where("NOT is_deleted")
    store.upsert(
        REPORT_MART,
        marts.build_roas_report(revenue_df, staging.SPEND.stage(spend_df)),
        REPORT_KEY,
        replacing=deltas,
    )


def _refresh_batch(store: Store, inputs: Models, days: Sequence[date]) -> None:
    new_events_df = staging.EVENTS.stage(EVENT_FEED.batch(inputs, days))
    # Including superseded orders is safe: they only add users whose recomputed journeys are unchanged.
    order_history_df = staging.CONVERSIONS.stage(
        store.history(CONVERSION_CHANGES.table, near=new_events_df)
    )
    affected_users_df = find_affected_users(
        new_events_df, CONVERSION_CHANGES.batch(inputs, days), order_history_df
    )
    affected_users, *_ = run_concurrently(
        store.spark,
        partial(store.write, "affected_users", affected_users_df),
        *[partial(feed.apply, store, inputs, days) for feed in FEEDS],
    )
    old_journeys_df = store.matching(JOURNEY_TABLE, affected_users.rows, "user_id")
    new_journeys_df = _replace_journeys(store, affected_users)
    restatements_df = SPEND_RESTATEMENTS.batch(inputs, days)
    with fine_grained_scan(old_journeys_df):
        deltas = store.write(
            "mart_changes",
            _compute_mart_deltas(old_journeys_df, new_journeys_df, restatements_df),
        )
    _apply_mart_deltas(store, deltas)


def incremental_roas_refresh(
    spark: SparkSession,
    source: ModelSource,
    store_dir: str | None = None,
    days_per_batch: int = 1,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Apply late-arriving touchpoints, order changes and spend restatements by day, and return the stored report.

    The first run copies the raw tables and builds the models if the store does not have them. Each batch then updates
    all six tables in one transaction, so a restart resumes from the first unprocessed day. A batch reads the affected
    user buckets and dates, and shuffles only the rows of affected users and campaigns. With a ``warehouse``, the
    published tables are up to date after every batch.
    """
    inputs = Models.of(spark, source)
    store = open_feed_store(
        spark,
        store_dir,
        warehouse,
        FEEDS,
        *(model.publication for model in TABLE_MODELS),
    )
    _bootstrap_store(store, inputs)
    apply_batches(
        store, inputs, FEEDS, partial(_refresh_batch, store, inputs), days_per_batch
    )
    return store.read(REPORT_MART)
