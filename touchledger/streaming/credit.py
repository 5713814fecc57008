"""Incremental attribution over touches, orders and spend that may arrive out of order.

A stream-stream join cannot retract credit when a late touch changes the split. Instead, the streams are unioned,
both sides are persisted, and each micro-batch recomputes attribution for the affected buyers.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, negative

from touchledger.functions.columns import aliased_columns, stack_rows
from touchledger.functions.money import rounded_ratio
from touchledger.functions.weights import REVENUE_COLUMNS
from touchledger.models.credit import build_credit_ledger, revenue_sum_exprs
from touchledger.models.marts import spend_sum_exprs, union_spend_facts
from touchledger.models.staging import CONVERSIONS, EVENTS, SPEND, StagingModel
from touchledger.models.touchpoints import (
    CONVERSION_SORT_COLUMNS,
    find_affected_users,
    get_event_sort_columns,
    heavy_users,
    join_touches_to_orders,
)
from touchledger.operators.groups import GroupedRows, running_max, running_sum
from touchledger.operators.skew import HeavyKeys, salted_join
from touchledger.session import run_concurrently
from touchledger.sources.scratch import materialize_if_large
from touchledger.sources.store import TableLayout, Store, WriteResult
from touchledger.sources.warehouse import MARTS, Publication, Warehouse
from touchledger.streaming.runner import CATCH_UP, Pace, RunningTotals, StreamJob

ORDER_CREDIT = "order_credit"
DAILY_ROAS = "daily_roas"

_USER_CREDIT = "daily_roas_user_credit"
_ORDER_KEY = ("user_id", *CONVERSION_SORT_COLUMNS)
_COLUMNS_BY_MODEL = {
    EVENTS.name: ("user_id", *get_event_sort_columns("channel"), "event_date"),
    CONVERSIONS.name: (*_ORDER_KEY, "conversion_date"),
    SPEND.name: ("spend_date", "channel", "spend_usd", "impressions"),
}


def _union_staged_streams(job: StreamJob, *models: StagingModel) -> DataFrame:
    staged = (
        m.stage(job.read(m.source)).selectExpr(
            f"'{m.name}' AS model", *_COLUMNS_BY_MODEL[m.name]
        )
        for m in models
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), staged)


def _select_model_rows(batch: DataFrame, model: StagingModel) -> DataFrame:
    return batch.where(f"model = '{model.name}'").select(*_COLUMNS_BY_MODEL[model.name])


class _IngestedBatch(NamedTuple):
    """The touches and orders written by a micro-batch, and whether it is the initial load."""

    touches: WriteResult
    orders: WriteResult
    are_first: bool


def _ingest_batch(
    store: Store, table_prefix: str, batch: DataFrame, touch_layout: TableLayout
) -> _IngestedBatch:
    """Append the batch's rows to ``<table_prefix>_touches`` and ``<table_prefix>_orders``."""
    touch_table = f"{table_prefix}_touches"
    order_table = f"{table_prefix}_orders"
    is_first_batch = touch_table not in store
    store.lay_out(touch_table, touch_layout)
    store.lay_out(order_table, TableLayout.by_user(store.spark))
    write_results = run_concurrently(
        store.spark,
        partial(store.append, touch_table, _select_model_rows(batch, EVENTS)),
        partial(
            store.append,
            order_table,
            _select_model_rows(batch, CONVERSIONS).where("user_id IS NOT NULL"),
        ),
    )
    return _IngestedBatch(*write_results, is_first_batch)


def attribute_in_window(
    touches: DataFrame, orders: DataFrame, heavy_keys: HeavyKeys, window_hours: int
) -> DataFrame:
    """Attribute each distinct order linearly to the channels of its user's touches in the lookback window.

    To avoid joining individual touches to orders, each order adds start and end markers to the user's per-channel
    timelines. The number of touches in the window is the difference in the running count between the two markers.
    """
    window_start = f"conversion_timestamp - INTERVAL '{window_hours:d}' HOUR"
    timeline_key = ("user_id", "channel")
    touch_ranges = touches.groupBy(*timeline_key).agg(
        *aliased_columns(earliest="min(event_timestamp)", latest="max(event_timestamp)")
    )
    overlaps = expr(f"earliest <= conversion_timestamp AND latest >= {window_start}")
    # On timestamp ties, the start marker sorts before touches and the end marker after, so both bounds are inclusive.
    boundaries = stack_rows(
        [
            {"moment": window_start, "side": -1},
            {"moment": "conversion_timestamp", "side": 1},
        ]
    )
    order_channels = salted_join(
        touch_ranges,
        orders.select(*_ORDER_KEY).distinct(),
        heavy_keys,
        condition=overlaps,
    )
    timeline = order_channels.select(*_ORDER_KEY, "channel", boundaries).unionByName(
        touches.selectExpr(*timeline_key, "event_timestamp AS moment", "0 AS side"),
        allowMissingColumns=True,
    )
    running_counts = GroupedRows.split(timeline, heavy_keys).windowed(
        ("channel", "moment", "side"),
        so_far=running_sum("int(side = 0)"),
        last=running_max("if(side = 0, struct(channel, moment), NULL)"),
    )
    channel_counts = running_counts.where("side <> 0").aggregated(
        *CONVERSION_SORT_COLUMNS,
        "channel",
        touches="sum(side * so_far)",
        last_touch_at="max_by(last.moment, side)",
    )
    order_touch_count = F.sum("touches").over(Window.partitionBy(*_ORDER_KEY))
    return channel_counts.where("touches > 0").withColumn(
        "revenue_linear", expr("order_value * touches") / order_touch_count
    )


def _update_order_credit(store: Store, batch: DataFrame, window_hours: int) -> None:
    """Upsert credit for new orders and those a new touch may affect, reading only touch dates in their windows."""
    ingested = _ingest_batch(
        store, ORDER_CREDIT, batch, TableLayout.by_date("event_date", "user_id")
    )
    touches = ingested.touches.rows
    orders = ingested.orders
    if not ingested.are_first:
        window_start = f"conversion_timestamp - INTERVAL '{window_hours:d}' HOUR"
        touch_ranges = touches.groupBy("user_id").agg(
            *aliased_columns(
                earliest="min(event_timestamp)", latest="max(event_timestamp)"
            )
        )
        overlaps = expr(
            f"earliest <= conversion_timestamp AND latest >= {window_start}"
        )
        affected_orders = store.matching(
            f"{ORDER_CREDIT}_orders",
            materialize_if_large(touch_ranges),
            "user_id",
            condition=overlaps,
        )
        orders = store.write(
            f"{ORDER_CREDIT}_revised", affected_orders.union(orders.rows).distinct()
        )
        bounds = aliased_columns(
            since=f"min({window_start})", until="max(conversion_timestamp)"
        )
        lookback_windows = orders.rows.groupBy("user_id").agg(*bounds)
        partition_dates = orders.rows.selectExpr(
            f"explode(sequence(date({window_start}), conversion_date)) AS event_date"
        )
        in_window = expr("event_timestamp BETWEEN since AND until")
        touches = store.matching(
            f"{ORDER_CREDIT}_touches",
            lookback_windows,
            "user_id",
            condition=in_window,
            near=partition_dates,
        )
        touches = materialize_if_large(touches)
    credit = attribute_in_window(
        touches, orders.rows, heavy_users(touches, orders.rows), window_hours
    )
    store.upsert(ORDER_CREDIT, credit, _ORDER_KEY, replacing=orders)


def stream_conversion_credit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    window_hours: int = 720,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Attribute orders linearly to channels in the lookback window (default 30 days), regardless of arrival order."""
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    publication = Publication(
        ORDER_CREDIT,
        MARTS,
        "stream_conversion_credit",
        "Each order's credit by channel, kept current",
    )
    return job.run(
        publication,
        _union_staged_streams(job, EVENTS, CONVERSIONS),
        partial(_update_order_credit, window_hours=window_hours),
    )


def _update_daily_roas(store: Store, batch: DataFrame) -> None:
    user_layout = TableLayout.by_user(store.spark)
    ingested = _ingest_batch(store, DAILY_ROAS, batch, user_layout)
    affected_users, touches, orders = (
        ingested.orders,
        ingested.touches.rows,
        ingested.orders.rows,
    )
    if not ingested.are_first:
        tables = f"{DAILY_ROAS}_touches", f"{DAILY_ROAS}_orders"
        affected_users = store.write(
            f"{DAILY_ROAS}_users",
            find_affected_users(touches, orders, store.history(tables[1], touches)),
        )
        touches, orders = (
            materialize_if_large(store.matching(table, affected_users.rows, "user_id"))
            for table in tables
        )
    ledger = build_credit_ledger(
        join_touches_to_orders(touches, orders), through="channel"
    )
    credit = ledger.aggregated("event_date", "channel", **revenue_sum_exprs())
    store.declare(_USER_CREDIT, credit.schema)
    store.lay_out(_USER_CREDIT, user_layout)
    old_credit = store.matching(_USER_CREDIT, affected_users.rows, "user_id")
    new_credit = store.upsert(
        _USER_CREDIT, credit, ["user_id"], replacing=affected_users
    ).rows
    credit_deltas = new_credit.union(
        old_credit.withColumns({column: negative(column) for column in REVENUE_COLUMNS})
    )
    daily_totals = RunningTotals(
        DAILY_ROAS,
        key=("report_date", "channel"),
        sums={**spend_sum_exprs(), **revenue_sum_exprs()},
        figures={"roas_linear": rounded_ratio("revenue_linear", "total_spend")},
    )
    daily_totals.add(
        store, union_spend_facts(credit_deltas, _select_model_rows(batch, SPEND))
    )


def stream_daily_roas(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Maintain daily spend and revenue per channel under five attribution models. Late data restates past dates."""
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    publication = Publication(
        DAILY_ROAS,
        MARTS,
        "stream_daily_roas",
        "Spend and revenue per day and channel, kept current",
    )
    return job.run(
        publication,
        _union_staged_streams(job, EVENTS, CONVERSIONS, SPEND),
        _update_daily_roas,
    )
