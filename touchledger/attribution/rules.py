"""Rule-based attribution models in addition to the five used in the marts. Their credit is not rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import money_sum
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY, REVENUE_KEY
from touchledger.models.touchpoints import (
    get_event_sort_columns,
    get_last_order_times,
    get_pair_sort_columns,
    join_touches_to_orders,
)
from touchledger.operators.groups import GroupedRows, position, lag_value, running_sum


def last_non_direct_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Attribute each order to the last touch with a non-null, non-direct channel, falling back to the last touch.

    Direct visits are usually return visits prompted by another channel. ``moved_users`` counts the buyers whose
    result differs from standard last-touch attribution.
    """
    touch_columns = (*get_pair_sort_columns("campaign"), "event_date")
    buyers = (
        Models.of(spark, source)
        .pairs.with_columns(is_named="(channel <> 'direct') IS TRUE")
        .aggregated(
            chosen=F.max(struct("is_named", *touch_columns)),
            closing=F.max(struct(*touch_columns, "is_named")),
        )
    )
    return (
        buyers.selectExpr(
            "chosen.*", "chosen.is_named AND NOT closing.is_named AS is_moved"
        )
        .groupBy(*REVENUE_KEY)
        .agg(
            *aliased_columns(
                converted_users="count(*)",
                moved_users="count_if(is_moved)",
                revenue=money_sum("order_value"),
            )
        )
    )


def engagement_weighted_attribution(
    spark: SparkSession, source: ModelSource, max_seconds: int = 1800
) -> DataFrame:
    """Credit campaigns in proportion to session duration, using equal weights for journeys with zero total duration.

    Session duration is capped at ``max_seconds``, so that an idle browser tab does not get all the credit.
    """
    touches = (
        Models.of(spark, source)
        .pairs.with_columns(
            seconds=f"least(greatest(session_duration_seconds, 0), {max_seconds:d})"
        )
        .with_totals(journey_seconds="sum(seconds)", journey_touches="count(*)")
        .with_columns(
            weight="coalesce(try_divide(seconds, journey_seconds), 1 / journey_touches)"
        )
    )
    agg_exprs = aliased_columns(
        touches="count(*)",
        engaged_seconds="sum(seconds)",
        credited_conversions="sum(weight)",
        revenue="sum(order_value * weight)",
    )
    return touches.rows().groupBy(*CAMPAIGN_KEY).agg(*agg_exprs)


def _build_order_timelines(models: Models) -> GroupedRows:
    """Union each buyer's touches and orders into one timeline, where ``order_no`` counts the orders before each row.

    A touch therefore shares the ``order_no`` of the next order, and is never joined to the user's other orders.
    """
    distinct_orders = models.conversions.where("user_id IS NOT NULL").distinct()
    orders = distinct_orders.groupBy(
        "user_id", *aliased_columns(event_timestamp="conversion_timestamp")
    ).agg(*aliased_columns(is_order="true", worth=money_sum("order_value")))
    touches = join_touches_to_orders(
        models.events, get_last_order_times(models.conversions), models.heavy_users
    ).rows()
    timeline = touches.selectExpr(
        "user_id", *get_event_sort_columns("channel"), "false AS is_order"
    ).unionByName(orders, True)
    return (
        GroupedRows.split(timeline, models.heavy_users)
        .windowed(
            ("event_timestamp", "is_order", "session_id", "channel"),
            place=position(),
            orders_so_far=running_sum("int(is_order)"),
            after_order=lag_value("is_order"),
        )
        .with_columns(order_no="orders_so_far - int(is_order)")
    )


def repeat_order_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Attribute each order to the touches since the user's previous order, and compare first and repeat orders."""
    # One row for each order, plus one for each channel among its touches.
    partial_aggregates = _build_order_timelines(Models.of(spark, source)).aggregated(
        "order_no",
        "is_order",
        "channel",
        touches="count_if(NOT is_order)",
        opens="any(after_order IS NOT FALSE)",
        last_place="max(place)",
        worth="max(worth)",
    )
    order_exprs = {
        "worth": F.max("worth"),
        "order_touches": F.sum("touches"),
        "order_place": F.max("last_place"),
    }
    order_window = Window.partitionBy("user_id", "order_no")
    channels = partial_aggregates.withColumns(
        {name: expr.over(order_window) for name, expr in order_exprs.items()}
    )
    agg_exprs = aliased_columns(
        touches="sum(touches)",
        orders="count(*)",
        revenue_first_touch=money_sum("if(opens, worth, 0)"),
        revenue_last_touch=money_sum("if(last_place = order_place - 1, worth, 0)"),
        revenue_linear="sum(worth * touches / order_touches)",
    )
    order_kind = aliased_columns(order_kind="if(order_no = 0, 'first', 'repeat')")
    return (
        channels.where("NOT is_order").groupBy(*order_kind, "channel").agg(*agg_exprs)
    )
