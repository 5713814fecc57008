"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches that combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from touchledger.functions.clock import hours_between
from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    stack_rows,
    struct_sql,
)
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY
from touchledger.models.touchpoints import get_pair_sort_columns
from touchledger.sources.warehouse import Warehouse

# 2**14 registers give a standard error of 0.8%. IDs are hashed first because the sketch ignores empty strings.
_USER_SKETCH = "hll_sketch_agg(xxhash64(user_id), 14)"
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_COUNTER_BUCKETS = 8_192


def approx_campaign_reach(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Estimate each campaign's reach (distinct users) and frequency (touches per user)."""
    reach_aggs = aliased_columns(
        touches="count(*)",
        approx_users=f"least(hll_sketch_estimate({_USER_SKETCH}), count(*))",
    )
    campaigns = Models.of(spark, source).events.groupBy(*CAMPAIGN_KEY).agg(*reach_aggs)
    return campaigns.selectExpr("*", "touches / approx_users AS approx_frequency")


def estimate_buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up touches and estimated distinct buyers per channel at day, week, month and all-time grain."""
    period_starts = {
        "day": "event_date",
        "week": "trunc(event_date, 'week')",
        "month": "trunc(event_date, 'month')",
        "all": "date(NULL)",
    }
    periods = stack_rows(
        {"grain": string_literals_sql(grain), "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("channel", "touches", "buyers", periods)
        .groupBy("grain", "period_start", "channel")
        .agg(
            *aliased_columns(
                touches="sum(touches)",
                approx_users="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )


def approx_converted_users_rollup(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches of buyers per channel and roll them up to longer periods.

    Daily distinct counts are not additive, but their sketches can be merged.
    """
    touches = Models.of(spark, source).pairs.rows()
    daily_sketches = touches.groupBy("event_date", "channel").agg(
        *aliased_columns(touches="count(*)", buyers=_USER_SKETCH)
    )
    description = "A HyperLogLog sketch of the buyers touched per day and channel"
    return estimate_buyers_per_period(
        Warehouse.of(spark, warehouse).save(
            "marts", "daily_buyer_sketches", daily_sketches, description
        )
    )


def approx_journey_quantiles(
    spark: SparkSession,
    source: ModelSource,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate per-channel percentiles of session duration, hours from touch to order, and last-touch order value."""
    models = Models.of(spark, source)
    sessions = models.events.selectExpr(
        "channel",
        "'session_seconds' AS measure_name",
        "double(session_duration_seconds) AS value",
    )
    lag_columns = aliased_columns(
        measure_name="'hours_to_order'",
        value=hours_between("event_timestamp", "conversion_timestamp"),
    )
    last_touch_sql = f"max({struct_sql(*get_pair_sort_columns('channel'))})"
    orders = models.pairs.aggregated(last=last_touch_sql).selectExpr(
        "last.channel", "'order_value'", "last.order_value"
    )
    fractions = ", ".join(f"{percent / 100}D" for percent in percentiles)
    quantile_aggs = aliased_columns(
        value_count="count(*)",
        quantiles=f"approx_percentile(value, array({fractions}), {_QUANTILE_ACCURACY})",
    )
    percentile_rows = stack_rows(
        {"percentile": p, "approx_value": f"quantiles[{index}]"}
        for index, p in enumerate(percentiles)
    )
    return (
        sessions.union(models.pairs.rows().select("channel", *lag_columns))
        .union(orders)
        .where("value IS NOT NULL")
        .groupBy("measure_name", "channel")
        .agg(*quantile_aggs)
        .select("*", percentile_rows)
        .select("measure_name", "channel", "percentile", "value_count", "approx_value")
    )


def approx_heavy_hitters(
    spark: SparkSession,
    source: ModelSource,
    fields: Sequence[str] = ("user_id", "campaign", "page_visited"),
    min_percent: float = 0.5,
) -> DataFrame:
    """Find the users, campaigns and pages that account for at least ``min_percent`` of all touches.

    The first pass counts rows in a fixed number of hash buckets. A frequent value must fall in a frequent bucket, so
    the second pass counts only the values in those buckets, which avoids shuffling the long tail of rare values.
    """
    field_rows = stack_rows(
        {"field_no": index, "field_value": f"string({field})"}
        for index, field in enumerate(fields)
    )
    values = Models.of(spark, source).events.select(field_rows)
    values = values.withColumn(
        "bucket", expr(f"pmod(xxhash64(field_value), {_COUNTER_BUCKETS})")
    )
    is_frequent = f"approx_rows * 100 >= total_rows * {min_percent}D"
    frequent_buckets = (
        values.groupBy("field_no", "bucket")
        .agg(*aliased_columns(approx_rows="count(*)"))
        .withColumn("total_rows", expr("sum(approx_rows) OVER (PARTITION BY field_no)"))
        .where(is_frequent)
        .drop("approx_rows")
    )
    return (
        values.where("field_value IS NOT NULL")
        .join(broadcast(frequent_buckets), ["field_no", "bucket"])
        .groupBy("field_no", "field_value", "total_rows")
        .agg(*aliased_columns(approx_rows="count(*)"))
        .where(is_frequent)
        .selectExpr(
            f"array({string_literals_sql(*fields)})[field_no] AS field_name",
            "field_value",
            "approx_rows",
            "total_rows",
        )
    )
