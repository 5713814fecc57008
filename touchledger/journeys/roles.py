"""Channel role analysis: assisted conversions, channel pair lift, touch frequency and post-conversion touches."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    stack_rows,
    struct_sql,
)
from touchledger.functions.money import money_sum
from touchledger.functions.names import CHANNEL_GROUPS
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY
from touchledger.models.steps import (
    GROUP_STEP_COLUMNS,
    aggregate_by_channel_set,
    outcome_measures,
)
from touchledger.models.touchpoints import (
    heavy_users,
    get_last_order_times,
    get_pair_sort_columns,
)
from touchledger.operators.skew import salted_join


def channel_assists(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count the buyers for whom each channel was the first touch, an assist, the last touch or the only channel."""
    touch_struct = struct_sql(*get_pair_sort_columns("channel"))
    touch_aggs = aliased_columns(
        touches="count(*)",
        earliest=f"min({touch_struct})",
        latest=f"max({touch_struct})",
    )
    roles = (
        Models.of(spark, source)
        .pairs.transform(lambda df: df.groupBy("user_id", "channel").agg(*touch_aggs))
        .with_totals(
            channels="count(*)", opening="min(earliest)", closing="max(latest)"
        )
        .with_columns(
            opens="earliest = opening",
            closes="latest = closing",
            assists="latest <> closing OR touches > 1",
        )
        .rows()
    )
    role_aggs = aliased_columns(
        opened="count_if(opens)",
        assisted="count_if(assists)",
        closed="count_if(closes)",
        alone="count_if(channels = 1)",
        assisted_revenue=money_sum("if(assists, closing.order_value, 0)"),
        closed_revenue=money_sum("if(closes, closing.order_value, 0)"),
    )
    return (
        roles.groupBy("channel")
        .agg(*role_aggs)
        .withColumn("assist_ratio", try_divide("assisted", "closed"))
    )


def channel_pair_lift(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute each channel pair's audience overlap and the conversion lift for users exposed to both versus only one.

    The 28 pairs are computed from at most 255 aggregated channel sets rather than from user-level rows.
    """
    pair_rows = stack_rows(
        {
            "channel_a": string_literals_sql(a),
            "channel_b": string_literals_sql(b),
            "met": f"bit_count(channel_set & {1 << bit_a | 1 << bit_b})",
        }
        for (bit_a, a), (bit_b, b) in combinations(enumerate(CHANNEL_GROUPS), 2)
    )
    exposure_conditions = {"both": "met = 2", "one": "met = 1"}
    user_counts = {
        f"users_{exposure}": f"sum(if({condition}, users, 0))"
        for exposure, condition in exposure_conditions.items()
    }
    conversion_rates = {
        f"rate_{exposure}": f"try_divide(sum(if({condition}, converters, 0)), {user_counts[f'users_{exposure}']})"
        for exposure, condition in exposure_conditions.items()
    }
    overlap = "users_both / (users_both + users_one) AS overlap"
    lift = "try_divide(rate_both, rate_one) AS lift"
    return (
        aggregate_by_channel_set(Models.of(spark, source).profiles)
        .select("users", "converters", pair_rows)
        .groupBy("channel_a", "channel_b")
        .agg(*aliased_columns(**user_counts, **conversion_rates))
        .where("users_both > 0")
        .selectExpr(
            "channel_a", "channel_b", *user_counts, overlap, *conversion_rates, lift
        )
    )


def touch_frequency_response(
    spark: SparkSession, source: ModelSource, top_frequency: int = 10
) -> DataFrame:
    """Compute conversion metrics by channel group and touch count, with counts capped at ``top_frequency``."""
    step_count_columns = {
        **dict(zip(CHANNEL_GROUPS, GROUP_STEP_COLUMNS, strict=True)),
        "all": "total_steps",
    }
    frequency_rows = stack_rows(
        {
            "channel_group": string_literals_sql(group),
            "frequency": f"int(least({count_column}, {top_frequency:d}))",
        }
        for group, count_column in step_count_columns.items()
    )
    return (
        Models.of(spark, source)
        .profiles.select("converted", "order_value", frequency_rows)
        .where("frequency > 0")
        .groupBy("channel_group", "frequency")
        .agg(*aliased_columns(users="count(*)", **outcome_measures()))
    )


def post_conversion_touches(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count touches after each user's last order to identify campaigns that keep targeting existing buyers."""
    models = Models.of(spark, source)
    events = salted_join(
        models.events,
        get_last_order_times(models.conversions),
        heavy_users(models.events),
        "left",
    )
    time_since_order = "if(event_timestamp > conversion_timestamp, event_timestamp - conversion_timestamp, NULL)"
    count_aggs = aliased_columns(
        post_touches="count(since_order)",
        post_users="count(DISTINCT if(since_order IS NULL, NULL, user_id))",
        within_day="count_if(since_order <= INTERVAL '1' DAY)",
        within_week="count_if(since_order <= INTERVAL '7' DAY)",
        all_touches="count(*)",
    )
    campaigns = (
        events.withColumn("since_order", expr(time_since_order))
        .groupBy(*CAMPAIGN_KEY)
        .agg(*count_aggs)
    )
    return campaigns.where("post_touches > 0").selectExpr(
        "*", "post_touches / all_touches AS post_share"
    )
