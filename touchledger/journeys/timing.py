"""Time-to-conversion analysis by first-touch channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product, sqrt

from touchledger.functions.clock import hours_between, week_start
from touchledger.functions.columns import column_map, aliased_columns, struct_sql
from touchledger.functions.money import money_sum
from touchledger.functions.names import channel_group
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import user_profiles
from touchledger.models.touchpoints import get_event_sort_columns
from touchledger.operators.groups import GroupedRows, group_size, position
from touchledger.sources.scratch import materialize

_PERCENTILES = (50, 90, 99)


def time_to_convert(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Summarise the hours from first touch to order for each first-touch channel and for 'all' buyers.

    Percentiles are exact. They are computed by ranking buyers in parallel rather than collecting their conversion lags.
    """
    lag_columns = aliased_columns(
        first_channel="explode(array(first_channel, 'all'))",
        lag_hours=hours_between("first_seen", "conversion_timestamp"),
        is_same_day="date(first_seen) = date(conversion_timestamp)",
    )
    profiles = user_profiles(Models.of(spark, source).steps.where("converted"))
    buyers = materialize(profiles.select("total_steps", *lag_columns), "lags")
    ranked = GroupedRows.of(buyers, "first_channel").windowed(
        ["lag_hours"], place=position(), buyers=group_size()
    )
    percentiles = {
        f"p{percent}_hours": f"max(lag_hours) FILTER (WHERE place = (buyers * {percent} + 99) div 100)"
        for percent in _PERCENTILES
    }
    summary_aggs = aliased_columns(
        converters="count(*)",
        mean_steps="avg(total_steps)",
        **percentiles,
        same_day_share="avg(int(is_same_day))",
    )
    return ranked.rows().groupBy("first_channel").agg(*summary_aggs)


def acquisition_cohorts(
    spark: SparkSession, source: ModelSource, last_week: int = 8
) -> DataFrame:
    """Compute cumulative conversions and revenue for weekly acquisition cohorts, by first-touch channel."""
    cohort_keys = aliased_columns(
        cohort_week=week_start("date(first_seen)"), first_channel="first_channel"
    )
    totals_by_delay = (
        Models.of(spark, source)
        .profiles.groupBy(
            *cohort_keys,
            *aliased_columns(
                delay="datediff(date(conversion_timestamp), date(first_seen)) div 7"
            ),
        )
        .agg(*aliased_columns(users="count(*)", revenue=money_sum("order_value")))
    )
    cumulative_aggs = aliased_columns(
        cohort_users="sum(users)",
        converters="sum(if(delay <= week_no, users, 0))",
        revenue=money_sum("if(delay <= week_no, revenue, 0)"),
    )
    return (
        totals_by_delay.withColumn(
            "week_no", expr(f"explode(sequence(0, {last_week:d}))")
        )
        .groupBy("cohort_week", "first_channel", "week_no")
        .agg(*cumulative_aggs)
        .withColumn("conversion_rate", expr("converters / cohort_users"))
    )


def conversion_survival(
    spark: SparkSession, source: ModelSource, as_of: date | str | None = None
) -> DataFrame:
    """Estimate the cumulative conversion rate of new users by days since first touch, per first-touch channel.

    Naive rates treat recent users as non-converters although they may still buy. The Kaplan-Meier estimator counts
    each user only for the days observed, right-censoring at ``as_of`` (default: the last day with significant traffic).
    The result has one row per ``day_no`` with an order, and ``std_error`` uses Greenwood's formula.

    Observation starts at a user's first touch with a valid timestamp, between the start of the tracking period and
    ``as_of``. Users without such a touch are counted in the channel's ``undated_users``. A channel with undated users
    but no orders gets one row with a null ``day_no``.
    """
    models = Models.of(spark, source)
    as_of_sql = f"DATE '{as_of or models.period.last}'"
    is_in_period = f"event_date BETWEEN DATE '{models.period.first}' AND {as_of_sql}"
    first_touch_sql = f"min({struct_sql(*get_event_sort_columns('channel'))}) FILTER (WHERE {is_in_period})"
    group_keys = aliased_columns(
        first_channel=channel_group("coalesce(arrival, first_step).channel"),
        day_no=f"datediff(least(date(conversion_timestamp), {as_of_sql}), date(arrival.event_timestamp))",
    )
    count_aggs = aliased_columns(
        leaving="count(arrival)",
        converters=f"count(arrival) FILTER (WHERE date(conversion_timestamp) <= {as_of_sql})",
        undated="count_if(arrival IS NULL)",
    )
    channel_window = Window.partitionBy("first_channel")
    total_columns = column_map(
        at_risk=F.sum("leaving").over(channel_window.orderBy(desc("day_no"))),
        undated_users=F.sum("undated").over(channel_window),
        all_converters=F.sum("converters").over(channel_window),
    )
    cumulative_window = channel_window.orderBy("day_no")
    survival = product(expr("1 - try_divide(converters, at_risk)")).over(
        cumulative_window
    )
    greenwood_sum = F.sum(
        expr("try_divide(converters, at_risk) / greatest(at_risk - converters, 1)")
    ).over(cumulative_window)
    estimates = aliased_columns(
        converted_share=1 - survival, std_error=survival * sqrt(greenwood_sum)
    )
    return (
        user_profiles(models.steps, arrival=first_touch_sql)
        .groupBy(*group_keys)
        .agg(*count_aggs)
        .withColumns(total_columns)
        .where("converters > 0 OR day_no IS NULL AND all_converters = 0")
        .select(
            "first_channel",
            "day_no",
            "at_risk",
            "converters",
            *estimates,
            "undated_users",
            *aliased_columns(as_of=as_of_sql),
        )
    )
