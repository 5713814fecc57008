"""User journey reports: step-level detail, per-user summaries, and breakdowns by landing page and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns
from touchledger.functions.names import CHANNEL_GROUPS, group_name_sql, page_path
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import (
    OUTCOME_COLUMNS,
    number_steps,
    outcome_measures,
    user_profiles,
)
from touchledger.models.touchpoints import LAST_EVENT_SORT_COLUMN
from touchledger.operators.groups import lag_value


def journey_steps(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the numbered touches of buyers and non-buyers. A buyer's journey ends at their first order."""
    steps = number_steps(Models.of(spark, source).steps).rows()
    return steps.selectExpr(
        "user_id",
        "step_no",
        "total_steps",
        "session_id",
        "event_timestamp",
        "channel",
        f"{group_name_sql('group_no')} AS channel_group",
        "campaign",
        "device",
        "page_visited",
        "session_duration_seconds",
        *OUTCOME_COLUMNS,
    )


def user_journey_summary(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return one row per user with their first and last touch, channels, activity totals and conversion outcome."""
    steps_with_duration = Models.of(spark, source).steps.with_columns(
        seconds="session_duration_seconds"
    )
    steps = number_steps(
        steps_with_duration, "campaign", date_before=lag_value("event_date")
    )
    # Channel groups absent from the user's journey sort last and are removed by the slice.
    first_appearances = ", ".join(
        f"struct(min(if(group_no = {index}, step_no, total_steps + 1)) AS step_no, '{group}' AS name)"
        for index, group in enumerate(CHANNEL_GROUPS)
    )
    distinct_group_count = "bit_count(bit_or(shiftleft(1, group_no)))"
    summary_aggs = {
        "total_steps": "count(*)",
        "first_seen": "min(event_timestamp)",
        "last_seen": "max(event_timestamp)",
        "first_channel": group_name_sql("min_by(group_no, step_no)"),
        "last_channel": group_name_sql("max_by(group_no, step_no)"),
        "channel_groups": f"slice(sort_array(array({first_appearances})).name, 1, {distinct_group_count})",
        "campaigns": "count(DISTINCT campaign)",
        "active_days": "count_if(NOT event_date <=> date_before)",
        "total_seconds": "coalesce(sum(seconds), 0)",
    }
    return steps.aggregated(*OUTCOME_COLUMNS, **summary_aggs).select(
        "user_id", *summary_aggs, "converted", "order_value"
    )


def landing_page_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Aggregate acquired users and their subsequent revenue by landing page and first-touch channel."""
    profiles = user_profiles(
        Models.of(spark, source).steps, through=LAST_EVENT_SORT_COLUMN
    )
    group_keys = aliased_columns(
        landing_page=page_path("first_step.page_visited"), channel_group="first_channel"
    )
    summary_aggs = aliased_columns(
        users="count(*)",
        single_step_users="count_if(total_steps = 1)",
        **outcome_measures(),
        mean_seconds="avg(first_step.session_duration_seconds) FILTER (WHERE first_step.session_duration_seconds >= 0)",
    )
    return profiles.groupBy(*group_keys).agg(*summary_aggs)


def cross_device_journeys(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Aggregate device switches and conversion metrics by each journey's first and last device."""
    steps = Models.of(spark, source).steps.where("device IS NOT NULL")
    users = number_steps(steps, "device", device_before=lag_value("device")).aggregated(
        *OUTCOME_COLUMNS,
        first_device="min_by(device, step_no)",
        last_device="max_by(device, step_no)",
        switches="count_if(device <> device_before)",
    )
    summary_aggs = aliased_columns(
        users="count(*)",
        switching_users="count_if(switches > 0)",
        switches="sum(switches)",
        **outcome_measures(),
    )
    return users.groupBy("first_device", "last_device").agg(*summary_aggs)
