"""Journeys of both converters and non-converters, used for path analysis and data-driven attribution.

Unlike the journey table, these use only each user's earliest order, so no event is double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchledger.functions.columns import (
    Expression,
    column_map,
    aliased_columns,
    struct_sql,
)
from touchledger.functions.money import money_sum
from touchledger.functions.names import (
    CHANNEL_GROUPS,
    channel_group,
    channel_group_index,
)
from touchledger.models.touchpoints import (
    LAST_EVENT_SORT_COLUMN,
    prune_event_columns,
    get_event_sort_columns,
    get_first_orders,
)
from touchledger.operators.groups import (
    GroupedRows,
    WindowMeasure,
    group_size,
    position,
)
from touchledger.operators.skew import HeavyKeys

# A user's conversion outcome, constant across all of their steps.
OUTCOME_COLUMNS = ("converted", "conversion_timestamp", "order_value")
OUTCOME_COUNTS = {"users": "count(*)", "converters": "count_if(converted)"}
GROUP_STEP_COLUMNS = tuple(f"steps_{group}" for group in CHANNEL_GROUPS)
# Bitmask of the channel groups in a user's profile, where bit i corresponds to CHANNEL_GROUPS[i].
CHANNEL_SET_BITMASK = " + ".join(
    f"if({step_col} > 0, {1 << bit}, 0)"
    for bit, step_col in enumerate(GROUP_STEP_COLUMNS)
)


def build_user_steps(
    events: DataFrame, conversions: DataFrame, heavy_keys: HeavyKeys
) -> GroupedRows:
    """Left join staged events to each user's first order, drop events after that order, and group by user."""
    first_orders = get_first_orders(conversions).drop("conversion_date")
    return (
        GroupedRows.of_join(
            events.drop("event_hour", "event_dow"), first_orders, heavy_keys, "left"
        )
        .where("(event_timestamp > conversion_timestamp) IS NOT TRUE")
        .with_columns(
            converted="conversion_timestamp IS NOT NULL",
            group_no=channel_group_index("channel"),
        )
    )


def number_steps(
    steps: GroupedRows,
    through: str = LAST_EVENT_SORT_COLUMN,
    **extra_measures: WindowMeasure,
) -> GroupedRows:
    """Add ``step_no``, ``total_steps`` and ``extra_measures``, keeping the event columns up to ``through``."""
    sort_cols = get_event_sort_columns(through)
    return prune_event_columns(steps, through).windowed(
        sort_cols, step_no=position(), total_steps=group_size(), **extra_measures
    )


def user_profiles(
    steps: GroupedRows, through: str = "channel", **extra_aggs: Expression
) -> DataFrame:
    """Return one row per user with the outcome, step counts per channel group, ``first_step`` and ``extra_aggs``.

    These are plain aggregates, so Spark merges partial results for heavy users and prunes unused columns. The outcome
    is aggregated too, because adding it to the grouping key would force another sort of the joined steps.
    """
    profiles = steps.spread().aggregated(
        **{name: f"max({name})" for name in OUTCOME_COLUMNS},
        total_steps="count(*)",
        first_step=f"min({struct_sql(*get_event_sort_columns(through))})",
        **{
            name: f"count_if(group_no = {group_idx})"
            for group_idx, name in enumerate(GROUP_STEP_COLUMNS)
        },
        **extra_aggs,
    )
    first_step_cols = column_map(
        first_seen="first_step.event_timestamp",
        first_channel=channel_group("first_step.channel"),
    )
    return profiles.withColumns(first_step_cols)


def aggregate_by_channel_set(profiles: DataFrame) -> DataFrame:
    """Count users and converters by ``CHANNEL_SET_BITMASK``. Returns at most 255 rows regardless of input size."""
    return profiles.groupBy(*aliased_columns(channel_set=CHANNEL_SET_BITMASK)).agg(
        *aliased_columns(**OUTCOME_COUNTS)
    )


def outcome_measures() -> dict[str, Expression]:
    """Return the ``converters``, ``conversion_rate`` and ``revenue`` aggregates. Assumes one input row per user."""
    return {
        "converters": "count_if(converted)",
        "conversion_rate": "count_if(converted) / count(*)",
        "revenue": money_sum("order_value"),
    }
