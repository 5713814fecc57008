"""Paid channel incrementality, estimated by coarsened exact matching (Iacus, King and Porro, 2012).

Each user is profiled over a fixed-length opening window, and only orders after it count. Otherwise early converters
would have less time to be exposed, and every channel would appear to reduce conversion.

Users exposed to a channel in the window are matched to unexposed users with the same first week, first device and set
of other channels, and a similar number of steps in those channels. This controls for observed confounders. Unlike an
experiment, it cannot control for unobserved ones, such as intent.

Users exposed only to the channel have no controls, since without it they would not appear in the event log. Their
orders are assumed to have the same incremental share as the matched users' orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.clock import week_start
from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    stack_rows,
)
from touchledger.functions.names import CHANNEL_GROUPS, PAID_CHANNELS
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import CHANNEL_SET_BITMASK, user_profiles

_Z_95 = 1.96
_COUNTS = {
    "exposed": "count_if(is_exposed AND is_open)",
    "exposed_converters": "count_if(is_exposed AND is_open AND converted)",
    "controls": "count_if(NOT is_exposed AND is_open)",
    "control_converters": "count_if(NOT is_exposed AND is_open AND converted)",
    "early_buyers": "count_if(is_exposed AND NOT is_open)",
    "undated_users": "count_if(is_exposed AND is_open IS NULL)",
}


def _build_opening_profiles(models: Models, opening_hours: int) -> DataFrame:
    """Profile each user over their opening window. ``is_open`` is true if they had not ordered by its end.

    The window starts at the first touch with a valid timestamp. ``is_open`` is null for users without one.
    """
    window_start = (
        f"min(if(event_date BETWEEN {models.period.sql_range}, event_timestamp, NULL))"
    )
    steps = models.steps.with_totals(began=window_start)
    steps = steps.with_columns(window_end=f"began + INTERVAL '{opening_hours:d}' HOUR")
    window_steps = steps.where(
        "(event_timestamp BETWEEN began AND window_end) IS NOT FALSE"
    )
    is_open = (
        "max(if(began IS NULL, NULL, (conversion_timestamp > window_end) IS NOT FALSE))"
    )
    return user_profiles(window_steps, through="device", is_open=is_open)


def _aggregate_strata(profiles: DataFrame) -> DataFrame:
    """Count exposed users, controls and the converters among each, per paid channel and stratum."""
    channel_rows = stack_rows(
        {
            "channel": string_literals_sql(channel),
            "is_exposed": f"steps_{channel} > 0",
            "other_channels": f"({CHANNEL_SET_BITMASK}) & ~{1 << CHANNEL_GROUPS.index(channel)}",
            "other_steps": f"ceil(log2(total_steps - steps_{channel}))",
        }
        for channel in PAID_CHANNELS
    )
    cohort_columns = aliased_columns(
        first_week=week_start("date(first_seen)"), first_device="first_step.device"
    )
    users = profiles.select("converted", "is_open", *cohort_columns, channel_rows)
    strata = users.groupBy(
        "channel", "other_channels", "other_steps", "first_week", "first_device"
    )
    return strata.agg(*aliased_columns(**_COUNTS))


def _match_controls(strata: DataFrame) -> DataFrame:
    """Estimate counterfactual converters and their variance per channel and set of other channels.

    Exposed users in a stratum without controls fall back to all controls with the same set of other channels.
    """
    aggs = aliased_columns(
        **{name: f"sum({name})" for name in _COUNTS},
        loose="sum(if(controls = 0, exposed, 0))",
        closely_expected="sum(if(controls = 0, 0, exposed * control_converters / controls))",
        squared_weights="sum(if(controls = 0, 0, pow(exposed, 2) / controls))",
    )
    pooled_rate = (
        "try_divide(exposed_converters + control_converters, exposed + controls)"
    )
    total_squared_weights = "exposed + squared_weights + try_divide(loose, controls) * (2 * exposed - loose)"
    predictions = aliased_columns(
        expected="closely_expected + loose * try_divide(control_converters, controls)",
        variance=f"{pooled_rate} * (1 - {pooled_rate}) * ({total_squared_weights})",
    )
    return (
        strata.groupBy("channel", "other_channels").agg(*aggs).select("*", *predictions)
    )


def channel_incrementality(
    spark: SparkSession, source: ModelSource, opening_hours: int = 72
) -> DataFrame:
    """Estimate each paid channel's incremental conversions after the opening window among users exposed during it.

    ``incremental_conversions``, reported with a 95% confidence interval, is the converters among ``matched_users``
    minus the number their controls predict, scaled up to the converters among all ``exposed_users``. ``lift`` is
    that value per exposed user, and ``naive_lift`` is the lift without matching.
    Exposed users excluded from the estimate are counted separately: ``early_buyers`` ordered within
    ``opening_hours``, and ``undated_users`` have no touch with a valid timestamp.
    """
    matched_filter = "FILTER (WHERE controls > 0)"
    scale = f"coalesce(try_divide(sum(exposed_converters), sum(exposed_converters) {matched_filter}), 1)"
    aggs = aliased_columns(
        exposed_users="sum(exposed)",
        matched_users=f"coalesce(sum(exposed) {matched_filter}, 0)",
        matched_converters=f"coalesce(sum(exposed_converters) {matched_filter}, 0)",
        early_buyers="sum(early_buyers)",
        undated_users="sum(undated_users)",
        caused=f"(sum(exposed_converters) {matched_filter} - sum(expected)) * {scale}",
        std_error=f"sqrt(sum(variance)) * {scale}",
        exposed_rate="try_divide(sum(exposed_converters), sum(exposed))",
        control_rate="try_divide(sum(control_converters), sum(controls))",
    )
    incremental = "if(matched_users > 0, caused, NULL)"
    effects = aliased_columns(
        incremental_conversions=incremental,
        incremental_low=f"{incremental} - {_Z_95}D * std_error",
        incremental_high=f"{incremental} + {_Z_95}D * std_error",
        lift=f"try_divide({incremental}, exposed_users)",
        naive_lift="exposed_rate - control_rate",
    )
    channels = (
        _match_controls(
            _aggregate_strata(
                _build_opening_profiles(Models.of(spark, source), opening_hours)
            )
        )
        .groupBy("channel")
        .agg(*aggs)
    )
    return channels.where("exposed_users + early_buyers + undated_users > 0").select(
        "channel",
        "exposed_users",
        "matched_users",
        "matched_converters",
        *effects,
        "early_buyers",
        "undated_users",
    )
