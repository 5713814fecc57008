"""Funnel analysis of user journeys, based on the funnel stage of each visited page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from touchledger.functions.columns import aliased_columns, struct_sql
from touchledger.functions.names import group_name_sql, page_section
from touchledger.models.credit import revenue_sum_exprs
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import OUTCOME_COUNTS
from touchledger.models.touchpoints import prune_event_columns, get_event_sort_columns
from touchledger.operators.groups import GroupedRows
from touchledger.operators.sequences import collect_sequences, keep_state_changes
from touchledger.operators.skew import lookup_join


def _join_funnel_stages(touches: GroupedRows, models: Models) -> GroupedRows:
    """Look up ``funnel_stage`` and ``stage_order`` by ``page_section``; both are null for unmapped sections."""
    return touches.transform(
        lambda df: lookup_join(df, models.raw("page_stages"), ["page_section"], "left")
    )


def funnel_steps(models: Models) -> GroupedRows:
    """Return the journey steps of buyers and non-buyers with each page's ``stage_order``."""
    return _join_funnel_stages(
        models.steps.with_columns(page_section=page_section("page_visited")), models
    )


def funnel_stage_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Break down each channel's attributed revenue by the funnel stage of the visited page."""
    models = Models.of(spark, source)
    group_keys = ("funnel_stage", "stage_order", "channel")
    buyer_totals = (
        _join_funnel_stages(
            models.ledger("page_visited", page_section=page_section("page_visited")),
            models,
        )
        .with_columns(
            funnel_stage="coalesce(funnel_stage, 'unmapped')",
            stage_order="coalesce(stage_order, 0)",
        )
        .aggregated(*group_keys, touches="sum(touches)", **revenue_sum_exprs())
    )
    return buyer_totals.groupBy(*group_keys).agg(
        *aliased_columns(
            touches="sum(touches)", converted_users="count(*)", **revenue_sum_exprs()
        )
    )


def _advance_stage(stages_reached: Column, stage_no: Column) -> Column:
    return stages_reached + (stage_no == stages_reached).cast("int")


def _compute_funnel_progress(models: Models, stage_orders: Column) -> DataFrame:
    """Return each user's ``first_channel``, conversion flag and number of stages ``reached`` in order."""
    steps = prune_event_columns(funnel_steps(models), "page_visited").with_columns(
        stage_no=array_position(stage_orders, col("stage_order")).cast("int") - 1,
        opening=struct_sql(*get_event_sort_columns("channel"), "group_no"),
    )
    # In each chunk of a long journey, keep only the steps that advance the user from at least one possible entry stage.
    keep_advancing_steps = keep_state_changes(
        sequence(lit(0), size(stage_orders)),
        lambda progress_by_entry, stage_no: transform(
            progress_by_entry, lambda reached: _advance_stage(reached, stage_no)
        ),
    )
    user_sequences = collect_sequences(
        steps,
        get_event_sort_columns("page_visited"),
        "stage_no",
        keep_advancing_steps,
        least=["opening", "converted"],
    )
    stages_reached = aggregate("symbols", lit(0), _advance_stage)
    return user_sequences.select(
        "converted",
        *aliased_columns(
            first_channel=group_name_sql("opening.group_no"), reached=stages_reached
        ),
    )


def funnel_progression(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count the users who reach each funnel stage in order without skipping any, by first-touch channel."""
    models = Models.of(spark, source)
    # Safe to collect: the funnel is maintained manually and has only a few stages.
    stages = sorted(
        row.stage_order
        for row in models.raw("page_stages").select("stage_order").distinct().collect()
    )
    stage_orders = lit(stages).cast("array<int>")
    funnel_aggs = aliased_columns(
        all_users="sum(users)",
        reached_users="sum(if(reached > stage_no, users, 0))",
        converters="sum(if(reached > stage_no, converters, 0))",
        step_rate="try_divide(sum(if(reached > stage_no, users, 0)), sum(if(reached >= stage_no, users, 0)))",
    )
    return (
        _compute_funnel_progress(models, stage_orders)
        .groupBy("first_channel", "reached")
        .agg(*aliased_columns(**OUTCOME_COUNTS))
        .select("*", posexplode(stage_orders).alias("stage_no", "stage_order"))
        .groupBy("first_channel", "stage_order")
        .agg(*funnel_aggs)
    )
