"""Channel path analysis: transitions, conversion paths and frequent sequential patterns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    col,
    desc,
    expr,
    get,
    least,
    lit,
    row_number,
    transform,
    when,
)

from touchledger.functions.columns import aliased_columns, stack_rows
from touchledger.functions.money import money_sum
from touchledger.functions.names import CHANNEL_GROUPS, group_name_sql
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import OUTCOME_COLUMNS, OUTCOME_COUNTS, number_steps
from touchledger.models.touchpoints import prune_event_columns, get_event_sort_columns
from touchledger.operators.groups import GroupedRows, lag_value
from touchledger.operators.sequences import (
    SequenceReducer,
    collect_sequences,
    keep_state_changes,
    without_runs,
)
from touchledger.session import get_shuffle_partitions
from touchledger.sources.scratch import materialize

# Paths are encoded as one digit per step. Groups are indexed in name order, so the encoding preserves sort order.
_ENCODED_PATH_SQL = "array_join(cast(symbols AS array<string>), '')"
_STEP_ORDER = get_event_sort_columns("channel")


def _decode_path_sql(encoded_path: str) -> str:
    return f"array_join(transform(split({encoded_path}, ''), digit -> {group_name_sql('digit')}), ' > ')"


def channel_transitions(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute transition counts and probabilities between channels and the start, conversion and drop-off states."""
    steps = number_steps(
        Models.of(spark, source).steps, "channel", group_before=lag_value("group_no")
    )
    user_transitions = steps.aggregated(
        "converted",
        "group_before",
        "group_no",
        arrived="count(*)",
        ends="any(step_no = total_steps)",
    )
    current_state = group_name_sql("group_no")
    previous_state = f"coalesce({group_name_sql('group_before')}, 'start')"
    terminal_state = "if(ends, if(converted, 'conversion', 'no_conversion'), NULL)"
    transition_rows = stack_rows(
        [
            {
                "from_state": previous_state,
                "to_state": current_state,
                "moves": "arrived",
            },
            {"from_state": current_state, "to_state": terminal_state, "moves": "1L"},
        ]
    )
    return (
        user_transitions.select(transition_rows)
        .where("to_state IS NOT NULL")
        .groupBy("from_state", "to_state")
        .agg(*aliased_columns(moves="sum(moves)", users="count(*)"))
        .withColumn(
            "probability", expr("moves / sum(moves) OVER (PARTITION BY from_state)")
        )
    )


def _count_paths(steps: GroupedRows) -> DataFrame:
    user_sequences = collect_sequences(
        steps, _STEP_ORDER, "group_no", without_runs, least=OUTCOME_COLUMNS
    )
    collapsed_paths = user_sequences.withColumn("symbols", without_runs(col("symbols")))
    return collapsed_paths.groupBy(*aliased_columns(digits=_ENCODED_PATH_SQL)).agg(
        *aliased_columns(**OUTCOME_COUNTS, revenue=money_sum("order_value"))
    )


def _find_heavy_user_candidates(
    steps: GroupedRows, light_paths: DataFrame, top: int
) -> list[str]:
    """Return the IDs of heavy users whose path could rank in the first ``top``. The number of heavy users is bounded.

    A heavy user's path may be too long to fit in one row. Its converter count is at most that of the best light-user
    path of the same length plus the heavy converters with that path length. This upper bound prunes nearly all of them.
    """
    heavy_steps = steps.windowed(_STEP_ORDER, group_before=lag_value("group_no")).heavy
    channel_changes = heavy_steps.where("NOT group_no <=> group_before")
    heavy_users = (
        channel_changes.groupBy("user_id", "converted")
        .agg(*aliased_columns(length="count(*)"))
        .collect()
    )
    same_length_paths = light_paths.where(
        F.length("digits").isin([user.length for user in heavy_users])
    )
    max_converters_by_length = dict(
        same_length_paths.groupBy(F.length("digits")).max("converters").collect()
    )
    for user in heavy_users:
        max_converters_by_length[user.length] = (
            max_converters_by_length.get(user.length, 0) + user.converted
        )
    top_paths = (
        light_paths.where("converters > 0")
        .select("converters")
        .orderBy(desc("converters"))
        .take(top)
    )
    min_converters = top_paths[-1].converters if len(top_paths) == top else 1
    return [
        user.user_id
        for user in heavy_users
        if max_converters_by_length[user.length] >= min_converters
    ]


def top_conversion_paths(
    spark: SparkSession, source: ModelSource, top: int = 100
) -> DataFrame:
    """Return the channel paths with the most conversions. Consecutive steps in the same channel count as one."""
    steps = prune_event_columns(Models.of(spark, source).steps, "channel")
    paths = _count_paths(replace(steps, heavy=None))
    if steps.heavy is not None:
        paths = materialize(paths, "paths")
        if candidate_ids := _find_heavy_user_candidates(steps, paths, top):
            candidate_steps = replace(steps, light=steps.light.limit(0)).where(
                col("user_id").isin(candidate_ids)
            )
            total_aggs = aliased_columns(
                users="sum(users)",
                converters="sum(converters)",
                revenue=money_sum("revenue"),
            )
            paths = (
                paths.union(_count_paths(candidate_steps))
                .groupBy("digits")
                .agg(*total_aggs)
            )
    sort_order = [desc("converters"), desc("users"), asc("digits")]
    output_columns = aliased_columns(
        place=row_number().over(Window.orderBy(*sort_order)),
        path=_decode_path_sql("digits"),
        users="users",
        converters="converters",
        conversion_rate="converters / users",
        revenue="revenue",
    )
    return (
        paths.where("converters > 0")
        .orderBy(*sort_order)
        .limit(top)
        .select(*output_columns)
    )


def make_pattern_preserving_pruner(max_length: int) -> SequenceReducer:
    """Build a reducer that drops steps that add no new subsequence of length up to ``max_length``.

    For each channel group, the state holds the length of the shortest new subsequence that appending it would create
    (Fleischer and Kufleitner, "Testing Simon's congruence", 2018). At most a few hundred steps remain.
    """

    def update_state(min_lengths: Column, symbol: Column) -> Column:
        next_length = least(get(min_lengths, symbol) + 1, lit(max_length + 1))
        return transform(
            min_lengths,
            lambda length, index: when(index == symbol, next_length).otherwise(
                least(length, next_length)
            ),
        )

    return keep_state_changes(array_repeat(lit(1), len(CHANNEL_GROUPS)), update_state)


def _explode_subsequences(journeys: DataFrame, max_length: int) -> DataFrame:
    """Explode each journey into one row per subsequence (``pattern``) of its ``digits``, including the empty one.

    Patterns are extended with the earliest matching step, so each is generated exactly once. ``end_at`` is null once a
    pattern is no longer being extended and 0 if it does not occur.
    """
    extensions = [{"pattern": "pattern", "end_at": "int(NULL)"}] + [
        {
            "pattern": f"pattern || '{digit}'",
            "end_at": f"locate('{digit}', digits, end_at + 1)",
        }
        for digit in range(len(CHANNEL_GROUPS))
    ]
    patterns = journeys.selectExpr("*", "'' AS pattern", "0 AS end_at")
    for _ in range(max_length):
        patterns = patterns.select(*journeys.columns, stack_rows(extensions)).where(
            "NOT end_at <=> 0"
        )
    return patterns


def frequent_channel_sequences(
    spark: SparkSession,
    source: ModelSource,
    min_percent: float = 5.0,
    max_length: int = 4,
) -> DataFrame:
    """Find the channel subsequences (gaps allowed) that are frequent among buyers, with their conversion rates."""
    steps = prune_event_columns(Models.of(spark, source).steps, "channel")
    user_sequences = collect_sequences(
        steps,
        _STEP_ORDER,
        "group_no",
        make_pattern_preserving_pruner(max_length),
        least=["converted"],
    )
    journeys = user_sequences.groupBy(*aliased_columns(digits=_ENCODED_PATH_SQL)).agg(
        *aliased_columns(**OUTCOME_COUNTS)
    )
    # These rows are small but expensive to process, so repartition to stop AQE from coalescing them into a few tasks.
    journeys = journeys.repartition(get_shuffle_partitions(spark))
    # The unpartitioned window is safe: eight groups yield at most a few thousand patterns. Every journey contains the
    # empty pattern, so max(converters) is the total number of buyers.
    return (
        _explode_subsequences(journeys, max_length)
        .groupBy("pattern")
        .agg(*aliased_columns(converters="sum(converters)", users="sum(users)"))
        .withColumn("buyers", F.max("converters").over(Window.partitionBy()))
        .where(
            f"length(pattern) > 1 AND converters > 0 AND converters * 100 >= buyers * {min_percent}D"
        )
        .selectExpr(
            f"{_decode_path_sql('pattern')} AS pattern",
            "length(pattern) AS pattern_length",
            "converters",
            "users",
        )
        .withColumn("conversion_rate", expr("converters / users"))
    )
