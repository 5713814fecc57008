"""Attribution using first-order Markov chains over the transitions of buyers and non-buyers.

The removal effect follows Anderl et al., "Mapping the customer journey" (2016).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import money_sum
from touchledger.functions.names import CHANNEL_GROUPS, group_name_sql
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import number_steps
from touchledger.operators.absorption import compute_absorption_probabilities
from touchledger.operators.groups import lag_value
from touchledger.sources.scratch import materialize
from touchledger.sources.tables import create_local_df

_CHANNEL_CREDIT_SCHEMA = (
    "channel_group string, probability_without double, removal_effect double, credit_share double,"
    " attributed_conversions double, attributed_revenue double"
)


def _count_incoming_transitions(
    models: Models, state_expr: str, through: str
) -> DataFrame:
    """Aggregate transitions, orders and revenue by ``origin`` (null at the journey's start) and ``target`` state."""
    is_converting_step = "converted AND step_no = total_steps"
    steps = number_steps(
        models.steps.with_columns(target=state_expr),
        through,
        origin=lag_value("target"),
    )
    agg_exprs = aliased_columns(
        moves="count(*)",
        orders=f"count_if({is_converting_step})",
        revenue=money_sum(f"if({is_converting_step}, order_value, 0)"),
    )
    return steps.rows().groupBy("origin", "target").agg(*agg_exprs)


def markov_channel_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Credit each channel by its removal effect: the share of conversions that would be lost without it.

    Spark aggregates all steps into transition counts among the eight channel groups (at most 72 rows), and the
    chain is solved exactly on the driver.
    """
    transitions = _count_incoming_transitions(
        Models.of(spark, source), "group_no", through="channel"
    ).collect()
    groups = sorted({row.target for row in transitions})
    start_counts = np.zeros(len(groups))
    order_counts = np.zeros(len(groups))
    transition_counts = np.zeros((len(groups), len(groups)))
    for row in transitions:
        counts = (
            start_counts
            if row.origin is None
            else transition_counts[groups.index(row.origin)]
        )
        counts[groups.index(row.target)] += row.moves
        order_counts[groups.index(row.target)] += row.orders

    visit_counts = start_counts + transition_counts.sum(axis=0)
    expected_visits = np.linalg.inv(
        np.eye(len(groups)) - transition_counts / visit_counts[:, None]
    )
    can_convert = (
        np.linalg.matrix_power(
            np.eye(len(groups)) + (transition_counts > 0), len(groups)
        )
        @ order_counts
        > 0
    )
    # Conversions lost by removing a channel = users who reach it * probability of converting from it.
    reached_users = start_counts @ expected_visits / expected_visits.diagonal()
    lost_conversions = np.where(
        can_convert,
        reached_users * (expected_visits @ (order_counts / visit_counts)),
        0.0,
    )

    converters = order_counts.sum()
    revenue = sum(row.revenue for row in transitions)
    rows = []
    for group, loss in zip(groups, lost_conversions, strict=True):
        share = loss / lost_conversions.sum() if converters else None
        credit = (
            (loss / converters, share, share * converters, share * revenue)
            if converters
            else (None,) * 4
        )
        rows.append(
            (
                CHANNEL_GROUPS[group],
                max(converters - loss, 0.0) / start_counts.sum(),
                *credit,
            )
        )
    return create_local_df(spark, rows, _CHANNEL_CREDIT_SCHEMA)


def markov_campaign_values(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Score each campaign by the probability that a visitor in that state eventually converts, via any path."""
    # A state is encoded as its one-digit channel group, followed by a colon and the campaign if there is one.
    transitions = _count_incoming_transitions(
        Models.of(spark, source),
        "concat_ws(':', string(group_no), campaign)",
        through="campaign",
    )
    transitions = materialize(transitions.drop("revenue"), "arrivals")
    states = transitions.groupBy(*aliased_columns(state="target")).agg(
        *aliased_columns(visits="sum(moves)", absorbed="sum(orders)")
    )
    probabilities = compute_absorption_probabilities(
        states, transitions.where("origin IS NOT NULL").drop("orders")
    )
    return probabilities.select(
        *aliased_columns(
            channel_group=group_name_sql("left(state, 1)"),
            campaign="if(length(state) > 1, substr(state, 3), NULL)",
            steps="visits",
            closing_steps="absorbed",
            conversion_probability="probability",
        )
    )
