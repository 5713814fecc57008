"""Tests that Markov attribution matches a direct solution of the chain built from user journeys."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import (
    timestamp_at,
    create_models,
    collect_sorted,
    query_reference_sql,
    make_touch,
)
from touchledger.attribution.markov import (
    markov_campaign_values,
    markov_channel_attribution,
)


def load_journeys(data_dir: str, state_expr: str) -> list[tuple]:
    """Return each user's state sequence and order value (None if they did not convert)."""
    query = f"SELECT list({state_expr} ORDER BY step_no), order_value FROM stated GROUP BY user_id, order_value"
    return query_reference_sql(data_dir, "journey_steps", query)


def conversion_probabilities(journeys: list[tuple], removed: object = None) -> dict:
    """Return each state's conversion probability, treating paths that reach ``removed`` as non-converting."""
    visits = Counter(state for states, _ in journeys for state in states)
    state_index = {state: index for index, state in enumerate(visits)}
    coefficients = np.diag([float(count) for count in visits.values()])
    conversions = np.zeros(len(visits))
    for states, value in journeys:
        for from_state, to_state in zip(states, states[1:]):
            coefficients[state_index[from_state], state_index[to_state]] -= (
                from_state != removed
            )
        conversions[state_index[states[-1]]] += (
            value is not None and states[-1] != removed
        )
    return dict(zip(visits, np.linalg.solve(coefficients, conversions), strict=True))


def test_channels_are_credited_by_their_removal_effects(spark, data_dir):
    journeys = load_journeys(data_dir, "channel_group")
    order_values = [value for _, value in journeys if value is not None]
    removal_probs = {}
    for channel in conversion_probabilities(journeys):
        state_probs = conversion_probabilities(journeys, removed=channel)
        removal_probs[channel] = np.mean(
            [state_probs[states[0]] for states, _ in journeys]
        )
    effects = {
        channel: 1 - prob * len(journeys) / len(order_values)
        for channel, prob in removal_probs.items()
    }

    rows = markov_channel_attribution(spark, data_dir).collect()
    assert {row.channel_group for row in rows} == effects.keys()
    for channel, *metrics in rows:
        share = effects[channel] / sum(effects.values())
        expected = [
            removal_probs[channel],
            effects[channel],
            share,
            share * len(order_values),
            share * sum(order_values),
        ]
        assert metrics == pytest.approx(expected, rel=1e-9)


def test_attribution_is_null_without_conversions(spark):
    rows = markov_channel_attribution(
        spark, create_models(spark, raw_events=[make_touch("u", timestamp_at(0))])
    ).collect()
    assert rows == [("email", 0.0, None, None, None, None)]


def test_campaigns_are_scored_by_conversion_probability(spark, data_dir):
    journeys = load_journeys(data_dir, "(channel_group, campaign)")
    visits = Counter(state for states, _ in journeys for state in states)
    last_touch_conversions = Counter(
        states[-1] for states, value in journeys if value is not None
    )
    expected = {
        state: (
            visits[state],
            last_touch_conversions[state],
            pytest.approx(prob, abs=1e-10),
        )
        for state, prob in conversion_probabilities(journeys).items()
    }
    values_df = markov_campaign_values(spark, data_dir)
    assert {
        row[:2]: row[2:] for row in collect_sorted(values_df, *values_df.columns)
    } == expected
