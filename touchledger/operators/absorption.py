"""Absorption probabilities for every state of a large sparse Markov chain.

The probabilities solve ``x = b + Qx``. Fixed-point iteration always converges but can be very slow. To speed it up,
paths of single-exit states are first compressed by pointer doubling. Then, every few sweeps, the corrections are
combined to minimize the residual using reduced rank extrapolation (Sidi, "Vector Extrapolation Methods with
Applications", 2017). States with no path to absorption stay exactly 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchledger.functions.columns import aliased_columns
from touchledger.operators.skew import HeavyKeys, find_heavy_keys, salted_join
from touchledger.sources.scratch import materialize

_TOLERANCE = 1e-13
_SWEEPS_PER_CYCLE = 8


def _compute_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute extrapolation weights for the corrections ``r[0..k-1]`` of ``k`` sweeps; plain iteration uses all ones.

    ``gram_matrix`` holds the inner products of ``r[j] - r[j + 1]`` for each ``j``, followed by the residual ``r[k]``.
    """
    norms = np.sqrt(gram_matrix.diagonal()[:-1])
    norms[norms == 0] = 1.0
    scaled = gram_matrix[:-1, :-1] / np.outer(norms, norms)
    adjustments = (
        np.linalg.lstsq(scaled, gram_matrix[:-1, -1] / norms, rcond=1e-12)[0] / norms
    )
    # Extrapolation can stall when it barely reduces the residual, whereas plain iteration cannot.
    should_extrapolate = adjustments @ gram_matrix[:-1, -1] > 0.1 * gram_matrix[-1, -1]
    return 1.0 + adjustments * should_extrapolate


def _compute_transition_probabilities(
    states: DataFrame, transition_counts: DataFrame
) -> DataFrame:
    """Compute the transition probability (``share``) from ``origin`` to ``target``; a null target means absorption.

    Self-loops are excluded because they do not affect where a walk ends. ``is_passage`` flags states with at most
    one successor state.
    """
    exit_aggs = aliased_columns(
        stays="sum(if(origin = target, moves, 0))", exits="count_if(origin <> target)"
    )
    origins = states.withColumnRenamed("state", "origin").join(
        transition_counts.groupBy("origin").agg(*exit_aggs), "origin", "left"
    )
    origins = origins.select(
        "origin",
        *aliased_columns(
            leaving="visits - coalesce(stays, 0)", is_passage="coalesce(exits, 0) <= 1"
        ),
    )
    outgoing = transition_counts.where("origin <> target").select(
        "origin", "target", "moves"
    )
    outgoing = outgoing.union(states.selectExpr("state", "NULL", "absorbed"))
    transitions = salted_join(
        outgoing, origins, find_heavy_keys(transition_counts, "origin")
    )
    return materialize(
        transitions.selectExpr(
            "origin", "is_passage", "target", "moves / leaving AS share"
        ),
        "shares",
    )


def _compress_paths(transitions: DataFrame) -> DataFrame:
    """Redirect transitions past single-exit states, doubling the skipped path length on each iteration.

    In a cycle of single-exit states, each iteration squares the probability of continuing until it underflows to 0.
    """
    while True:
        shortcuts = transitions.where("is_passage").selectExpr(
            "origin AS target", "target AS beyond", "share AS passing"
        )
        if shortcuts.join(
            transitions.select("target").distinct(), "target", "left_semi"
        ).isEmpty():
            return transitions
        redirected = salted_join(
            transitions, shortcuts, find_heavy_keys(transitions, "target"), "left"
        )
        redirected = redirected.groupBy(
            "origin",
            "is_passage",
            *aliased_columns(target="if(passing IS NULL, target, beyond)"),
        )
        redirected = redirected.agg(
            *aliased_columns(share="sum(share * coalesce(passing, 1))")
        )
        transitions = materialize(
            redirected.where("share > 0 OR target IS NULL"), "shares"
        )


def _run_sweep(
    states: DataFrame,
    edges: DataFrame,
    heavy_keys: HeavyKeys,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Multiply the transition matrix by the vector in ``input_col`` and add the result as ``output_col``.

    Each state has a self-loop with a null ``share`` that carries its existing columns through the join. This way
    the states are read once, and sweeps can be chained in one plan that reuses a single shuffle of the edges.
    """
    passthrough = {
        name: f"sum(if(share IS NULL, {name}, 0))" for name in states.columns[1:]
    }
    joined = salted_join(
        edges,
        states.withColumnRenamed("state", "target").hint("shuffle_hash"),
        heavy_keys,
    )
    return joined.groupBy(*aliased_columns(state="origin")).agg(
        *aliased_columns(
            **passthrough, **{output_col: f"sum(nvl(share, 0) * {input_col})"}
        )
    )


def _solve_absorption(transitions: DataFrame) -> DataFrame:
    """Iterate until the residual is within tolerance and return each ``state`` with its ``probability``."""
    edges = transitions.selectExpr(
        "origin",
        "nvl(target, origin) AS target",
        "if(target IS NULL, NULL, share) AS share",
    )
    heavy_keys = find_heavy_keys(edges, "target")
    sweeps = range(_SWEEPS_PER_CYCLE)
    differences = [f"(r{sweep} - r{sweep + 1})" for sweep in sweeps] + [
        f"r{_SWEEPS_PER_CYCLE}"
    ]
    inner_products = [
        f"nvl(sum({left} * {right}), 0)"
        for left in differences
        for right in differences
    ]
    states = transitions.where("target IS NULL").selectExpr(
        "origin AS state", "share AS direct", "share AS probability"
    )
    while True:
        states = _run_sweep(states, edges, heavy_keys, "probability", "r0").withColumn(
            "r0", expr("direct + r0 - probability")
        )
        for sweep in sweeps:
            states = _run_sweep(states, edges, heavy_keys, f"r{sweep}", f"r{sweep + 1}")
        residuals = materialize(states, "sweeps")
        weights = _compute_mixing_weights(
            np.reshape(
                residuals.selectExpr(*inner_products).first(),
                (_SWEEPS_PER_CYCLE + 1, -1),
            )
        )
        correction = " + ".join(f"{weights[sweep]:.17e} * r{sweep}" for sweep in sweeps)
        residual_reduction = " + ".join(
            f"{weights[sweep]:.17e} * {differences[sweep]}" for sweep in sweeps
        )
        states = residuals.selectExpr(
            "state", "direct", f"probability + {correction} AS probability"
        )
        if residuals.where(
            f"abs(r0 - ({residual_reduction})) > {_TOLERANCE}"
        ).isEmpty():
            return states.drop("direct")


def compute_absorption_probabilities(
    states: DataFrame, transition_counts: DataFrame
) -> DataFrame:
    """Add the ``probability`` that a walk starting from each state is eventually absorbed.

    ``states`` has one row per ``state`` with its ``visits`` and how many of them were immediately ``absorbed``.
    ``transition_counts``, which should be materialized, holds the number of ``moves`` from each ``origin`` to each
    ``target``. The remaining visits leave the chain. Every walk must terminate, which holds for counts derived
    from observed walks.

    Regardless of chain size, each sweep runs as a join, salted for skewed targets.
    """
    solved = states.join(
        _solve_absorption(
            _compress_paths(
                _compute_transition_probabilities(states, transition_counts)
            )
        ),
        "state",
    )
    return solved.withColumn(
        "probability", expr("least(greatest(probability, 0D), 1D)")
    )
