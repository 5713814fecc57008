"""Logistic regression estimate of how channel exposure affects the odds of conversion."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.names import CHANNEL_GROUPS
from touchledger.learning.newton import Loss, log_loss, minimise, sigmoid
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import aggregate_by_channel_set
from touchledger.sources.tables import create_local_df

_OUTPUT_SCHEMA = (
    "channel_group string, users bigint, odds_ratio double, base_odds double, expected_with double,"
    " expected_without double"
)


def logistic_channel_attribution(
    spark: SparkSession, source: ModelSource, penalty: float = 0.0005
) -> DataFrame:
    """Regress conversion on channel exposure. A channel's credit is ``expected_with`` minus ``expected_without``.

    The objective is the mean log loss plus ``penalty`` times the sum of squared coefficients. Users with the same
    channel set have identical features, so Spark aggregates them to at most 255 rows in one pass and the fit is exact.
    """
    set_counts = np.array(
        sorted(aggregate_by_channel_set(Models.of(spark, source).profiles).collect()),
        dtype=np.int64,
    ).reshape(-1, 3)
    channel_set, users, converters = set_counts.T
    if not 0 < converters.sum() < users.sum():
        return create_local_df(spark, [], _OUTPUT_SCHEMA)
    exposure = channel_set[:, None] >> np.arange(len(CHANNEL_GROUPS)) & 1
    features = np.column_stack([exposure, np.ones(len(set_counts))])
    l2_strengths = np.append(np.full(len(CHANNEL_GROUPS), 2 * penalty), 0.0)

    def compute_loss(weights: np.ndarray) -> Loss:
        mean_loss = log_loss(
            features @ weights, features, users / users.sum(), converters / users.sum()
        )
        return mean_loss.penalised(weights, l2_strengths)

    fitted_weights, _ = minimise(
        compute_loss, np.zeros(len(l2_strengths)), min_gain=1e-14
    )
    log_odds, rows = features @ fitted_weights, []
    for group, exposed, weight in zip(
        CHANNEL_GROUPS, exposure.T * users, fitted_weights[:-1], strict=True
    ):
        if exposed.any():
            expected = exposed @ sigmoid(log_odds), exposed @ sigmoid(log_odds - weight)
            rows.append(
                (
                    group,
                    exposed.sum(),
                    np.exp(weight),
                    np.exp(fitted_weights[-1]),
                    *expected,
                )
            )
    return create_local_df(spark, rows, _OUTPUT_SCHEMA)
