"""Per-channel time-decay half-lives, learned from converters and non-converters.

A channel's *adstock* at the end of a journey is the sum of its touches, each decayed exponentially by its age. The
log odds of conversion are an intercept plus, for each channel, an effect times ``ln(1 + adstock)``. Ages are measured
back from the last touch for converters and non-converters alike, to avoid target leakage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from touchledger.functions import weights
from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import cents_sum, round_cents
from touchledger.functions.names import CHANNEL_GROUPS, channel_group_index
from touchledger.learning.newton import Loss, log_loss, minimise
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import OUTCOME_COUNTS
from touchledger.operators.groups import GroupedRows
from touchledger.sources.scratch import materialize
from touchledger.sources.tables import create_local_df

_NUM_GROUPS = len(CHANNEL_GROUPS)
# Parameter layout: per-channel effects, per-channel log half-lives, then the intercept. With sparse data, the
# prior keeps effects near 0 and half-lives within a factor of about e of the one-week default.
_PRIOR = np.concatenate(
    [np.zeros(_NUM_GROUPS), np.full(_NUM_GROUPS, np.log(weights.HALF_LIFE_DAYS)), [0.0]]
)
_PRIOR_STRENGTHS = np.concatenate(
    [np.full(_NUM_GROUPS, 0.25), np.ones(_NUM_GROUPS), [0.01]]
)
_FIT_SCHEMA = (
    "group_no tinyint, channel_group string, effect double, half_life_days double, half_life_low double,"
    " half_life_high double"
)


def _aggregate_daily_touches(steps: DataFrame) -> DataFrame:
    daily_touches = steps.groupBy("user_id", "converted", "group_no", "event_date").agg(
        *aliased_columns(touches="count(*)")
    )
    return daily_touches.groupBy("user_id", "converted").agg(
        *aliased_columns(
            days="sort_array(collect_list(struct(group_no, event_date, touches)))",
            last_date="max(event_date)",
        )
    )


def _aggregate_touch_histories(steps: GroupedRows) -> DataFrame:
    """Count users and converters by ``history``: touches per channel and age in days, bounded by the date range."""
    users = steps.transform(_aggregate_daily_touches).rows()
    history_sql = "transform(days, day -> struct(day.group_no, datediff(last_date, day.event_date) AS age, day.touches))"
    return users.groupBy(*aliased_columns(history=history_sql)).agg(
        *aliased_columns(**OUTCOME_COUNTS)
    )


def _partition_loss(
    parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    effects = parameters[:_NUM_GROUPS]
    decay_rates = np.log(2) * np.exp(-parameters[_NUM_GROUPS:-1].clip(-30, 30))
    totals = np.zeros(1 + len(parameters) + len(parameters) ** 2)
    for batch in batches:
        groups, ages, touches = (
            field.to_numpy() for field in batch["history"].flatten().flatten()
        )
        flat_indices = (
            batch["history"].value_parent_indices().to_numpy() * _NUM_GROUPS + groups
        )
        exponents = ages * decay_rates[groups]
        decayed = touches * np.exp(-exponents)
        # Adstock per history and channel, and its derivative with respect to the log half-life.
        adstock = np.bincount(flat_indices, decayed, len(batch) * _NUM_GROUPS).reshape(
            -1, _NUM_GROUPS
        )
        adstock_grad = np.bincount(
            flat_indices, decayed * exponents, len(batch) * _NUM_GROUPS
        ).reshape(-1, _NUM_GROUPS)
        jacobian = np.column_stack(
            [
                np.log1p(adstock),
                effects * adstock_grad / (1 + adstock),
                np.ones(len(batch)),
            ]
        )
        log_odds = np.log1p(adstock) @ effects + parameters[-1]
        loss = log_loss(
            log_odds,
            jacobian,
            batch["users"].to_numpy(),
            batch["converters"].to_numpy(),
        )
        totals += np.concatenate([[loss.value], loss.gradient, loss.curvature.ravel()])
    yield pa.record_batch({"entry": np.arange(len(totals)), "amount": totals})


def fit_half_lives(steps: GroupedRows) -> DataFrame:
    """Fit each channel group's effect and half-life (with a 95% interval), using one Spark pass per iteration."""
    histories = materialize(_aggregate_touch_histories(steps), "histories")
    users, converters = histories.selectExpr(
        "nvl(sum(users), 0)", "nvl(sum(converters), 0)"
    ).first()

    def compute_loss(parameters: np.ndarray) -> Loss:
        num_params = len(parameters)
        totals = np.zeros(1 + num_params + num_params**2)
        partial_sums = histories.mapInArrow(
            partial(_partition_loss, parameters), "entry bigint, amount double"
        )
        for entry, amount in partial_sums.groupBy("entry").sum("amount").collect():
            totals[entry] = amount
        loss = Loss(
            totals[0],
            totals[1 : 1 + num_params],
            totals[1 + num_params :].reshape(num_params, num_params),
        )
        return loss.penalised(parameters - _PRIOR, _PRIOR_STRENGTHS)

    initial_params = np.append(
        _PRIOR[:-1], np.log((converters + 1) / (users - converters + 1))
    )
    # A loss improvement of 0.5 corresponds to moving a parameter by one standard error.
    fitted, loss = minimise(compute_loss, initial_params, min_gain=0.5 + 1e-7 * users)
    std_errors = np.sqrt(np.linalg.inv(loss.curvature).diagonal())
    rows = [
        (
            i,
            group,
            fitted[i],
            *np.exp(
                fitted[_NUM_GROUPS + i]
                + np.array([0.0, -1.96, 1.96]) * std_errors[_NUM_GROUPS + i]
            ),
        )
        for i, group in enumerate(CHANNEL_GROUPS)
    ]
    return create_local_df(histories.sparkSession, rows, _FIT_SCHEMA)


def learned_decay_half_lives(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Fit each channel's half-life and compare its time-decay revenue with that of the fixed one-week half-life."""
    models = Models.of(spark, source)
    fitted = fit_half_lives(models.steps)
    half_lives_sql = ", ".join(
        f"{row.half_life_days:.6e}" for row in sorted(fitted.collect())
    )
    raw_weights = {
        "fixed": weights.time_decay(),
        "learned": weights.time_decay(f"array({half_lives_sql})[int(group_no)]"),
    }
    touches = (
        models.pairs.with_columns(group_no=channel_group_index("channel"))
        .with_columns(**raw_weights)
        .with_totals(
            **{f"{variant}_total": f"sum({variant})" for variant in raw_weights}
        )
        .with_columns(
            **{
                variant: weights.normalise_weight(variant, f"{variant}_total")
                for variant in raw_weights
            }
        )
        .with_columns(
            **{
                variant: round_cents(f"order_value * {variant}")
                for variant in raw_weights
            }
        )
    )
    aggs = aliased_columns(
        touches="count(*)",
        **{f"revenue_{variant}_decay": cents_sum(variant) for variant in raw_weights},
    )
    return (
        broadcast(fitted)
        .join(touches.rows().groupBy("group_no").agg(*aggs), "group_no")
        .drop("group_no")
    )
