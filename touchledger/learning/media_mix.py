"""Media mix model: the contribution of spend to daily revenue, estimated without touch data.

Revenue is a baseline with trend and seasonality plus one response curve per paid channel. Spend has geometric
adstock and saturates (Jin et al., "Bayesian methods for media mix modeling with carryover and shape effects", 2017).
Every term has a Gaussian prior, so the same model fits any number of days, and short series give large standard
errors. Spark aggregates orders and spend to one row per day, so the date range bounds the size of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.clock import split_on_gaps
from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import money_sum
from touchledger.functions.names import PAID_CHANNELS
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import union_spend_facts
from touchledger.sources.tables import create_local_df

# Shape parameter grid for each channel: the daily carry-over rate, and the half-saturation point as a multiple
# of the channel's mean daily spend.
_CARRY_OVERS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9)
_SHAPES = tuple(product(_CARRY_OVERS, (0.5, 1.0, 2.0, 4.0)))
# Prior scales of the baseline components and the noise, as fractions of mean daily revenue.
_PRIOR_SCALES = {
    "level": 10.0,
    "weekday": 0.2,
    "yearly trend": 1.0,
    "season": 0.1,
    "opening stock": 0.5,
    "noise": 0.1,
}
_PRIOR_NOISE_DAYS = 2
_NOISE_ITERATIONS = 8
_HOLDOUT_FRACTION = 0.2
_DAYS_PER_YEAR = 365.25
_OUTPUT_SCHEMA = (
    "channel string, total_spend double, undated_spend double, carry_over double, half_saturation_spend double,"
    " contribution double, std_error double, revenue_share double, roas double, marginal_roas double,"
    " holdout_error double, holdout_error_without_media double"
)


@dataclass(frozen=True)
class _FitResult:
    """Per-channel shape index, ROAS and ROAS standard error, plus the fit's penalised squared error."""

    shapes: list[int]
    returns: np.ndarray
    errors: np.ndarray
    loss: float


def _collect_daily_totals(models: Models) -> dict[int | None, tuple[float, ...]]:
    """Collect revenue and each paid channel's spend, keyed by epoch day, or by None for undated rows."""
    orders = models.conversions.selectExpr(
        "conversion_date AS report_date", "order_value"
    )
    spend_aggs = {
        channel: money_sum(f"if(channel = '{channel}', total_spend, 0)")
        for channel in PAID_CHANNELS
    }
    by_day = union_spend_facts(orders, models.spend).groupBy(
        *aliased_columns(day="unix_date(report_date)")
    )
    return {
        row.day: row[1:]
        for row in by_day.agg(
            *aliased_columns(revenue=money_sum("order_value"), **spend_aggs)
        ).collect()
    }


def _build_baseline_features(periods: list[np.ndarray]) -> np.ndarray:
    """Build the non-media features, each multiplied by its prior scale.

    Each period has its own intercept, so an outlier date does not shift the others. Spend before a period is unknown,
    so its remaining adstock is modelled with one decaying feature per non-zero carry-over rate.
    """
    days = np.concatenate(periods)
    lengths = [len(period) for period in periods]
    elapsed_days = np.concatenate([period - period[0] for period in periods])[:, None]
    angles = np.outer(days, [1, 2]) * 2 * np.pi / _DAYS_PER_YEAR
    features = {
        "level": np.repeat(np.eye(len(periods)), lengths, axis=0),
        "weekday": days[:, None] % 7 == np.arange(7),
        "yearly trend": elapsed_days / _DAYS_PER_YEAR,
        "season": np.hstack([np.sin(angles), np.cos(angles)]),
        "opening stock": np.array(_CARRY_OVERS[1:]) ** (elapsed_days + 1),
    }
    return np.hstack(
        [columns * _PRIOR_SCALES[name] for name, columns in features.items()]
    )


def _compute_saturations(days: np.ndarray, spend: np.ndarray) -> np.ndarray:
    """Compute saturation, as a fraction of the maximum effect, for each day, channel and shape."""
    carry_over, half_saturation = np.array(_SHAPES).T
    adstock, daily_adstock = 0.0, []
    for gap, scaled_spend in zip(
        np.diff(days, prepend=days[0]), spend / spend.mean(axis=0), strict=True
    ):
        adstock = adstock * carry_over**gap + np.outer(scaled_spend, 1 - carry_over)
        daily_adstock.append(adstock)
    return np.array(daily_adstock) / (np.array(daily_adstock) + half_saturation)


def _fit_returns(
    responses: np.ndarray, shapes: list[int], revenue: np.ndarray, ridge: float
) -> _FitResult:
    """Fit a non-negative ridge regression by enumerating channel subsets. Assumes unit-variance errors."""
    num_channels = len(shapes)
    features = responses[:, range(num_channels), shapes]
    gram = features.T @ features + ridge * np.eye(num_channels)
    moments = features.T @ revenue
    subsets = np.array(list(product((0.0, 1.0), repeat=num_channels)))
    systems = gram * subsets[:, :, None] * subsets[:, None, :] + np.eye(
        num_channels
    ) * (1 - subsets[:, None, :])
    solutions = np.linalg.solve(systems, (moments * subsets)[:, :, None])[:, :, 0]
    returns = max(solutions[(solutions >= 0).all(axis=1)], key=moments.dot)
    loss = max(revenue @ revenue - moments @ returns, 0.0)
    return _FitResult(shapes, returns, np.sqrt(np.linalg.inv(gram).diagonal()), loss)


def _fit_shapes(responses: np.ndarray, revenue: np.ndarray, ridge: float) -> _FitResult:
    """Select each channel's shape by coordinate descent until the loss stops improving."""
    best, previous = (
        _fit_returns(responses, [0] * responses.shape[1], revenue, ridge),
        None,
    )
    while best is not previous:
        previous = best
        for channel in range(responses.shape[1]):
            candidates = [
                [*best.shapes[:channel], shape, *best.shapes[channel + 1 :]]
                for shape in range(len(_SHAPES))
            ]
            fits = (
                _fit_returns(responses, shapes, revenue, ridge) for shapes in candidates
            )
            best = min(best, *fits, key=lambda fit: fit.loss)
    return best


def _fit_model(
    baseline: np.ndarray, responses: np.ndarray, revenue: np.ndarray
) -> tuple[_FitResult, np.ndarray]:
    """Fit the media responses and return the fit along with the baseline coefficients.

    The baseline is marginalised out by whitening the daily series against it. Whitening depends on the noise scale,
    which is re-estimated iteratively to give the whitened residuals unit variance.
    """
    scale = np.abs(revenue).mean() or 1.0
    # The prior scale for ROAS is the value it would have if spend explained half of all revenue.
    prior_roas = max(
        scale * len(revenue) / 2 / max(responses[:, :, -1].sum(), 1.0), 1.0
    )
    u, s, vt = np.linalg.svd(baseline * scale, full_matrices=False)
    noise = prior_noise = _PRIOR_SCALES["noise"] * scale
    for _ in range(_NOISE_ITERATIONS):
        damped_u = u * (1 - noise / np.hypot(noise, s))
        whitened = (
            (x - np.tensordot(damped_u, np.tensordot(u.T, x, 1), 1)) / noise
            for x in (responses, revenue)
        )
        fit = _fit_shapes(*whitened, ridge=prior_roas**-2)
        noise = np.sqrt(
            (fit.loss * noise**2 + _PRIOR_NOISE_DAYS * prior_noise**2)
            / (len(revenue) + _PRIOR_NOISE_DAYS)
        )
    residuals = revenue - _predict_media_revenue(responses, fit)
    return fit, scale * vt.T @ (s / (s**2 + noise**2) * (u.T @ residuals))


def _predict_media_revenue(responses: np.ndarray, fit: _FitResult) -> np.ndarray:
    return responses[:, range(len(fit.shapes)), fit.shapes] @ fit.returns


def _holdout_rmse(
    baseline: np.ndarray, responses: np.ndarray, revenue: np.ndarray
) -> float | None:
    """Train on the earlier days and return the RMSE on the rest, or None if the holdout set is empty."""
    train_size = round(len(revenue) * (1 - _HOLDOUT_FRACTION))
    fit, baseline_coefs = _fit_model(
        baseline[:train_size], responses[:train_size], revenue[:train_size]
    )
    residuals = (
        revenue - baseline @ baseline_coefs - _predict_media_revenue(responses, fit)
    )[train_size:]
    return np.sqrt(np.mean(residuals**2)) if len(residuals) else None


def media_mix_model(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Estimate each paid channel's revenue contribution from its spend, as a cross-check on touch-based attribution.

    Every day with an order or spend is fitted, and missing days within a period are zero-filled. Returns one row per
    paid channel, or no rows if no input is dated. ``marginal_roas`` is the return on the last dollar. Near-constant
    spend is uninformative, which shows in ``std_error`` and in a holdout error no lower than that without media.
    """
    daily_totals = _collect_daily_totals(Models.of(spark, source))
    zero_row = (0.0,) * (1 + len(PAID_CHANNELS))
    undated_spend = daily_totals.pop(None, zero_row)[1:]
    if not daily_totals:
        return create_local_df(spark, [], _OUTPUT_SCHEMA)
    periods = [
        np.arange(period[0], period[-1] + 1) for period in split_on_gaps(daily_totals)
    ]
    days = np.concatenate(periods)
    series = np.array([daily_totals.get(day, zero_row) for day in days])
    revenue = series[:, 0]
    spend_totals = series[:, 1:].sum(axis=0)
    active_channels = np.flatnonzero(spend_totals)
    baseline = _build_baseline_features(periods)
    saturations = _compute_saturations(days, series[:, 1 + active_channels])
    # Scale each response to sum to the channel's spend, so its coefficient is the channel's ROAS.
    responses = (
        saturations / saturations.sum(axis=0) * spend_totals[active_channels, None]
    )
    fit, _ = _fit_model(baseline, responses, revenue)
    holdout_errors = [
        _holdout_rmse(baseline, media, revenue)
        for media in (responses, responses[:, :0])
    ]

    effects = [(None, None, 0.0, 0.0, 0.0, None, None)] * len(PAID_CHANNELS)
    for index, (channel, shape, roas, std_error) in enumerate(
        zip(active_channels, fit.shapes, fit.returns, fit.errors, strict=True)
    ):
        (carry_over, half_saturation), saturation, total_spend = (
            _SHAPES[shape],
            saturations[:, index, shape],
            spend_totals[channel],
        )
        revenue_share = roas * total_spend / revenue.sum() if revenue.sum() else None
        marginal_roas = roas * (saturation @ (1 - saturation)) / saturation.sum()
        curve_params = (
            (carry_over, half_saturation * total_spend / len(days))
            if roas
            else (None, None)
        )
        effects[channel] = (
            *curve_params,
            roas * total_spend,
            std_error * total_spend,
            revenue_share,
            roas,
            marginal_roas,
        )
    channels = zip(PAID_CHANNELS, spend_totals, undated_spend, effects, strict=True)
    return create_local_df(
        spark,
        [(*spend, *effect, *holdout_errors) for *spend, effect in channels],
        _OUTPUT_SCHEMA,
    )
