"""Tests that statistical models meet optimality conditions, predict held-out users and recover simulated effects."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    day,
    create_models,
    order,
    collect_sorted,
    query_reference_sql,
    make_touch,
    write_data_dir,
)
from touchledger.definitions import has_definition
from touchledger.functions.names import CHANNELS, PAID_CHANNELS
from touchledger.jobs import JOBS
from touchledger.learning.channel_odds import logistic_channel_attribution
from touchledger.learning.half_lives import learned_decay_half_lives
from touchledger.learning.incrementality import channel_incrementality
from touchledger.learning.media_mix import media_mix_model
from touchledger.learning.scoring import conversion_propensity, order_value_model
from touchledger.learning.segments import journey_segments
from touchledger.models.lineage import Models


def step_counts(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return each user's step count per channel group and whether they converted."""
    steps = run_reference_sql(data_dir, "journey_steps").to_pandas()
    return (
        pd.crosstab(steps.user_id, steps.channel_group),
        steps.groupby("user_id").converted.first(),
    )


def override_table(models: Models, table: str, df) -> Models:
    return Models(lambda name: df if name == table else models.raw(name))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if not has_definition(name) and name != "profile_model_columns"
    ],
)
def test_empty_input_returns_no_rows(spark, name):
    assert JOBS[name](spark, create_models(spark)).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        conversion_propensity,
        order_value_model,
        learned_decay_half_lives,
        media_mix_model,
        channel_incrementality,
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_rows_produce_finite_metrics(spark, odd_dir, job):
    metrics = [
        value
        for row in job(spark, odd_dir).collect()
        for value in row
        if isinstance(value, float)
    ]
    assert metrics and np.isfinite(metrics).all()


def test_channel_odds_minimise_the_penalised_loss(spark, data_dir):
    counts, converted = step_counts(data_dir)
    fit = (
        logistic_channel_attribution(spark, data_dir)
        .toPandas()
        .set_index("channel_group")
        .loc[counts.columns]
    )
    exposures = (counts > 0).to_numpy(float)
    weights = np.log(fit.odds_ratio.to_numpy())
    odds = fit.base_odds.iloc[0] * np.exp(exposures @ weights)
    residuals = odds / (1 + odds) - converted.to_numpy()
    assert residuals.mean() == pytest.approx(0, abs=1e-10)
    assert exposures.T @ residuals / len(
        exposures
    ) + 2 * 0.0005 * weights == pytest.approx(0, abs=1e-10)
    assert fit.users.to_numpy() == pytest.approx(exposures.sum(axis=0))
    assert fit.expected_with.to_numpy() == pytest.approx(
        exposures.T @ (odds / (1 + odds))
    )
    odds_without = odds[:, None] / np.exp(weights)
    assert fit.expected_without.to_numpy() == pytest.approx(
        (exposures * odds_without / (1 + odds_without)).sum(axis=0)
    )


def test_segments_converge_with_inertia_at_most_main_channel_baseline(spark, data_dir):
    counts, _ = step_counts(data_dir)
    channel_shares = counts.div(counts.sum(axis=1), axis=0)
    users = (
        journey_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .loc[channel_shares.index]
    )

    def squared_distances(groups: pd.Series) -> np.ndarray:
        return (
            ((channel_shares - channel_shares.groupby(groups).transform("mean")) ** 2)
            .sum(axis=1)
            .to_numpy()
        )

    centroids = channel_shares.groupby(users.segment).mean().to_numpy()
    min_distances = (
        ((channel_shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert users.main_channel.tolist() == channel_shares.idxmax(axis=1).tolist()
    assert users.distance.to_numpy() == pytest.approx(
        squared_distances(users.segment), abs=1e-6
    )
    assert np.mean(users.distance - min_distances <= 0.001) >= 0.99
    assert users.distance.sum() <= squared_distances(users.main_channel).sum()
    assert (
        users.groupby(channel_shares.apply(tuple, axis=1)).segment.nunique().max() == 1
    )


def test_propensity_ranks_buyers_higher_using_only_first_day_events(spark, sample_dir):
    scores_df = conversion_propensity(spark, sample_dir)
    expected_sql = """
        SELECT user_id, event_timestamp, (conversion_timestamp <= event_timestamp + INTERVAL 360 HOUR) IS TRUE
        FROM stated
        WHERE event_timestamp >= '2025-01-30'
            AND (conversion_timestamp <= event_timestamp + INTERVAL 24 HOUR) IS NOT TRUE
        ORDER BY user_id"""
    assert collect_sorted(
        scores_df, "user_id", "first_seen", "bought"
    ) == query_reference_sql(sample_dir, "user_profiles", expected_sql)
    users = scores_df.toPandas()
    num_buyers = users.bought.sum()
    num_non_buyers = (~users.bought).sum()
    roc_auc = (
        users.score.rank()[users.bought].sum() - num_buyers * (num_buyers + 1) / 2
    ) / (num_buyers * num_non_buyers)
    assert roc_auc > 0.59

    models = Models.from_folder(spark, sample_dir)
    is_early = expr(
        "event_timestamp <= min(event_timestamp) OVER (PARTITION BY user_id) + INTERVAL 24 HOURS"
    )
    first_day_df = models.events.withColumn("is_early", is_early).where("is_early")
    assert_same_rows(
        conversion_propensity(
            spark, override_table(models, "raw_events", first_day_df)
        ),
        scores_df,
    )


def test_order_value_model_beats_mean_baseline_without_target_leakage(
    spark, sample_dir
):
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions_df = order_value_model(spark, sample_dir)
    training_sql = "SELECT avg(ln(order_value)) FROM stated WHERE order_value > 0 AND conversion_timestamp < '2025-02-01'"
    ((training_mean,),) = query_reference_sql(sample_dir, "user_profiles", training_sql)
    orders = predictions_df.toPandas()
    actual = np.log(orders.order_value)
    assert len(orders) >= 1000
    assert np.mean((actual - orders.predicted_log_value) ** 2) < 0.97 * np.mean(
        (actual - training_mean) ** 2
    )

    models = Models.from_folder(spark, sample_dir)
    inflated_value = expr(
        "order_value * if(conversion_timestamp >= '2025-02-01', 9, 1)"
    )
    inflated_models = override_table(
        models,
        "conversions",
        models.raw("conversions").withColumn("order_value", inflated_value),
    )
    assert_same_rows(
        order_value_model(spark, inflated_models).drop("order_value"),
        predictions_df.drop("order_value"),
    )


def test_predictions_are_neutral_without_training_data(spark):
    models = create_models(
        spark,
        raw_events=[make_touch("u", timestamp_at(9))],
        conversions=[order("u", timestamp_at(12))],
    )
    assert order_value_model(spark, models).collect() == [("u", 100.0, 0.0)]
    assert conversion_propensity(spark, models).collect() == [
        ("u", datetime(2025, 2, 5), True, 0.5)
    ]


def test_recovers_simulated_half_lives(spark, tmp_path):
    rng = np.random.default_rng(5)
    true_half_lives = {"email": 2.0, "referral": 15.0}
    events = []
    orders = []
    for user in map(str, range(12_000)):
        ages = {
            channel: int(rng.integers(25))
            for channel in true_half_lives
            if rng.random() < 0.6
        }
        events += [
            make_touch(user, timestamp_at(-age), channel)
            for channel, age in {**ages, "direct": 0}.items()
        ]
        log_odds = -2 + sum(
            4 * np.log1p(0.5 ** (age / true_half_lives[channel]))
            for channel, age in ages.items()
        )
        if rng.logistic() < log_odds:
            orders.append(order(user, timestamp_at(0)))
    half_lives_df = learned_decay_half_lives(
        spark, write_data_dir(tmp_path, {"raw_events": events, "conversions": orders})
    )
    channels = half_lives_df.toPandas().set_index("channel_group")
    assert channels.half_life_days[list(true_half_lives)].to_dict() == pytest.approx(
        true_half_lives, rel=0.2
    )
    assert (
        channels.revenue_learned_decay["email"] < channels.revenue_fixed_decay["email"]
    )
    assert channels.revenue_learned_decay.sum() == pytest.approx(
        100.0 * len(orders), rel=1e-4
    )


def test_media_mix_separates_simulated_effect_from_seasonality_and_ineffective_spend(
    spark,
):
    rng = np.random.default_rng(6)
    adstock = 0.0
    spend = []
    orders = []
    for day_index in range(180):
        search_spend, email_spend = rng.uniform(1, 200, 2)
        adstock = 0.5 * adstock + 0.5 * search_spend
        revenue = (
            2000
            + 300 * (day_index % 7 == 5)
            + 600 * adstock / (adstock + 100)
            + rng.normal(0, 5)
        )
        spend += [
            (day(day_index), "paid_search", "a", search_spend, 1),
            (day(day_index), "email", "b", email_spend, 1),
        ]
        orders.append(order(str(day_index), timestamp_at(day_index), revenue))
    models = create_models(spark, ad_spend=spend, conversions=orders)
    fit = {row.channel: row for row in media_mix_model(spark, models).collect()}
    assert (fit["paid_search"].carry_over, fit["paid_search"].roas) == (
        0.5,
        pytest.approx(3.0, rel=0.15),
    )
    assert fit["paid_search"].marginal_roas < fit["paid_search"].roas
    assert fit["email"].roas < 0.3
    assert fit["email"].holdout_error < fit["email"].holdout_error_without_media / 4


def test_matching_separates_causal_lift_from_selection_bias(spark):
    # Referral users convert at 50% and direct users at 10%. Email mostly reaches referral users and has no lift;
    # paid search adds 20 percentage points.
    cohorts = [
        (("referral", "email"), 80, 40),
        (("referral",), 20, 10),
        (("direct", "email"), 20, 2),
        (("direct",), 80, 8),
        (("direct", "paid_search"), 50, 15),
    ]
    events, orders = [], []
    for channels, num_users, num_buyers in cohorts:
        events += [
            make_touch(f"{channels}{user}", timestamp_at(0), channel)
            for user in range(num_users)
            for channel in channels
        ]
        orders += [
            order(f"{channels}{user}", timestamp_at(9)) for user in range(num_buyers)
        ]
    effects_df = channel_incrementality(
        spark, create_models(spark, raw_events=events, conversions=orders)
    )
    email, search = effects_df.orderBy("channel").collect()
    assert (email.lift, email.naive_lift) == pytest.approx((0.0, 0.2))
    assert (search.lift, search.incremental_conversions) == pytest.approx((0.2, 10.0))
    assert email.incremental_low < 0 < search.incremental_low


@pytest.mark.parametrize("email_works", [False, True])
def test_incrementality_is_not_biased_by_shorter_buyer_exposure_windows(
    spark, tmp_path, email_works
):
    # Ten users share each journey. Three of them convert after 1, 7 and 15 days, regardless of channel exposure.
    rng, events, orders = (
        np.random.default_rng(7),
        [make_touch("unset", datetime(1970, 1, 1))],
        [],
    )
    for journey in range(2000):
        start, num_touches, users = (
            rng.uniform(0, 14),
            rng.integers(1, 9),
            [f"{journey} {i}" for i in range(10)],
        )
        touches = list(
            zip(
                [0, *rng.uniform(0, 20, num_touches - 1)],
                rng.choice(CHANNELS, num_touches).tolist(),
                strict=True,
            )
        )
        events += [
            make_touch(user, timestamp_at(start + delay), channel)
            for user in users
            for delay, channel in touches
        ]
        orders += [
            order(user, timestamp_at(start + delay))
            for user, delay in zip(users, (1, 7, 15))
        ]
        if email_works and any(
            delay <= 3 and channel == "email" for delay, channel in touches
        ):
            orders.append(order(users[-1], timestamp_at(start + 10), 1.0))
    data_dir = write_data_dir(tmp_path, {"raw_events": events, "conversions": orders})
    rows = channel_incrementality(spark, data_dir).collect()
    assert {row.channel for row in rows} == set(PAID_CHANNELS)
    for row in rows:
        expected_incremental = (
            sum(value == 1.0 for *_, value in orders) if row.channel == "email" else 0
        )
        assert row.incremental_conversions == pytest.approx(
            expected_incremental, abs=1e-6
        )
        assert (
            row.incremental_low
            < expected_incremental
            < row.incremental_high
            < row.incremental_low + 350
        )
        assert row.matched_users < 0.7 * row.exposed_users and row.undated_users == (
            row.channel == "email"
        )


def fit_twenty_day_media_mix(spark, *extra_orders):
    """Fit the media mix model on 20 days of paid search data, including one day with no spend or orders."""
    rng = np.random.default_rng(8)
    daily_spend = {
        day_index: rng.uniform(80, 120) for day_index in range(20) if day_index != 9
    }
    orders = [
        order(str(n), timestamp_at(n), 900 + 2 * amount + rng.normal(0, 99))
        for n, amount in daily_spend.items()
    ]
    spend = [
        (day(day_index), "paid_search", "a", amount, 1)
        for day_index, amount in daily_spend.items()
    ]
    models = create_models(
        spark,
        ad_spend=[*spend, (None, "email", "b", 7.0, 1)],
        conversions=[*orders, *extra_orders],
    )
    return {row.channel: row for row in media_mix_model(spark, models).collect()}


def test_short_series_returns_all_paid_channels_with_large_standard_error(spark):
    fit = fit_twenty_day_media_mix(spark)
    assert set(fit) == set(PAID_CHANNELS)
    assert fit["paid_search"].std_error > 0.3 * fit["paid_search"].total_spend
    assert (
        fit["email"].total_spend,
        fit["email"].undated_spend,
        fit["email"].roas,
    ) == (0, 7.0, None)
    assert media_mix_model(
        spark, create_models(spark, conversions=[order("u", timestamp_at(0))])
    ).count() == len(PAID_CHANNELS)


@pytest.mark.parametrize(
    "days",
    [-2, 0, 22],
    ids=["before any spend", "on the first day", "after the last spend"],
)
def test_media_mix_fit_covers_full_date_range(spark, days):
    perturbed_fit = fit_twenty_day_media_mix(
        spark, order("more", timestamp_at(days), 500.0)
    )
    assert perturbed_fit["paid_search"].roas != pytest.approx(
        fit_twenty_day_media_mix(spark)["paid_search"].roas, rel=1e-3
    )


def test_order_at_unix_epoch_does_not_pad_series_with_empty_days(spark):
    perturbed_fit = fit_twenty_day_media_mix(
        spark, order("stray", datetime(1970, 1, 1))
    )
    assert perturbed_fit["paid_search"].roas == pytest.approx(
        fit_twenty_day_media_mix(spark)["paid_search"].roas, rel=0.05
    )
