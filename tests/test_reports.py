"""Tests for budget plans, projections and journey reports against known results."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    timestamp_at,
    day,
    create_models,
    order,
    collect_sorted,
    query_reference_sql,
    make_touch,
)
from touchledger.attribution.robots import automated_traffic_users
from touchledger.attribution.sweeps import position_split_sweep
from touchledger.journeys.paths import top_conversion_paths
from touchledger.journeys.timing import conversion_survival
from touchledger.reports.costs import budget_reallocation
from touchledger.reports.maturity import projected_weekly_roas
from touchledger.reports.months import model_stability, roas_change_breakdown


def create_single_buyer_models(spark, *campaign_days: tuple[str, int, float, float]):
    """Create models with one single-touch buyer for each (campaign, day, spend, revenue) tuple."""
    return create_models(
        spark,
        raw_events=[
            make_touch(f"{name} {days}", timestamp_at(days), campaign=name)
            for name, days, _, _ in campaign_days
        ],
        conversions=[
            order(f"{name} {days}", timestamp_at(days), revenue)
            for name, days, _, revenue in campaign_days
        ],
        ad_spend=[
            (day(days), "email", name, spend, 1)
            for name, days, spend, _ in campaign_days
        ],
    )


def test_budget_reallocation_matches_reference_bisection(spark, data_dir):
    paid_campaigns_sql = """
        SELECT total_spend::DOUBLE, revenue::DOUBLE FROM stated
        WHERE model = 'linear' AND total_spend > 0 AND channel IS NOT NULL AND campaign IS NOT NULL
        ORDER BY channel, campaign"""
    spend, revenue = np.array(
        query_reference_sql(data_dir, "campaign_totals", paid_campaigns_sql)
    ).T
    low, high = 1e-30, 1e30
    for _ in range(200):
        multiplier = np.sqrt(low * high)
        optimal_spend = np.clip(
            (revenue.clip(0) / multiplier) ** 2 / spend, spend / 2, 2 * spend
        )
        low, high = (
            (multiplier, high)
            if optimal_spend.sum() > spend.sum()
            else (low, multiplier)
        )
    plan_pdf = (
        budget_reallocation(spark, data_dir).orderBy("channel", "campaign").toPandas()
    )
    assert plan_pdf.proposed_spend.to_numpy() == pytest.approx(optimal_spend, rel=1e-9)
    assert plan_pdf.expected_revenue.to_numpy() == pytest.approx(
        revenue * np.sqrt(optimal_spend / spend), rel=1e-9
    )


def test_budget_without_positive_return_is_left_unallocated(spark):
    plan_df = budget_reallocation(
        spark,
        create_single_buyer_models(
            spark, ("good", 0, 10.0, 50.0), ("refunded", 0, 100.0, -5.0)
        ),
    )
    assert collect_sorted(plan_df, "campaign", "proposed_spend") == [
        ("good", 20.0),
        ("refunded", 50.0),
    ]


def test_budget_shift_to_low_roas_campaign_is_reported_as_mix_effect(spark):
    january = [("strong", 0, 80.0, 320.0), ("weak", 0, 20.0, 20.0)]
    february = [("strong", 9, 20.0, 80.0), ("weak", 9, 80.0, 80.0)]
    (change,) = roas_change_breakdown(
        spark, create_single_buyer_models(spark, *january, *february)
    ).collect()
    assert change[2:] == pytest.approx((3.4, 1.6, 0, 0, 0, -1.8, False))


def test_backtested_projection_matches_final_revenue(spark):
    # Each daily cohort produces one immediate order and two more ten days later.
    buyers = [
        (f"{days} {index}", days, delay)
        for days in range(28)
        for index, delay in enumerate((0, 10, 10))
    ]
    models = create_models(
        spark,
        raw_events=[make_touch(user, timestamp_at(days)) for user, days, _ in buyers],
        conversions=[
            order(user, timestamp_at(days + delay)) for user, days, delay in buyers
        ],
    )
    projection_df = projected_weekly_roas(spark, models, as_of=day(27))
    assert collect_sorted(
        projection_df, "week_start", "revenue", "projected_revenue"
    ) == [
        (day(0), 2100.0, 2100.0),
        (day(7), 2100.0, 2100.0),
        (day(14), 1500.0, 2100.0),
        (day(21), 700.0, 2100.0),
    ]


def test_censored_users_do_not_lower_conversion_curve(spark):
    first_touch_days = {"buyer": 0, "browser": 0, "new": 9, "future": 11}
    models = create_models(
        spark,
        raw_events=[
            make_touch(user, timestamp_at(days))
            for user, days in first_touch_days.items()
        ],
        conversions=[order("buyer", timestamp_at(5)), order("new", timestamp_at(14))],
    )
    curve_df = conversion_survival(spark, models, as_of=day(10))
    assert collect_sorted(
        curve_df, "day_no", "at_risk", "converters", "converted_share"
    ) == [(5, 2, 1, 0.5)]


@pytest.mark.usefixtures("either_size")
def test_conversion_paths_collapse_repeats_without_truncation(spark):
    channels = ["email", "direct"] * 40
    events = [
        make_touch("long", timestamp_at(minutes=minute), channel)
        for minute, channel in enumerate(channels)
    ]
    events += [
        make_touch("loyal", timestamp_at(minutes=minute)) for minute in range(80)
    ] + [make_touch("brief", timestamp_at(0))]
    models = create_models(
        spark,
        raw_events=events,
        conversions=[order(u, timestamp_at(1)) for u in ("long", "loyal", "brief")],
    )
    paths_df = top_conversion_paths(spark, models)
    assert collect_sorted(paths_df, "place", "path", "converters") == [
        (1, "email", 2),
        (2, " > ".join(channels), 1),
    ]


def test_burst_must_span_less_than_ten_minutes(spark):
    events = [
        make_touch("robot", timestamp_at(seconds=second)) for second in (0, 1, 599)
    ]
    events += [
        make_touch("person", timestamp_at(seconds=second)) for second in (0, 0, 1, 600)
    ]
    automated_df = automated_traffic_users(
        spark, create_models(spark, raw_events=events), burst_sessions=3
    )
    assert automated_df.collect() == [("robot", 3, 3, timestamp_at(0), "burst")]


@pytest.mark.parametrize("split", ["50/50", "40/40/40", "0/100/0", "-10/70/40"])
def test_rejects_invalid_position_splits(spark, split):
    with pytest.raises(ValueError, match="add up to 100"):
        position_split_sweep(spark, create_models(spark), [split])


def test_epoch_and_future_timestamps_do_not_affect_curve_or_projection(spark):
    users = [
        (f"{days} {index}", days, index) for days in range(28) for index in range(30)
    ]
    events = [make_touch(user, timestamp_at(days)) for user, days, _ in users]
    orders = [
        order(user, timestamp_at(days + delay))
        for user, days, delay in users
        if delay < 10 and days + delay < 28
    ]
    outliers = [
        make_touch("0 29", datetime(1970, 1, 1)),
        make_touch("1 29", timestamp_at(40)),
        make_touch("2 29", timestamp_at(4000)),
    ]
    outliers += [
        make_touch("unset", datetime(1970, 1, 1)),
        make_touch("future", timestamp_at(35)),
    ]
    clean_models, dirty_models = (
        create_models(spark, raw_events=rows, conversions=orders)
        for rows in (events, events + outliers)
    )

    curve_columns = ("day_no", "at_risk", "converters", "converted_share", "as_of")
    assert collect_sorted(
        conversion_survival(spark, dirty_models), *curve_columns, "undated_users"
    ) == [
        (*row, 2)
        for row in collect_sorted(
            conversion_survival(spark, clean_models), *curve_columns
        )
    ]
    projection_columns = ("week_start", "revenue", "projected_revenue", "as_of")
    projection = collect_sorted(
        projected_weekly_roas(spark, dirty_models), *projection_columns
    )
    assert projection == collect_sorted(
        projected_weekly_roas(spark, clean_models), *projection_columns
    )
    assert projection[-1] == (day(21), 2800.0, pytest.approx(7000.0), day(27))


def test_time_to_conversion_starts_at_first_valid_touch(spark):
    events = [
        make_touch("u", datetime(1970, 1, 1), "direct"),
        make_touch("u", timestamp_at(0)),
    ]
    curve_df = conversion_survival(
        spark,
        create_models(
            spark, raw_events=events, conversions=[order("u", timestamp_at(3))]
        ),
    )
    assert collect_sorted(curve_df, "first_channel", "day_no", "converted_share") == [
        ("email", 3, 1.0)
    ]


def test_partial_months_are_flagged_and_aggregated_separately(spark):
    # The day offsets correspond to January 1, February 28 and March 2.
    revenues_by_day = {-26: (200.0, 50.0), 32: (300.0, 80.0), 34: (10.0, 90.0)}
    rows = [
        (name, days, 100.0, revenue)
        for days, revenues in revenues_by_day.items()
        for name, revenue in zip("ab", revenues)
    ]
    models = create_single_buyer_models(
        spark, *rows, ("small", -26, 49.0, 0.0), ("small", 32, 100.0, 900.0)
    )
    assert collect_sorted(
        roas_change_breakdown(spark, models), "report_month", "is_complete"
    ) == [
        (day(5), True),
        (day(33), False),
    ]
    linear_df = model_stability(spark, models).where("model = 'linear'")
    assert collect_sorted(
        linear_df, "is_complete", "campaign_months", "correlation", "flip_share"
    ) == [
        (False, 2, pytest.approx(-1), 0.5),
        (True, 2, pytest.approx(1), 0.0),
    ]
