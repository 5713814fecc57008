"""Edge-case tests for each job, with hand-calculated expected results."""

from __future__ import annotations

import pytest

from tests.support import (
    timestamp_at,
    day,
    create_models,
    order,
    collect_sorted,
    make_touch,
)
from touchledger.jobs import JOBS


def result(spark, job, *columns, **tables):
    return collect_sorted(JOBS[job](spark, create_models(spark, **tables)), *columns)


def test_shapley_value_is_negative_for_channel_that_lowers_conversion_rate(spark):
    # Conversion rates: 1 for email only, 0 for direct only, and 1/2 across all four users.
    journeys = {
        "a": ["email", "email"],
        "b": ["direct"],
        "c": ["direct"],
        "d": ["direct", "email"],
    }
    events = [
        make_touch(user, timestamp_at(step), channel)
        for user, path in journeys.items()
        for step, channel in enumerate(path)
    ]
    columns = ("channel_group", "users", "shapley_value", "attributed_conversions")
    orders = [order("a", timestamp_at(5)), order("d", timestamp_at(5))]
    assert result(
        spark,
        "shapley_channel_attribution",
        *columns,
        raw_events=events,
        conversions=orders,
    ) == [
        ("direct", 3, -0.25, -1.0),
        ("email", 2, 0.75, 3.0),
    ]


def test_repeat_order_attribution_merges_orders_and_includes_touch_with_same_timestamp(
    spark,
):
    events = [
        make_touch("u", timestamp_at(1)),
        make_touch("u", timestamp_at(2), "direct"),
        make_touch("u", timestamp_at(3), None),
        make_touch("u", timestamp_at(9)),
    ]
    orders = [
        order("u", timestamp_at(1), 10.0),
        order("u", timestamp_at(1), 10.0),
        order("u", timestamp_at(1), 5.0),
        order("u", timestamp_at(4), 40.0),
    ]
    columns = (
        "order_kind",
        "channel",
        "touches",
        "revenue_first_touch",
        "revenue_last_touch",
        "revenue_linear",
    )
    assert result(
        spark,
        "repeat_order_attribution",
        *columns,
        raw_events=events,
        conversions=orders,
    ) == [
        ("first", "email", 1, 15.0, 15.0, 15.0),
        ("repeat", None, 1, 0.0, 40.0, 20.0),
        ("repeat", "direct", 1, 40.0, 0.0, 20.0),
    ]


def test_stitched_attribution_deduplicates_sessions_and_keeps_first_order(spark):
    events = [
        make_touch("old", timestamp_at(0), "referral"),
        make_touch("old", timestamp_at(1), session="both"),
    ]
    events.append(make_touch("new", timestamp_at(2), "direct", session="both"))
    orders = [
        order("new", timestamp_at(3), 80.0),
        order("old", timestamp_at(3), 60.0),
        order("old", timestamp_at(8), 5.0),
    ]
    columns = (
        "channel",
        "touches",
        "stitched_persons",
        "revenue_first_touch",
        "revenue_u_shaped",
    )
    assert result(
        spark,
        "stitched_attribution",
        *columns,
        raw_events=events * 2,
        conversions=orders,
    ) == [
        ("email", 1, 1, 0.0, 24.0),
        ("referral", 1, 1, 60.0, 24.0),
    ]


def test_cleaned_traffic_removes_bots_and_duplicates(spark):
    events = [
        make_touch("robot", timestamp_at(seconds=second), "referral")
        for second in range(20)
    ]
    events += [make_touch("u", timestamp_at(0))] * 3 + [
        make_touch("u", timestamp_at(1), "direct")
    ]
    columns = (
        "model",
        "channel",
        "touches_before",
        "touches_after",
        "revenue_before",
        "revenue_after",
    )
    orders = [order("robot", timestamp_at(2)), order("u", timestamp_at(2))]
    rows = result(
        spark,
        "cleaned_traffic_attribution",
        *columns,
        raw_events=events,
        conversions=orders,
    )
    assert [row[1:] for row in rows if row[0] == "linear"] == [
        ("direct", 1, 1, 25.0, 50.0),
        ("email", 3, 1, 75.0, 50.0),
        ("referral", 20, 0, 100.0, 0.0),
    ]


def test_funnel_requires_stages_in_order_without_skipping(spark):
    pages = {
        "thorough": "/a /help /b /c",
        "skipper": "/a /c",
        "backwards": "/c /b /a",
        "lost": "/b",
    }
    events = [
        make_touch(user, timestamp_at(n), page=page)
        for user, path in pages.items()
        for n, page in enumerate(path.split())
    ]
    tables = {
        "raw_events": events,
        "conversions": [order("skipper", timestamp_at(9))],
        "page_stages": [
            ("a", "see", 1),
            ("b", "think", 5),
            ("c", "buy", 6),
            ("d", "love", 8),
            ("e", "tell", 9),
        ],
    }
    assert result(
        spark,
        "funnel_progression",
        "stage_order",
        "reached_users",
        "converters",
        "step_rate",
        **tables,
    ) == [
        (1, 3, 1, 0.75),
        (5, 1, 0, pytest.approx(1 / 3)),
        (6, 1, 0, 1.0),
        (8, 0, 0, 0.0),
        (9, 0, 0, None),
    ]


def test_payback_is_first_day_balance_stays_non_negative(spark):
    spend = [
        (day(0), "email", "dips", 50.0, 1),
        (day(4), "email", "dips", 150.0, 1),
        (None, "email", "dips", 9e9, 1),
    ]
    tables = {
        "raw_events": [
            make_touch(user, timestamp_at(0), campaign="dips") for user in "ab"
        ],
        "conversions": [order("a", timestamp_at(2)), order("b", timestamp_at(7))],
        "ad_spend": [*spend, (day(1), "email", "never", 1.0, 1)],
    }
    assert result(
        spark,
        "campaign_payback",
        "campaign",
        "total_spend",
        "days_to_payback",
        **tables,
    ) == [
        ("dips", 200.0, 7),
        ("never", 1.0, None),
    ]


def test_cpm_anomaly_requires_over_4x_deviation_from_median_and_seven_baseline_days(
    spark,
):
    daily_cpms = {
        "jump": [9, 11] * 4 + [41],
        "edge": [10] * 7 + [40, 2.5],
        "new": [10] * 6 + [99],
        "drop": [10] * 7 + [2],
    }
    spend = [
        (day(n), "email", campaign, float(cpm), 1000)
        for campaign, cpms in daily_cpms.items()
        for n, cpm in enumerate(cpms)
    ]
    assert result(
        spark,
        "cpm_anomalies",
        "campaign",
        "baseline_cpm",
        "baseline_days",
        "direction",
        ad_spend=spend,
    ) == [
        ("drop", 10.0, 7, "low"),
        ("jump", 10.0, 8, "high"),
    ]


def test_rollup_counts_distinct_buyers_per_level_and_matches_null_keys(spark):
    tables = {
        "raw_events": [
            make_touch("u", timestamp_at(days), campaign=None) for days in (0, 1, 9, 10)
        ],
        "conversions": [order("u", timestamp_at(11))],
        "ad_spend": [(day(0), "email", None, 10.0, 0)],
    }
    columns = (
        "rollup_level",
        "report_month",
        "converted_users",
        "revenue_linear",
        "roas_linear",
        "cpm",
        "cpa",
    )
    rows = result(spark, "roas_rollup", *columns, **tables)
    assert len(rows) == 7
    assert rows[:2] == [
        ("campaign", day(-26), 1, 50.0, 5.0, None, 10.0),
        ("campaign", day(5), 1, 50.0, None, None, 0),
    ]
    assert rows[-1] == ("total", None, 1, 100.0, 10.0, None, 10.0)


def test_holdout_uses_first_assignment_and_first_subsequent_order(spark):
    assignments = [
        ("a", False, 1),
        ("a", True, 2),
        ("b", False, 1),
        ("c", True, 1),
        ("d", True, 1),
        ("e", None, 1),
    ]
    tables = {
        "holdout_assignments": [
            (n, user, " Email", "spring", arm, timestamp_at(days))
            for n, (user, arm, days) in enumerate(assignments)
        ],
        "raw_events": [
            make_touch("a", timestamp_at(1)),
            make_touch("b", timestamp_at(0)),
            make_touch("c", timestamp_at(0)),
        ],
        "conversions": [
            order("a", timestamp_at(1), 90.0),
            order("b", timestamp_at(3), 30.0),
            order("c", timestamp_at(4), 60.0),
            order("d", timestamp_at(0)),
        ],
        "ad_spend": [(day(0), "email", "spring", 45.0, 1)],
    }
    lift_columns = (
        "offered_converters",
        "withheld_converters",
        "lift",
        "std_error",
        "caused_conversions",
        "caused_revenue",
    )
    assert result(spark, "holdout_lift", *lift_columns, **tables) == [
        (2, 1, 0.5, pytest.approx(0.125**0.5), 1.0, 60.0)
    ]
    health_columns = (
        "switched_users",
        "offered_reached",
        "withheld_reached",
        "balance_z",
        "status",
    )
    assert result(spark, "holdout_health_checks", *health_columns, **tables) == [
        (1, 1, 0, 0.0, "sound")
    ]
    calibration_columns = (
        "credited_revenue",
        "rms_error",
        "trust_rank",
        "reported_roas",
        "calibrated_roas",
    )
    assert (
        result(spark, "holdout_model_calibration", *calibration_columns, **tables)
        == [(90.0, 30.0, 1, 4.0, pytest.approx(8 / 3))] * 5
    )
