"""Tests for the six core models, using journeys small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    timestamp_at,
    day,
    create_models,
    order,
    collect_sorted,
    settings,
    make_touch,
)
from touchledger.functions.weights import REVENUE_COLUMNS, WEIGHT_COLUMNS
from touchledger.models.lineage import Models
from touchledger.session import HEAVY_KEY_ROWS


def test_staging_normalises_names_and_drops_events_with_null_ids_or_timestamp(spark):
    valid_row = (
        "",
        " U ",
        timestamp_at(6, hours=23),
        " ÉMail ",
        "Spring\t",
        " PHONE",
        " /Pay ",
        -1,
    )
    invalid_rows = [
        (None, *valid_row[1:]),
        make_touch(None, timestamp_at(0)),
        make_touch("u", None),
    ]
    staged = create_models(
        spark, raw_events=[valid_row, valid_row, *invalid_rows]
    ).events.collect()
    assert (
        staged
        == [
            (
                "",
                " U ",
                timestamp_at(6, hours=23),
                "émail",
                "spring\t",
                "phone",
                "/Pay",
                -1,
                day(6),
                23,
                1,
            )
        ]
        * 2
    )


def test_staging_keeps_completed_orders_of_any_value(spark):
    rows = [
        order(None, timestamp_at(1), -5.0),
        order("a", None),
        order("b", timestamp_at(1), None),
        ("c", None, timestamp_at(1), 1.0),
    ]
    assert create_models(spark, conversions=rows).conversions.collect() == [
        (None, timestamp_at(1), day(1), -5.0)
    ]


def test_staging_keeps_positive_spend_and_computes_cpm(spark):
    spend_metrics = [
        (10.0, 3000),
        (7.0, 0),
        (6.0, None),
        (0.0, 5),
        (-1.0, 5),
        (None, 5),
    ]
    spend_df = create_models(
        spark,
        ad_spend=[(day(0), "email", "spring", *metrics) for metrics in spend_metrics],
    ).spend
    assert collect_sorted(spend_df, "spend_usd", "cpm") == [
        (6.0, None),
        (7.0, None),
        (10.0, 3.33),
    ]


def test_journey_contains_touches_at_or_before_conversion(spark):
    events = [
        make_touch("buyer", ts)
        for ts in (
            timestamp_at(0),
            timestamp_at(1),
            timestamp_at(2),
            timestamp_at(2, microseconds=1),
        )
    ]
    events += [
        make_touch("quick", timestamp_at(0)),
        make_touch("browser", timestamp_at(0)),
        make_touch("early", timestamp_at(5)),
    ]
    orders = [
        order(user, timestamp_at(2)) for user in ("buyer", "quick", "early", "BUYER")
    ]
    touchpoints_df = create_models(
        spark, raw_events=events, conversions=orders
    ).touchpoints
    assert collect_sorted(
        touchpoints_df, "user_id", "event_date", *touchpoints_df.columns[-5:]
    ) == [
        ("buyer", day(0), 1, 3, True, False, "first"),
        ("buyer", day(1), 2, 3, False, False, "middle"),
        ("buyer", day(2), 3, 3, False, True, "last"),
        ("quick", day(0), 1, 1, True, True, "first"),
    ]


def test_attribution_models_split_order_value_and_drop_rounding_remainder(spark):
    # The first touch is only 13 days and 1 hour before the order, but counts as 14 calendar days.
    events = [
        make_touch("u", ts)
        for ts in (timestamp_at(0, hours=23), timestamp_at(7), timestamp_at(14))
    ]
    revenue_df = create_models(
        spark, raw_events=events, conversions=[order("u", timestamp_at(14))]
    ).revenue
    assert collect_sorted(
        revenue_df, "event_date", "converted_users", *REVENUE_COLUMNS
    ) == [
        (day(0), 1, 100.0, 0.0, 33.33, 14.29, 40.0),
        (day(7), 1, 0.0, 0.0, 33.33, 28.57, 20.0),
        (day(14), 1, 0.0, 100.0, 33.33, 57.14, 40.0),
    ]


def test_time_decay_revenue_is_zero_when_weights_underflow(spark):
    models = create_models(
        spark,
        raw_events=[make_touch("u", datetime(1970, 1, 1))],
        conversions=[order("u", timestamp_at(0))],
    )
    assert collect_sorted(models.revenue, *REVENUE_COLUMNS) == [
        (100.0, 100.0, 100.0, 0.0, 100.0)
    ]


@pytest.mark.usefixtures("either_size")
def test_duplicate_events_yield_one_first_and_one_last_touch(spark):
    models = create_models(
        spark,
        raw_events=[make_touch("u", timestamp_at(0))] * 102,
        conversions=[order("u", timestamp_at(0), 1020.0)],
    )
    assert collect_sorted(models.revenue, "converted_users", *REVENUE_COLUMNS) == [
        (1, 1020.0, 1020.0, 1020.0, 1020.0, 1020.0)
    ]
    assert collect_sorted(models.touchpoints, "touchpoint_position") == list(
        zip(range(1, 103))
    )


def test_skew_handling_preserves_attribution_for_short_journeys(spark):
    events = [
        make_touch(f"u{length}", timestamp_at(step // 2, hours=step))
        for length in (1, 2, 3, 6)
        for step in range(length)
    ]
    tables = {
        "raw_events": events,
        "conversions": [
            order(f"u{length}", timestamp_at(9)) for length in (1, 2, 3, 3, 6)
        ],
    }
    expected = create_models(spark, **tables).revenue.toArrow()
    with settings(spark, {**LARGE_SCALE_CONF, HEAVY_KEY_ROWS: "1"}):
        models = create_models(spark, **tables)
        assert models.pairs.light.isEmpty()
        assert_same_rows(models.revenue, expected)


def test_report_keeps_unmatched_revenue_and_spend_and_never_joins_null_keys(spark):
    join_keys_by_user = {
        "paid": ("email", "spring"),
        "unpaid": ("direct", ""),
        "unnamed": ("email", None),
    }
    report_df = create_models(
        spark,
        raw_events=[
            make_touch(user, timestamp_at(0), *join_key)
            for user, join_key in join_keys_by_user.items()
        ],
        conversions=[order(user, timestamp_at(0)) for user in join_keys_by_user],
        ad_spend=[
            (day(0), "Email", campaign, 15.0, 2000)
            for campaign in ("spring", "SPRING", "idle", None)
        ],
    ).report
    assert collect_sorted(
        report_df,
        "campaign",
        "converted_users",
        "total_spend",
        "roas_linear",
        "cpm",
        "cpa_linear",
    ) == [
        (None, None, 15.0, 0.0, 7.5, None),
        (None, 1, 0.0, None, None, 0.0),
        ("", 1, 0.0, None, None, 0.0),
        ("idle", None, 15.0, 0.0, 7.5, None),
        ("spring", 1, 30.0, 3.33, 7.5, 30.0),
    ]


@pytest.mark.usefixtures("either_size")
def test_attribution_weights_sum_to_expected_total_per_journey(spark, odd_dir):
    sum_exprs = {weight: f"sum({weight})" for weight in WEIGHT_COLUMNS}
    for journey in (
        Models.from_folder(spark, odd_dir)
        .ledger()
        .aggregated(**sum_exprs, length="sum(touches)")
        .collect()
    ):
        decay_total = int(journey.user_id != "unset clock")
        u_shaped_total = 0.8 if journey.length == 2 else 1
        assert [journey[weight] for weight in WEIGHT_COLUMNS] == pytest.approx(
            [1, 1, 1, decay_total, u_shaped_total]
        )


def test_staging_casts_string_columns(spark):
    typed_models = create_models(
        spark, ad_spend=[(day(0), "email", "spring", 12.0, 1000)]
    )
    string_date_df = typed_models.raw("ad_spend").withColumn(
        "spend_date", typed_models.raw("ad_spend").spend_date.cast("string")
    )
    assert_same_rows(
        Models.from_frames(ad_spend=string_date_df).spend, typed_models.spend
    )
