"""Tests for the money, time, name and attribution weight column expressions."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import day
from touchledger.functions import weights
from touchledger.functions.clock import hour_start, hours_between, timestamp
from touchledger.functions.columns import column, string_literals_sql
from touchledger.functions.money import cents_sum, money_sum, round_cents, rounded_ratio
from touchledger.functions.names import (
    alphanumeric_name,
    channel_group,
    page_path,
    page_section,
)
from touchledger.sources.tables import create_local_df


def evaluate(spark, expression, schema: str, *rows: tuple) -> list:
    return [
        row[0]
        for row in create_local_df(spark, rows, schema)
        .select(column(expression))
        .collect()
    ]


def test_round_cents_matches_decimal_arithmetic(spark):
    rng = Random(1)
    amounts = [
        129.575,
        -129.575,
        0.005,
        1.005,
        0.004999996,
        0.004999994,
        999_999.995,
        12_345_678.905,
        1e15,
    ]
    amounts += [
        rng.randrange(-(10**7), 10**7) / 100 * rng.choice((0.4, 0.5, 0.1, 1 / 6, 1 / 8))
        for _ in range(3000)
    ]

    def round_with_decimal(amount: float) -> float:
        return float(
            Decimal(amount)
            .quantize(Decimal("1e-8"), ROUND_HALF_UP)
            .quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    assert evaluate(spark, round_cents("x"), "x double", *zip(amounts)) == [
        round_with_decimal(x) for x in amounts
    ]


def test_round_cents_avoids_negative_zero_and_overflow(spark):
    assert (
        str(evaluate(spark, round_cents("x"), "x double", (-0.001,), (1e300,), (None,)))
        == "[0.0, 1e+300, None]"
    )


def test_ratio_is_null_unless_denominator_is_positive(spark):
    denominators = [(3.0,), (0.0,), (-1.0,), (None,)]
    assert evaluate(spark, rounded_ratio("10D", "d"), "d double", *denominators) == [
        3.33,
        None,
        None,
        None,
    ]


def test_sums_are_exact(spark):
    amounts_df = spark.range(10_000, numPartitions=7).selectExpr(
        "0.1D AS dime", "0.0003D AS mite"
    )
    assert amounts_df.select(cents_sum("dime"), money_sum("mite")).first() == (
        1000.0,
        3.0,
    )
    assert amounts_df.limit(0).select(
        cents_sum("dime"), money_sum("mite", if_empty="NULL")
    ).first() == (0.0, None)


def test_time_functions_ignore_daylight_saving(spark):
    dst_row = (datetime(2025, 3, 9, 1), DST_GAP_TIMESTAMP, datetime(2025, 3, 9, 4))
    schema = "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz"
    assert evaluate(spark, hours_between("a", "c"), schema, dst_row) == [3.0]
    assert evaluate(spark, hour_start("b"), schema, dst_row) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(spark, timestamp(DST_GAP_TIMESTAMP), schema, dst_row) == [
        DST_GAP_TIMESTAMP
    ]


def test_extracts_page_path_and_section(spark):
    pages = [("/Catalog/a?b=/c",), ("/plans#a?b",), ("pay",), ("/",), (None,)]
    assert evaluate(spark, page_path("p"), "p string", *pages) == [
        "/Catalog/a",
        "/plans",
        "pay",
        "/",
        None,
    ]
    assert evaluate(spark, page_section("p"), "p string", *pages) == [
        "catalog",
        "plans",
        None,
        "",
        None,
    ]


def test_maps_channel_groups_and_strips_non_alphanumeric_characters(spark):
    names = [("email",), ("e-mail\t",), ("весна 25",), (None,)]
    assert evaluate(spark, channel_group("n"), "n string", *names) == [
        "email",
        "other",
        "other",
        "other",
    ]
    assert evaluate(spark, alphanumeric_name("n"), "n string", *names) == [
        "email",
        "email",
        "весна25",
        None,
    ]


def test_string_literals_escape_quotes_and_backslashes(spark):
    text = "it's a \\ back\\'slash"
    assert evaluate(spark, string_literals_sql(text), "x int", (1,)) == [text]


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        ("first_touch", [1, 0, 0]),
        ("last_touch", [0, 0, 1]),
        ("linear", [0.25] * 4),
        ("time_decay", [0.25, 0.5, 1]),
        ("u_shaped", [1]),
        ("u_shaped", [0.4, 0.4]),
        ("u_shaped", [0.4, 0.1, 0.1, 0.4]),
        ("Linear", [None]),
    ],
)
def test_attribution_weights_for_weekly_touches(spark, model, expected):
    length = len(expected)
    journey = [
        (position, length, day(7 * position), day(7 * length))
        for position in range(1, length + 1)
    ]
    schema = "touchpoint_position bigint, total_touchpoints bigint, event_date date, conversion_date date"
    assert (
        evaluate(spark, weights.attribution_weight(model), schema, *journey) == expected
    )
