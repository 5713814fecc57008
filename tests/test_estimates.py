"""Tests that approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, query_reference_sql
from touchledger.estimates import sampling, sketches
from touchledger.models.lineage import Models
from touchledger.sources.warehouse import Warehouse

USER_CREDIT_SQL = """
    SELECT channel, list(credit)
    FROM (SELECT channel, round(sum(revenue_linear), 2) AS credit FROM stated GROUP BY channel, user_id)
    GROUP BY channel"""


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that (*key, touches, users) rows have equal touch counts and nearly all user counts within 5%."""
    estimated_counts, exact_counts = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated_counts.keys() == exact_counts.keys()
    errors = [
        (abs(estimated_counts[key] - users), users)
        for key, users in exact_counts.items()
    ]
    assert min(estimated_counts.values()) >= 1
    assert all(error <= max(0.15 * users, 5) for error, users in errors)
    assert np.mean([error <= max(0.05 * users, 2) for error, users in errors]) >= 0.95


def test_campaign_reach(spark, data_dir):
    exact_sql = "SELECT channel, campaign, count(*), count(DISTINCT user_id) FROM stated GROUP BY ALL"
    estimated = (
        sketches.approx_campaign_reach(spark, data_dir)
        .drop("approx_frequency")
        .collect()
    )
    assert_close_counts(
        estimated, query_reference_sql(data_dir, "stg_raw_events", exact_sql)
    )


def test_buyers_per_period_roll_up_from_stored_sketches(spark, data_dir):
    exact_sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, event_date)::DATE), channel, count(*),
            count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM stated)
        GROUP BY ALL"""
    warehouse = Warehouse(spark)
    estimated_df = sketches.approx_converted_users_rollup(spark, data_dir, warehouse)
    assert_close_counts(
        estimated_df.collect(),
        query_reference_sql(data_dir, "int_user_touchpoints", exact_sql),
    )
    assert_same_rows(
        sketches.estimate_buyers_per_period(
            warehouse.table("marts", "daily_buyer_sketches")
        ),
        estimated_df,
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    measures = {
        "session_seconds": ("stg_raw_events", "session_duration_seconds"),
        "hours_to_order": (
            "int_user_touchpoints",
            "epoch(conversion_timestamp - event_timestamp) / 3600",
        ),
        "order_value": ("int_user_touchpoints", "if(is_last_touch, order_value, NULL)"),
    }
    sorted_values = {}
    for name, (model, expr) in measures.items():
        query = f"SELECT channel, list({expr}) FROM stated WHERE {expr} IS NOT NULL GROUP BY channel"
        sorted_values |= {
            (name, channel): np.sort(values)
            for channel, values in query_reference_sql(data_dir, model, query)
        }
    quantiles = sketches.approx_journey_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(sorted_values)
    for row in quantiles:
        exact = sorted_values[row.measure_name, row.channel]
        ranks = np.flatnonzero(np.isclose(exact, row.approx_value, rtol=1e-12)) + 1
        assert row.value_count == len(exact)
        assert (
            np.abs(ranks - row.percentile * len(exact) / 100).min()
            <= 0.005 * len(exact) + 1
        )


def test_heavy_hitters_are_the_values_above_the_threshold(spark, data_dir):
    exact_sql = """
        SELECT field, value, count(*) AS hits, (SELECT count(*) FROM stated) AS total
        FROM stated UNPIVOT (value FOR field IN (user_id, campaign, page_visited))
        GROUP BY field, value
        HAVING hits >= 0.005 * (SELECT count(*) FROM stated)"""
    heavy_hitters = sketches.approx_heavy_hitters(spark, data_dir).collect()
    assert sorted(heavy_hitters) == sorted(
        query_reference_sql(data_dir, "stg_raw_events", exact_sql)
    )


def test_ten_percent_user_sample_estimates_attribution_regardless_of_row_order(
    spark, data_dir
):
    estimated_df = sampling.sampled_attribution_estimate(spark, data_dir)
    estimates = {row.channel: row[1:] for row in estimated_df.collect()}
    for channel, credits in query_reference_sql(
        data_dir, "attributed_touchpoints", USER_CREDIT_SQL
    ):
        users, revenue = estimates.get(channel, (0, 0.0))
        assert abs(users - len(credits) / 10) <= 2 * math.sqrt(len(credits)) + 4
        assert abs(revenue - sum(credits)) <= 15 * np.linalg.norm(credits)
    shuffled_models = Models(
        lambda table: Models.from_folder(spark, data_dir).raw(table).repartition(5)
    )
    assert_same_rows(
        sampling.sampled_attribution_estimate(spark, shuffled_models), estimated_df
    )


def test_bootstrap_intervals_match_analytic_standard_error(spark, data_dir):
    intervals_df = sampling.roas_confidence_intervals(spark, data_dir)
    credits = dict(
        query_reference_sql(data_dir, "attributed_touchpoints", USER_CREDIT_SQL)
    )
    spend_sql = "SELECT channel, sum(spend_usd) FROM stated WHERE channel IS NOT NULL GROUP BY channel"
    ((num_buyers,),) = query_reference_sql(
        data_dir, "int_user_touchpoints", "SELECT count(DISTINCT user_id) FROM stated"
    )
    rows = intervals_df.collect()
    assert dict(row[:2] for row in rows) == pytest.approx(
        dict(query_reference_sql(data_dir, "stg_ad_spend", spend_sql))
    )
    for row in rows:
        user_roas = np.array(credits.get(row.channel, [])) / row.total_spend
        std_error = math.sqrt(user_roas @ user_roas - user_roas.sum() ** 2 / num_buyers)
        assert (row.credited_users, row.roas) == (
            np.count_nonzero(user_roas),
            pytest.approx(user_roas.sum()),
        )
        assert row.std_error == pytest.approx(std_error, rel=0.25)
        assert row.roas_low <= row.roas_high
        if row.credited_users >= 100:
            assert 1.5 * std_error < row.roas - row.roas_low < 2.5 * std_error
            assert 1.5 * std_error < row.roas_high - row.roas < 3 * std_error
    assert_same_rows(sampling.roas_confidence_intervals(spark, data_dir), intervals_df)
