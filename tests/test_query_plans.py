"""Tests for the physical plan properties that the main jobs depend on at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import settings
from touchledger.models.lineage import Models
from touchledger.reports.campaigns import top_campaigns_by_roas


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield get_physical_plan


def test_report_shuffles_inputs_once_with_column_pruning_and_predicate_pushdown(
    spark, odd_dir, plan_of
):
    plan = plan_of(Models.from_folder(spark, odd_dir).report)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(shuffle_keys) == ["_partner_user_id", "report_date", "user_id"]
    assert plan.count("Window [") == 1
    assert "page_visited" not in plan and "Python" not in plan
    for pushed_filter in (
        "IsNotNull(session_id)",
        "EqualTo(converted,true)",
        "GreaterThan(spend_usd,0.0)",
    ):
        assert pushed_filter in plan


@pytest.mark.usefixtures("as_if_huge")
def test_heavy_user_attribution_avoids_window_operator(spark, odd_dir, plan_of):
    assert "Window" not in plan_of(Models.from_folder(spark, odd_dir).ledger().heavy)


def test_ranking_applies_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_campaigns_by_roas(spark, odd_dir))
    )
