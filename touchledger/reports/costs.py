"""Per-user acquisition cost and budget optimization."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, lit

from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import money_sum
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import (
    CAMPAIGN_KEY,
    HAS_REPORT_KEY,
    REPORT_KEY,
    aggregate_daily_spend,
)
from touchledger.operators.skew import find_heavy_keys, salted_join
from touchledger.reports.campaigns import aggregate_paid_campaigns
from touchledger.sources.scratch import materialize

_LEVELS_PER_PASS = 129
_MAX_PASSES = 9


def user_acquisition_cost(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute media cost per user, converted or not, by allocating each campaign's daily spend evenly across its visits."""
    models = Models.of(spark, source)
    visits_df = models.events.selectExpr(
        "user_id", "event_date AS report_date", *CAMPAIGN_KEY
    )
    cost_per_visit_df = (
        visits_df.where(HAS_REPORT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(*aliased_columns(visits="count(*)"))
        .join(aggregate_daily_spend(models.spend), list(REPORT_KEY))
        .selectExpr(*REPORT_KEY, "total_spend / visits AS price")
    )
    visits_with_cost_df = salted_join(
        visits_df, cost_per_visit_df, find_heavy_keys(visits_df, *REPORT_KEY), "left"
    )
    agg_exprs = aliased_columns(
        touches="count(report_date)",
        paid_touches="count(price)",
        media_cost="coalesce(sum(price), 0)",
        order_total=money_sum("order_value", if_empty="NULL"),
    )
    facts_df = visits_with_cost_df.unionByName(
        models.conversions, allowMissingColumns=True
    )
    return facts_df.groupBy("user_id").agg(*agg_exprs).where("touches > 0")


def _planned_spend(level: Column, min_factor: float, max_factor: float) -> Column:
    """Return a campaign's planned spend at ``level``, equalizing marginal return across campaigns not at a spend bound."""
    clamped_factor = least(
        greatest(level * col("squared_return"), lit(min_factor)), lit(max_factor)
    )
    return col("current_spend") * clamped_factor


def _solve_budget_level(
    campaigns_df: DataFrame, min_factor: float, max_factor: float
) -> float:
    """Find the level at which planned spend equals the budget, or every campaign with revenue is at its upper bound.

    Planned spend is a non-decreasing, piecewise linear function of the level, with breakpoints where a campaign hits
    a bound. Each pass evaluates a grid of levels and narrows the interval, until it lies within one linear segment.
    """
    positive_return_filter = "FILTER (WHERE squared_return > 0)"
    min_max_exprs = aliased_columns(
        worst=f"min(squared_return) {positive_return_filter}",
        best=f"max(squared_return) {positive_return_filter}",
    )
    budget, min_squared_return, max_squared_return = campaigns_df.select(
        money_sum("current_spend"), *min_max_exprs
    ).first()
    if max_squared_return is None:
        return 0.0
    low = min_factor / max_squared_return
    high = max_factor / min_squared_return
    limits_passed = f"sum(int(level * squared_return > {min_factor}D) + int(level * squared_return > {max_factor}D))"
    agg_exprs = aliased_columns(
        spend=F.sum(_planned_spend(col("level"), min_factor, max_factor)),
        limits_passed=limits_passed,
    )
    for _ in range(_MAX_PASSES):
        candidate_levels = explode(
            lit(np.unique(np.geomspace(low, high, _LEVELS_PER_PASS)))
        )
        plans = sorted(
            campaigns_df.withColumn("level", candidate_levels)
            .groupBy("level")
            .agg(*agg_exprs)
            .collect()
        )
        num_within_budget = sum(plan.spend <= budget for plan in plans)
        if num_within_budget in (0, len(plans)):
            return high if num_within_budget else low
        lower_plan = plans[num_within_budget - 1]
        upper_plan = plans[num_within_budget]
        low, high = lower_plan.level, upper_plan.level
        if lower_plan.limits_passed == upper_plan.limits_passed:
            break
    return float(np.interp(budget, (lower_plan.spend, upper_plan.spend), (low, high)))


def budget_reallocation(
    spark: SparkSession,
    source: ModelSource,
    min_factor: float = 0.5,
    max_factor: float = 2.0,
) -> DataFrame:
    """Propose an allocation of the current budget across campaigns that maximizes linear-attribution revenue.

    Revenue is assumed to scale with the square root of spend. Each campaign is bounded between ``min_factor`` and
    ``max_factor`` times its current spend.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError(
            "The factors must be positive and allow each campaign its current spend."
        )
    campaigns_df = aggregate_paid_campaigns(Models.of(spark, source)).selectExpr(
        *CAMPAIGN_KEY,
        "total_spend AS current_spend",
        "revenue_linear AS current_revenue",
        "pow(greatest(revenue_linear, 0) / total_spend, 2) AS squared_return",
    )
    campaigns_df = materialize(campaigns_df, "campaigns")
    level = lit(_solve_budget_level(campaigns_df, min_factor, max_factor))
    return (
        campaigns_df.withColumn(
            "proposed_spend", _planned_spend(level, min_factor, max_factor)
        )
        .withColumn(
            "expected_revenue",
            expr("current_revenue * sqrt(proposed_spend / current_spend)"),
        )
        .drop("squared_return")
    )
