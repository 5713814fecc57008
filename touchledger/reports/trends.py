"""Daily time series reports for each campaign.

Rows are aggregated to campaign-day grain before any window function runs, so window partitions are bounded by
the number of days, even if traffic is skewed toward one campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    lead,
    row_number,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from touchledger.functions.columns import column_map, aliased_columns
from touchledger.functions.money import cents_sum, money_sum, money_sum_over
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import (
    CAMPAIGN_KEY,
    HAS_REPORT_KEY,
    REPORT_KEY,
    aggregate_daily_spend,
    spend_sum_exprs,
    union_spend_facts,
)


def _campaign_date_window() -> WindowSpec:
    return Window.partitionBy(*CAMPAIGN_KEY).orderBy(unix_date("report_date"))


def rolling_campaign_roas(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute each campaign's rolling 7-day and 28-day ROAS, plus the prior 7-day ROAS for comparison."""
    frames = {"7d": (-6, 0), "28d": (-27, 0), "prior_7d": (-13, -7)}
    rolling_sums = {}
    for name, bounds in frames.items():
        window = _campaign_date_window().rangeBetween(*bounds)
        rolling_sums[f"spend_{name}"] = money_sum_over("total_spend", window)
        rolling_sums[f"revenue_{name}"] = money_sum_over("revenue_linear", window)
    return (
        Models.of(spark, source)
        .report.where(HAS_REPORT_KEY)
        .select(*REPORT_KEY, *aliased_columns(**rolling_sums))
        .withColumns(
            {
                f"roas_{name}": try_divide(f"revenue_{name}", f"spend_{name}")
                for name in frames
            }
        )
        .drop("spend_prior_7d", "revenue_prior_7d")
    )


def wasted_spend_streaks(
    spark: SparkSession, source: ModelSource, min_days: int = 7
) -> DataFrame:
    """Find streaks of consecutive days on which a campaign had spend but reached no user who later converted."""
    no_conversion_days = Models.of(spark, source).report.where(
        f"{HAS_REPORT_KEY} AND converted_users IS NULL"
    )
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    streak_id = unix_date("report_date") - row_number().over(_campaign_date_window())
    streak_aggs = aliased_columns(
        first_date="min(report_date)",
        last_date="max(report_date)",
        day_count="int(count(*))",
        **spend_sum_exprs(),
    )
    streaks = (
        no_conversion_days.withColumn("streak", streak_id)
        .groupBy(*CAMPAIGN_KEY, "streak")
        .agg(*streak_aggs)
    )
    return streaks.where(col("day_count") >= min_days).drop("streak")


def campaign_payback(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Find the date from which each campaign's cumulative linear revenue, by conversion date, always covers spend."""
    models = Models.of(spark, source)
    attributed_revenue = (
        models.ledger()
        .rows()
        .selectExpr("conversion_date AS report_date", *CAMPAIGN_KEY, "revenue_linear")
    )
    daily_totals = (
        union_spend_facts(attributed_revenue, models.spend)
        .where(HAS_REPORT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(
            *aliased_columns(
                spent=money_sum("total_spend"), earned=cents_sum("revenue_linear")
            )
        )
    )
    cumulative_window = _campaign_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = F.round(
        money_sum_over("earned", cumulative_window)
        - money_sum_over("spent", cumulative_window),
        6,
    )
    campaign_aggs = aliased_columns(
        first_spend_date="min(report_date) FILTER (WHERE spent > 0)",
        total_spend=money_sum("spent"),
        total_revenue=cents_sum("earned"),
        ends_in_debt="any(is_in_debt AND next_date IS NULL)",
        out_of_debt_on="max(next_date) FILTER (WHERE is_in_debt)",
    )
    return (
        daily_totals.withColumns(
            {
                "is_in_debt": balance < 0,
                "next_date": lead("report_date").over(_campaign_date_window()),
            }
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(*campaign_aggs)
        .where("first_spend_date IS NOT NULL")
        .withColumn(
            "payback_date",
            expr("if(ends_in_debt, NULL, greatest(first_spend_date, out_of_debt_on))"),
        )
        .withColumn("days_to_payback", datediff("payback_date", "first_spend_date"))
        .drop("ends_in_debt", "out_of_debt_on")
    )


def cpm_anomalies(
    spark: SparkSession,
    source: ModelSource,
    factor: float = 4.0,
    baseline_days: int = 14,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Flag days on which a campaign's CPM is more than ``factor`` times above or below its trailing median."""
    spend_with_impressions = Models.of(spark, source).spend.where("impressions > 0")
    daily_cpm = (
        aggregate_daily_spend(spend_with_impressions)
        .where(HAS_REPORT_KEY)
        .selectExpr("*", "total_spend / total_impressions * 1000 AS cpm")
    )
    prior_cpms = sort_array(
        collect_list("cpm").over(
            _campaign_date_window().rangeBetween(-baseline_days, -1)
        )
    )
    baseline_cols = column_map(
        baseline_cpm="(get(earlier, int((size(earlier) - 1) / 2)) + get(earlier, int(size(earlier) / 2))) / 2",
        baseline_days="size(earlier)",
    )
    cpm_ratio = expr("round(try_divide(cpm, baseline_cpm), 6)")
    return (
        daily_cpm.withColumn("earlier", prior_cpms)
        .withColumns(baseline_cols)
        .withColumn(
            "direction",
            when(cpm_ratio > factor, "high").when(cpm_ratio < 1 / factor, "low"),
        )
        .where(f"baseline_days >= {min_baseline_days:d} AND direction IS NOT NULL")
        .selectExpr(
            "report_date AS spend_date",
            *CAMPAIGN_KEY,
            "total_spend",
            "cpm",
            *baseline_cols,
            "direction",
        )
    )


def campaign_response_curves(
    spark: SparkSession, source: ModelSource, min_days: int = 14
) -> DataFrame:
    """Fit a log-log regression of daily linear revenue on daily spend for each campaign.

    An elasticity below 1 means diminishing returns. Campaigns with constant spend are excluded.
    """
    observations = (
        Models.of(spark, source)
        .report_totals(*REPORT_KEY)
        .where(f"{HAS_REPORT_KEY} AND total_spend > 0")
        .selectExpr(
            *CAMPAIGN_KEY,
            "total_spend",
            "ln(total_spend) AS x",
            "log1p(greatest(revenue_linear, 0)) AS y",
        )
    )
    is_constant_revenue = "min(y) = max(y)"
    regression_aggs = aliased_columns(
        day_count="int(count(*))",
        elasticity=f"if({is_constant_revenue}, 0, regr_slope(y, x))",
        intercept=f"if({is_constant_revenue}, min(y), regr_intercept(y, x))",
        r_squared=f"if({is_constant_revenue}, NULL, regr_r2(y, x))",
        has_varied="max(total_spend) - min(total_spend) > 0.005D",
    )
    return (
        observations.groupBy(*CAMPAIGN_KEY)
        .agg(*regression_aggs)
        .where(f"has_varied AND day_count >= {min_days:d}")
        .drop("has_varied")
    )
