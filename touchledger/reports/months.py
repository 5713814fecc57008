"""Month-over-month campaign performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import column_map, aliased_columns, stack_rows
from touchledger.functions.money import cents_sum, money_sum
from touchledger.functions.weights import ATTRIBUTION_MODELS, unpivot_models
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY, HAS_REPORT_KEY


def _build_month_over_month(models: Models) -> DataFrame:
    """Return each campaign's ``spend_*`` and ``revenue_*_<model>`` for each month ('now') and the prior month ('before').

    ``is_complete`` indicates whether the tracked period fully covers both months.
    """
    month = "trunc(report_date, 'month')"
    month_roles_expr = stack_rows(
        [
            {"report_month": month, "role": "'now'"},
            {"report_month": f"add_months({month}, 1)", "role": "'before'"},
        ]
    )
    agg_exprs = {}
    for role in ("now", "before"):
        agg_exprs[f"spend_{role}"] = money_sum(f"if(role = '{role}', total_spend, 0)")
        agg_exprs |= {
            f"revenue_{role}_{model}": cents_sum(
                f"if(role = '{role}', revenue_{model}, 0)"
            )
            for model in ATTRIBUTION_MODELS
        }
    facts_df = models.report_facts.where(HAS_REPORT_KEY).select("*", month_roles_expr)
    start_date, end_date = models.period
    is_complete = f"add_months(report_month, -1) >= DATE '{start_date}' AND last_day(report_month) <= DATE '{end_date}'"
    return facts_df.groupBy("report_month", *CAMPAIGN_KEY).agg(
        *aliased_columns(**agg_exprs, is_complete=is_complete)
    )


def model_stability(
    spark: SparkSession, source: ModelSource, min_spend: float = 50.0
) -> DataFrame:
    """Measure how well a campaign's ROAS in one month predicts the next month's under each attribution model.

    Budgets are set from the prior month's metrics, so a more stable model is safer for planning. Such a model has a
    higher ``correlation`` of log ROAS and a lower ``flip_share``, the share of campaigns crossing break-even either way.
    Only campaigns with at least ``min_spend`` in both months are included. Pairs with a partial month are reported in
    separate rows where ``is_complete`` is false.
    """
    log_roas_exprs = column_map(
        earlier="log1p(greatest(revenue_before, 0) / spend_before)",
        later="log1p(greatest(revenue_now, 0) / spend_now)",
    )
    metric_exprs = aliased_columns(
        campaign_months="count(*)",
        correlation="try_divide(covar_pop(earlier, later), stddev_pop(earlier) * stddev_pop(later))",
        flip_share="avg(int((revenue_before >= spend_before) <> (revenue_now >= spend_now)))",
    )
    return (
        _build_month_over_month(Models.of(spark, source))
        .where(
            f"least(spend_before, spend_now) > 0 AND least(spend_before, spend_now) >= {min_spend}D"
        )
        .select(
            "channel",
            "is_complete",
            "spend_before",
            "spend_now",
            unpivot_models("revenue_before", "revenue_now"),
        )
        .withColumns(log_roas_exprs)
        .groupBy("model", "channel", "is_complete")
        .agg(*metric_exprs)
    )


def roas_change_breakdown(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Decompose the month-over-month change in linear-attribution ROAS for each channel's paid campaigns.

    Four effects sum to the change (Griliches and Regev, 1995): ROAS changes within continuing campaigns, shifts in
    spend mix among them, and the entry and exit of campaigns above or below the channel average. Where ``is_complete``
    is false, one of the two months is only partially tracked, so its ROAS is unreliable.
    """
    has_spend_in_both_months = "spend_before > 0 AND spend_now > 0"
    roas_delta = "revenue_now_linear / spend_now - revenue_before_linear / spend_before"
    mean_campaign_roas = (
        "(revenue_now_linear / spend_now + revenue_before_linear / spend_before) / 2"
    )
    agg_exprs = {}
    for role in ("now", "before"):
        paid_revenue = f"if(spend_{role} > 0, revenue_{role}_linear, 0)"
        agg_exprs[f"spend_{role}"] = money_sum(f"spend_{role}")
        agg_exprs[f"revenue_{role}"] = cents_sum(paid_revenue)
        agg_exprs[f"weighted_gain_{role}"] = (
            f"sum(if({has_spend_in_both_months}, spend_{role} * ({roas_delta}), 0))"
        )
        agg_exprs[f"weighted_return_{role}"] = (
            f"sum(if({has_spend_in_both_months}, spend_{role} * {mean_campaign_roas}, 0))"
        )
        agg_exprs[f"spend_only_{role}"] = money_sum(
            f"if({has_spend_in_both_months}, 0, spend_{role})"
        )
        agg_exprs[f"revenue_only_{role}"] = cents_sum(
            f"if({has_spend_in_both_months}, 0, {paid_revenue})"
        )
    mean_channel_roas = "(roas_before + roas) / 2"
    effect_exprs = column_map(
        return_effect="(weighted_gain_before / spend_before + weighted_gain_now / spend_now) / 2",
        start_effect=f"(revenue_only_now - spend_only_now * {mean_channel_roas}) / spend_now",
        stop_effect=f"(spend_only_before * {mean_channel_roas} - revenue_only_before) / spend_before",
        mix_effect=" - ".join(
            f"(weighted_return_{role} - (spend_{role} - spend_only_{role}) * {mean_channel_roas}) / spend_{role}"
            for role in ("now", "before")
        ),
    )
    return (
        _build_month_over_month(Models.of(spark, source))
        .groupBy("report_month", "channel", "is_complete")
        .agg(*aliased_columns(**agg_exprs))
        .where(has_spend_in_both_months)
        .withColumns(
            column_map(
                roas_before="revenue_before / spend_before",
                roas="revenue_now / spend_now",
            )
        )
        .withColumns(effect_exprs)
        .selectExpr(
            "report_month",
            "channel",
            "roas_before",
            "roas",
            *effect_exprs,
            "is_complete",
        )
    )
