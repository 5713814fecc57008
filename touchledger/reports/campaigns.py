"""Lifetime campaign performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import money_sum, rounded_ratio
from touchledger.functions.weights import (
    ATTRIBUTION_MODELS,
    REVENUE_COLUMNS,
    WEIGHT_COLUMNS,
    unpivot_models,
)
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY, HAS_CAMPAIGN_KEY, union_spend_facts


def aggregate_paid_campaigns(models: Models) -> DataFrame:
    """Return total spend and attributed revenue for each campaign with a non-null key and positive spend."""
    return models.report_totals(*CAMPAIGN_KEY).where(
        f"{HAS_CAMPAIGN_KEY} AND total_spend > 0"
    )


def campaign_model_disagreement(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Classify each paid campaign by whether it breaks even under all, some or none of the attribution models."""
    min_revenue = f"least({', '.join(REVENUE_COLUMNS)})"
    max_revenue = f"greatest({', '.join(REVENUE_COLUMNS)})"

    def first_matching_model_sql(revenue_expr: str) -> str:
        return f"CASE {revenue_expr} {' '.join(f'WHEN revenue_{model} THEN {model!r}' for model in ATTRIBUTION_MODELS)} END"

    metric_exprs = aliased_columns(
        roas_min=f"{min_revenue} / total_spend",
        roas_max=f"{max_revenue} / total_spend",
        worst_model=first_matching_model_sql(min_revenue),
        best_model=first_matching_model_sql(max_revenue),
        paying_models=" + ".join(
            f"int({column} >= round(total_spend, 6))" for column in REVENUE_COLUMNS
        ),
    )
    verdict = f"CASE paying_models WHEN {len(ATTRIBUTION_MODELS)} THEN 'pays' WHEN 0 THEN 'loses' ELSE 'disputed' END"
    campaigns_df = aggregate_paid_campaigns(Models.of(spark, source))
    return campaigns_df.select(*CAMPAIGN_KEY, "total_spend", *metric_exprs).withColumn(
        "verdict", expr(verdict)
    )


def top_campaigns_by_roas(
    spark: SparkSession, source: ModelSource, top: int = 10, min_spend: float = 50.0
) -> DataFrame:
    """Return the top campaigns by ROAS per attribution model and channel, excluding those below ``min_spend``.

    Spark applies the top-N limit to each partition before the shuffle, so no task sorts all of a channel's campaigns.
    """
    rank_window = Window.partitionBy("model", "channel").orderBy(
        desc("roas"), desc("total_spend"), "campaign"
    )
    return (
        aggregate_paid_campaigns(Models.of(spark, source))
        .select(
            *CAMPAIGN_KEY,
            *aliased_columns(total_spend="round(total_spend, 6)"),
            unpivot_models("revenue"),
        )
        .where(col("total_spend") >= min_spend)
        .withColumn("roas", rounded_ratio("revenue", "total_spend"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
        .select(
            "model", "channel", "place", "campaign", "total_spend", "revenue", "roas"
        )
    )


def fractional_cpa(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute cost per acquisition, splitting each buyer across campaigns by model weight to avoid double counting."""
    models = Models.of(spark, source)
    weight_sum_exprs = {
        weight: f"coalesce(sum({weight}), 0)" for weight in WEIGHT_COLUMNS
    }
    user_weights_df = models.ledger().aggregated(*CAMPAIGN_KEY, **weight_sum_exprs)
    campaigns_df = (
        union_spend_facts(user_weights_df, models.spend)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            *aliased_columns(
                total_spend=money_sum("total_spend"),
                touched_users="count(user_id)",
                **weight_sum_exprs,
            )
        )
        .where(f"{HAS_CAMPAIGN_KEY} AND total_spend > 0")
    )
    cpa_exprs = aliased_columns(
        credited_conversions="weight", cpa="try_divide(total_spend, weight)"
    )
    return campaigns_df.select("*", unpivot_models("weight")).select(
        "model", *CAMPAIGN_KEY, "total_spend", "touched_users", *cpa_exprs
    )
