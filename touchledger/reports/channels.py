"""Channel performance reports by attribution model, month and daypart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank, try_divide

from touchledger.functions.clock import month_start
from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import cents_sum, money_sum_over
from touchledger.functions.weights import unpivot_models
from touchledger.models.credit import revenue_sum_exprs
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY, spend_sum_exprs, union_spend_facts


def channel_model_comparison(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compare each channel's revenue, revenue share, rank and ROAS across the five attribution models."""
    channel_revenue_df = (
        Models.of(spark, source)
        .report_totals("channel")
        .select("*", unpivot_models("revenue"))
    )
    model_window = Window.partitionBy("model")
    metric_exprs = aliased_columns(
        revenue_share=try_divide("revenue", money_sum_over("revenue", model_window)),
        revenue_rank=rank().over(model_window.orderBy(desc("revenue"))),
        roas="try_divide(revenue, total_spend)",
        versus_last_touch="try_divide(revenue, revenue_last_touch)",
    )
    return channel_revenue_df.select(
        "channel", "model", "revenue", "total_spend", *metric_exprs
    )


def roas_rollup(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Roll up the report into monthly subtotals by campaign and channel, plus a grand total.

    Distinct converted users are recounted at every level, since summing daily counts would double count them.
    """
    models = Models.of(spark, source)
    monthly_ledger = models.ledger().with_columns(event_date=month_start("event_date"))
    user_revenue_df = monthly_ledger.aggregated(
        "event_date", *CAMPAIGN_KEY, **revenue_sum_exprs()
    )
    agg_exprs = {
        "converted_users": "count(DISTINCT user_id)",
        **spend_sum_exprs(),
        **revenue_sum_exprs(),
    }
    rollup_level = """
        CASE WHEN grouping(report_month) = 1 THEN 'total'
             WHEN grouping(channel) = 1 THEN 'month'
             WHEN grouping(campaign) = 1 THEN 'channel'
             ELSE 'campaign' END"""
    rollup_df = (
        union_spend_facts(user_revenue_df, models.spend)
        .withColumn("report_month", month_start("report_date"))
        .rollup("report_month", *CAMPAIGN_KEY)
        .agg(*aliased_columns(rollup_level=rollup_level, **agg_exprs))
    )
    ratio_exprs = aliased_columns(
        roas_linear="try_divide(revenue_linear, total_spend)",
        cpm="if(total_impressions > 0, total_spend / total_impressions * 1000, NULL)",
        cpa="try_divide(total_spend, converted_users)",
    )
    return rollup_df.select(
        "rollup_level", "report_month", *CAMPAIGN_KEY, *agg_exprs, *ratio_exprs
    )


def daypart_performance(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compare each channel's traffic and attributed revenue by weekday and hour, for scheduling bids and sends."""
    models = Models.of(spark, source)
    daypart_key = ("channel", "event_dow", "event_hour")
    traffic_df = models.events.groupBy(*daypart_key).agg(
        *aliased_columns(touches="count(*)", users="count(DISTINCT user_id)")
    )
    ledger = models.ledger(
        "channel", event_dow="dayofweek(event_date)", event_hour="hour(event_timestamp)"
    )
    attribution_df = ledger.rows().selectExpr(
        *daypart_key,
        "touches AS credited_touches",
        "revenue_linear",
        "revenue_time_decay",
    )
    agg_exprs = aliased_columns(
        touches="sum(touches)",
        users="sum(users)",
        credited_touches="coalesce(sum(credited_touches), 0)",
        revenue_linear=cents_sum("revenue_linear"),
        revenue_time_decay=cents_sum("revenue_time_decay"),
    )
    dayparts_df = (
        traffic_df.unionByName(attribution_df, allowMissingColumns=True)
        .groupBy(*daypart_key)
        .agg(*agg_exprs)
    )
    return dayparts_df.selectExpr("*", "revenue_linear / touches AS revenue_per_touch")
