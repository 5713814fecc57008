"""Audits that reconcile row counts and amounts between the raw tables and the report."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.columns import aliased_columns, string_literals_sql
from touchledger.functions.money import cents_sum, money_sum
from touchledger.functions.names import alphanumeric_name
from touchledger.functions.weights import ATTRIBUTION_MODELS, unpivot_models
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY, HAS_CAMPAIGN_KEY, union_spend_facts
from touchledger.models.staging import STAGING_MODELS, StagingModel
from touchledger.operators.skew import find_heavy_keys, salted_join
from touchledger.quality.schema_tests import AUDIT
from touchledger.session import run_concurrently
from touchledger.sources.schemas import RAW_TABLES
from touchledger.sources.scratch import materialize
from touchledger.sources.warehouse import Warehouse

_AMOUNT_EXPRS = {
    "raw_events": "double(NULL)",
    "conversions": "order_value",
    "ad_spend": "spend_usd",
}
_FULL_WEIGHT_THRESHOLD = 0.999999


def _publish_dropped_rows(warehouse: Warehouse, models: Models) -> None:
    dropped_rows_by_table = {
        f"dropped_{model.source}": model.dropped(models.raw(model.source))
        for model in STAGING_MODELS
    }
    with warehouse.store.transaction():
        run_concurrently(
            warehouse.spark,
            *[
                partial(warehouse.store.replace, *table)
                for table in dropped_rows_by_table.items()
            ],
        )
    for table in dropped_rows_by_table:
        warehouse.publish_rebuilt(
            AUDIT, table, "Raw rows that staging drops, each with its reason"
        )


def _count_staging_outcomes(model: StagingModel, raw_df: DataFrame) -> DataFrame:
    distinct_rows_df = raw_df.groupBy(*RAW_TABLES[model.source].names).agg(
        *aliased_columns(copies="count(*)")
    )
    agg_exprs = aliased_columns(
        row_count="sum(copies)",
        repeated_rows="sum(copies - 1)",
        amount=money_sum(f"{_AMOUNT_EXPRS[model.source]} * copies", if_empty="NULL"),
    )
    return distinct_rows_df.groupBy(
        *aliased_columns(
            source_table=string_literals_sql(model.source), outcome=model.outcome()
        )
    ).agg(*agg_exprs)


def staging_drop_audit(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Count raw rows by staging outcome: kept, or the reason they were dropped.

    The dropped rows are written to ``audit.dropped_<table>``.
    """
    models = Models.of(spark, source)
    _publish_dropped_rows(Warehouse.of(spark, warehouse), models)
    return reduce(
        DataFrame.union,
        (
            _count_staging_outcomes(model, models.raw(model.source))
            for model in STAGING_MODELS
        ),
    )


def _orders_with_touched_value(models: Models) -> DataFrame:
    first_touches_df = models.events.groupBy("user_id").agg(
        *aliased_columns(first_touch_at="min(event_timestamp)")
    )
    orders_df = salted_join(
        models.conversions,
        first_touches_df,
        find_heavy_keys(models.conversions, "user_id"),
        "left",
    )
    return orders_df.selectExpr(
        "order_value",
        "if(first_touch_at <= conversion_timestamp, order_value, 0) touched_value",
    )


def revenue_reconciliation(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Reconcile attributed revenue with order revenue for each attribution model.

    Orders with no prior touch explain the gap between ``order_total`` and ``touched_total``. Weights that do not sum
    to one and orders that share a journey explain the gap to ``unrounded_credit``. The remaining gap to
    ``reported_credit`` comes from rounding to cents.
    """
    models = Models.of(spark, source)
    per_user_exprs = {}
    total_exprs = {
        "order_total": money_sum("order_value"),
        "touched_total": money_sum("touched_value"),
    }
    for model in ATTRIBUTION_MODELS:
        per_user_exprs[f"weight_{model}"] = f"sum(weight_{model})"
        per_user_exprs[f"unrounded_{model}"] = f"sum(order_value * weight_{model})"
        per_user_exprs[f"revenue_{model}"] = cents_sum(f"revenue_{model}")
        total_exprs[f"unrounded_credit_{model}"] = money_sum(f"unrounded_{model}")
        total_exprs[f"reported_credit_{model}"] = cents_sum(f"revenue_{model}")
        total_exprs[f"short_users_{model}"] = (
            f"count_if(weight_{model} < {_FULL_WEIGHT_THRESHOLD})"
        )
    user_totals_df = models.ledger(through="event_timestamp").aggregated(
        **per_user_exprs
    )
    totals_df = user_totals_df.unionByName(
        _orders_with_touched_value(models), allowMissingColumns=True
    ).agg(*aliased_columns(**total_exprs))
    measures = ("unrounded_credit", "reported_credit", "short_users")
    return totals_df.select("*", unpivot_models(*measures)).select(
        "model", "order_total", "touched_total", *measures
    )


def spend_match_audit(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Summarize matched and unmatched spend and attributed revenue by channel and mismatch reason."""
    match_state = f"""
        CASE WHEN total_spend > 0 AND converted_users IS NOT NULL THEN 'matched'
             WHEN report_date IS NULL OR NOT ({HAS_CAMPAIGN_KEY}) THEN 'null_key'
             WHEN converted_users IS NULL THEN 'spend_only'
             WHEN highest_spend > 0 THEN 'revenue_off_day'
             ELSE 'revenue_only' END"""
    agg_exprs = aliased_columns(
        report_rows="count(*)",
        campaigns="count(DISTINCT campaign)",
        total_spend=money_sum("total_spend"),
        revenue_linear=cents_sum("revenue_linear"),
    )
    # A campaign has at most two report rows per day, so the date range bounds the window partition size.
    highest_spend = F.max("total_spend").over(Window.partitionBy(*CAMPAIGN_KEY))
    report_df = Models.of(spark, source).report.withColumn(
        "highest_spend", highest_spend
    )
    return report_df.groupBy("channel", *aliased_columns(match_state=match_state)).agg(
        *agg_exprs
    )


def campaign_name_repairs(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Suggest a billed campaign for touches whose names differ from it only in whitespace or punctuation.

    Revenue from these touches is not matched to the campaign's spend in the report. If there are several candidates,
    the one with the highest spend is suggested.
    """
    models = Models.of(spark, source)
    normalized_keys = {
        "bare_channel": alphanumeric_name("channel"),
        "bare_campaign": alphanumeric_name("campaign"),
    }
    campaigns_df = (
        union_spend_facts(models.events.select("user_id", *CAMPAIGN_KEY), models.spend)
        .groupBy(*CAMPAIGN_KEY)
        .agg(*aliased_columns(touches="count(user_id)", spend=money_sum("total_spend")))
        .withColumns(normalized_keys)
    )
    campaigns_df = materialize(campaigns_df, "names").where(
        "bare_channel <> '' AND bare_campaign <> ''"
    )
    billed_df = (
        campaigns_df.where("spend > 0")
        .groupBy(*normalized_keys)
        .agg(*aliased_columns(best="max(struct(spend, channel, campaign))"))
    )
    suggestion_exprs = aliased_columns(
        billed_channel="best.channel",
        billed_campaign="best.campaign",
        billed_spend="best.spend",
    )
    return (
        campaigns_df.where("spend = 0")
        .join(billed_df, list(normalized_keys))
        .select(*CAMPAIGN_KEY, "touches", *suggestion_exprs)
    )
