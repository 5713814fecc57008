"""Backfill and restate published metrics after late-arriving or corrected data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import column_map, aliased_columns
from touchledger.functions.money import cents_sum, money_sum
from touchledger.functions.weights import ATTRIBUTION_MODELS
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import REPORT_KEY
from touchledger.plans.build import REPORT
from touchledger.plans.feeds import build_corrected_models
from touchledger.session import run_concurrently
from touchledger.sources.warehouse import Warehouse, job_store

_TOLERANCE = 1e-6


def backfill_report_dates(
    spark: SparkSession,
    source: ModelSource,
    store_dir: str | None = None,
    first_date: date | str = "2025-02-01",
    last_date: date | str = "2025-02-28",
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Backfill a date range in the stored report from corrected inputs and return the full report.

    Only rows in the range are rewritten, and they are flagged as ``rebuilt``. Attribution uses full journeys, since a
    touch outside the range affects the weights of those inside it. With a ``warehouse``, the published report is updated.
    """
    start_date = date.fromisoformat(str(first_date))
    end_date = date.fromisoformat(str(last_date))
    if start_date > end_date:
        raise ValueError(
            f"The range begins on {start_date}, after its end on {end_date}."
        )
    models = Models.of(spark, source)
    store = job_store(spark, store_dir, warehouse, REPORT.publication)

    def build_backfill_rows() -> DataFrame:
        return build_corrected_models(spark, models).report_between(
            start_date, end_date
        )

    def bootstrap_report() -> None:
        if REPORT.name not in store:
            with store.transaction():
                REPORT.replace(store, models.report)

    backfill_df, _ = run_concurrently(spark, build_backfill_rows, bootstrap_report)
    dates_df = spark.sql(
        f"SELECT explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS report_date"
    )
    in_range = f"report_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    with store.transaction():
        stale_keys_df = (
            store.history(REPORT.name, near=dates_df)
            .where(in_range)
            .select(*REPORT_KEY)
        )
        store.upsert(
            REPORT.name,
            backfill_df,
            REPORT_KEY,
            replacing=store.write("backfilled_keys", stale_keys_df),
        )
    return store.read(REPORT.name).selectExpr("*", f"({in_range}) IS TRUE AS rebuilt")


def diff_reports(before: Models, after: Models) -> DataFrame:
    """Return the report keys whose spend or revenue differs between two reports, with the affected attribution models."""
    before_df = before.report_facts.selectExpr("*", "-1 AS side")
    after_df = after.report_facts.selectExpr("*", "1 AS side")
    metric_exprs = {
        f"{metric}_{suffix}": money_sum(
            f"if(side = {side}, coalesce({column}, 0), NULL)", if_empty="NULL"
        )
        for metric, column in (("spend", "total_spend"), ("linear", "revenue_linear"))
        for suffix, side in (("before", -1), ("after", 1))
    }
    revenue_delta_exprs = {
        model: cents_sum(f"side * revenue_{model}") for model in ATTRIBUTION_MODELS
    }
    changed_models = " || ".join(
        f"if({model} <> 0, array('{model}'), array())" for model in ATTRIBUTION_MODELS
    )
    change_kind = f"""
        CASE WHEN spend_before IS NULL THEN 'added'
             WHEN spend_after IS NULL THEN 'removed'
             WHEN abs(spend_after - spend_before) > {_TOLERANCE} OR size(changed_models) > 0 THEN 'changed' END"""
    return (
        before_df.union(after_df)
        .groupBy(*REPORT_KEY)
        .agg(*aliased_columns(**metric_exprs, **revenue_delta_exprs))
        .withColumns(column_map(changed_models=changed_models))
        .select(
            *REPORT_KEY,
            *aliased_columns(change_kind=change_kind),
            *metric_exprs,
            "changed_models",
        )
        .where("change_kind IS NOT NULL")
    )


def report_restatement_diff(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the report rows changed by the three feeds, so that published metrics can be restated."""
    models = Models.of(spark, source)
    return diff_reports(models, build_corrected_models(spark, models))
