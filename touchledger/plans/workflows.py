"""Workflows that run jobs sequentially on one warehouse and record what each publishes for SQL users."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns, string_literals_sql
from touchledger.models.lineage import Models, ModelSource
from touchledger.plans import feeds
from touchledger.plans.build import (
    MODEL_LAYERS,
    build_all_models,
    compute_control_totals,
    publish_stored_tables,
)
from touchledger.plans.load import load_all_csv_files
from touchledger.plans.refresh import incremental_roas_refresh
from touchledger.plans.restate import backfill_report_dates
from touchledger.quality.freshness import check_source_freshness
from touchledger.quality.schema_tests import run_schema_tests
from touchledger.sources.schemas import RAW_TABLES
from touchledger.sources.warehouse import RAW, Warehouse
from touchledger.streaming.feed import STAGED_FEED, stream_stage_events

_PHASES = "catalog_phases"
_STEP_COLUMNS = (
    "step_name",
    "relation_name",
    "test_name",
    "column_name",
    "row_count",
    "figure",
    "status",
)


def run_warehouse_steps(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | str | None = None,
    as_of: datetime | str = "2025-03-04 12:00:00",
) -> DataFrame:
    """Run load, build, test and freshness as four separate jobs on one warehouse and return their results.

    Only the load step reads ``source``. The others read only from the warehouse, as they do when run standalone.
    """
    warehouse = Warehouse.of(spark, warehouse)
    warehouse_dir = warehouse.store.path

    def build_step_result(
        name: str, df: DataFrame, *passthrough_columns: str, **column_exprs: str
    ) -> DataFrame:
        return df.select(
            *passthrough_columns,
            *aliased_columns(step_name=string_literals_sql(name), **column_exprs),
        )

    load_all_csv_files(spark, source, warehouse)
    step_results = [
        build_step_result(
            "load",
            warehouse.table(RAW, table),
            relation_name=string_literals_sql(table),
            row_count="count(*)",
            status="'done'",
        )
        for table in RAW_TABLES
    ]
    build_summary_df = build_all_models(spark, warehouse_dir, warehouse)
    step_results.append(
        build_step_result(
            "build",
            build_summary_df,
            "row_count",
            relation_name="model",
            figure="control_total",
            status="'done'",
        )
    )
    test_result_exprs = {
        "relation_name": "model",
        "row_count": "failures",
        "status": "if(passed, 'pass', 'fail')",
    }
    step_results.append(
        build_step_result(
            "test",
            run_schema_tests(spark, warehouse_dir, warehouse),
            "test_name",
            "column_name",
            **test_result_exprs,
        )
    )
    freshness_df = check_source_freshness(spark, warehouse_dir, [as_of])
    step_results.append(
        build_step_result(
            "freshness",
            freshness_df,
            "status",
            relation_name="'raw_events'",
            figure="age_hours",
        )
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), step_results
    ).select(*_STEP_COLUMNS)


def keep_catalog_current(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    days_per_batch: int = 7,
) -> DataFrame:
    """Run the build, merge, backfill, refresh and streaming phases, recording catalog control totals after each.

    Each phase's completion marker is committed with its totals, so a restart resumes at the first incomplete phase.
    """
    warehouse = Warehouse.of(spark, warehouse)
    store = warehouse.store
    table_layers = {**dict.fromkeys(RAW_TABLES, RAW), **MODEL_LAYERS}

    def run_job(job: Callable[..., DataFrame], **options: int) -> None:
        job(spark, data_dir, warehouse=warehouse, **options)

    def build_warehouse() -> None:
        feeds.bootstrap_missing_tables(store, Models.of(spark, data_dir), feeds.FEEDS)
        run_job(build_all_models)

    def merge_feeds() -> None:
        for job in (
            feeds.append_event_feed,
            feeds.merge_conversion_changes,
            feeds.merge_spend_restatements,
        ):
            run_job(job, days_per_batch=days_per_batch)

    phases = {
        "built": (build_warehouse, table_layers),
        "merged": (merge_feeds, table_layers),
        "backfilled": (partial(run_job, backfill_report_dates), table_layers),
        "refreshed": (
            partial(run_job, incremental_roas_refresh, days_per_batch=days_per_batch),
            table_layers,
        ),
        "streamed": (
            partial(run_job, stream_stage_events),
            {STAGED_FEED.name: STAGED_FEED.layer},
        ),
    }
    if _PHASES in store:
        publish_stored_tables(warehouse)
        warehouse.follow(STAGED_FEED)
    for phase, (run_phase, relations) in phases.items():
        if f"phase {phase}" not in store.notes:
            run_phase()
            control_totals_df = reduce(
                DataFrame.union,
                (
                    compute_control_totals(warehouse, layer, name)
                    for name, layer in relations.items()
                ),
            )
            with store.transaction():
                store.append(
                    _PHASES,
                    control_totals_df.selectExpr(
                        f"{string_literals_sql(phase)} AS phase", "*"
                    ),
                )
                store.notes[f"phase {phase}"] = "done"
    return store.read(_PHASES)
