"""Build and publish the models: staging models as views, the journey table and marts as materialized tables."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns, string_literals_sql
from touchledger.functions.money import money_sum
from touchledger.models import marts, staging
from touchledger.models.lineage import (
    JOURNEY_TABLE,
    REPORT_MART,
    REVENUE_MART,
    Models,
    ModelSource,
)
from touchledger.models.touchpoints import TOUCHPOINT_COLUMNS
from touchledger.plans import load
from touchledger.quality.schema_tests import run_schema_tests
from touchledger.sources.schemas import RAW_TABLES
from touchledger.sources.scratch import scratch_scope
from touchledger.sources.store import TableLayout, Store
from touchledger.sources.tables import fine_grained_scan, table_path
from touchledger.sources.warehouse import MARTS, RAW, STAGING, Publication, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableModel:
    """A model materialized as a table, with the sort order used within each data file."""

    name: str
    layer: str
    description: str
    order: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    @property
    def publication(self) -> Publication:
        """The catalog definition that exposes this table to SQL users."""
        return Publication(
            self.name, self.layer, self.name, self.description, self.columns
        )

    def replace(self, store: Store, df: DataFrame) -> DataFrame:
        """Overwrite the table. Marts are laid out by their leading sort column (a date), and journeys by user."""
        store.lay_out(
            self.name,
            (
                TableLayout.by_date(*self.order)
                if self.order
                else TableLayout.by_user(store.spark)
            ),
        )
        return store.replace(
            self.name, df.sortWithinPartitions(*self.order) if self.order else df
        ).rows


JOURNEYS = TableModel(
    JOURNEY_TABLE,
    "intermediate",
    "Each buyer's touches up to the order, numbered",
    columns=TOUCHPOINT_COLUMNS,
)
REVENUE = TableModel(
    REVENUE_MART,
    MARTS,
    "Revenue credited by five models per day and campaign",
    marts.REVENUE_KEY,
)
REPORT = TableModel(
    REPORT_MART,
    MARTS,
    "Return on spend, CPM and CPA per day and campaign",
    marts.REPORT_SORT_COLUMNS,
)
TABLE_MODELS = (JOURNEYS, REVENUE, REPORT)
MODEL_LAYERS = {view.name: STAGING for view in staging.STAGING_MODELS} | {
    m.name: m.layer for m in TABLE_MODELS
}

# A table's control total sums the first of these columns it has, as a quick check for changes between builds.
_CONTROL_COLUMNS = (
    "touchpoint_position",
    "revenue_linear",
    "session_duration_seconds",
    "order_value",
    "spend_usd",
)


def _publish_raw_source(warehouse: Warehouse, data_dir: str, table: str) -> None:
    if table in warehouse.store:
        load.publish_raw(warehouse, table)
    else:
        warehouse.publish_files(
            RAW,
            table,
            table_path(data_dir, table),
            RAW_TABLES[table],
            load.DESCRIPTIONS[table],
        )


def _publish_view(warehouse: Warehouse, model: staging.StagingModel) -> DataFrame:
    view_sql = model.view_text(warehouse.name(RAW, model.source))
    return warehouse.publish_view(STAGING, model.name, view_sql, model.description)


def _build_table(
    warehouse: Warehouse, model: TableModel, models: Models, run_id: str | None = None
) -> DataFrame:
    """Rebuild the table unless this run has already built it, then publish it."""
    store = warehouse.store
    run_id_key = f"{model.name} built by"
    run_id = run_id or uuid.uuid4().hex
    if store.notes.get(run_id_key) != run_id:
        with store.transaction():
            model.replace(store, models[model.name])
            store.notes[run_id_key] = run_id
        log.info("Built %s.%s.", model.layer, model.name)
    warehouse.publish(model.publication)
    return warehouse.table(model.layer, model.name)


def publish_stored_tables(warehouse: Warehouse) -> None:
    """Re-register a built warehouse that stores its own raw tables, as required when the catalog is new."""
    for view in staging.STAGING_MODELS:
        load.publish_raw(warehouse, view.source)
        _publish_view(warehouse, view)
    warehouse.follow(*(model.publication for model in TABLE_MODELS))


def build_models(warehouse: Warehouse, run_id: str | None = None) -> Models:
    """Build all six models from the warehouse's raw layer, each table from its materialized upstream table.

    The build fails fast, so nothing downstream of a failed model is built. Restarting with the same ``run_id``
    skips completed tables.
    """
    for view in staging.STAGING_MODELS:
        _publish_view(warehouse, view)
    read_raw = partial(warehouse.table, RAW)
    built_tables = {}
    upstream_df = read_raw(staging.EVENTS.source)
    for model in TABLE_MODELS:
        with scratch_scope(warehouse.spark), fine_grained_scan(upstream_df):
            upstream_df = built_tables[model.name] = _build_table(
                warehouse, model, Models(read_raw, built_tables), run_id
            )
    return Models(read_raw, built_tables)


def _build_staging_view(
    warehouse: Warehouse, data_dir: str, model: staging.StagingModel
) -> DataFrame:
    _publish_raw_source(warehouse, data_dir, model.source)
    return _publish_view(warehouse, model)


def stg_raw_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Publish and return the view of valid touchpoints, with normalised names and derived date, hour and weekday."""
    return _build_staging_view(Warehouse.of(spark, warehouse), data_dir, staging.EVENTS)


def stg_conversions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Publish and return the view of completed orders with their timestamp and value."""
    return _build_staging_view(
        Warehouse.of(spark, warehouse), data_dir, staging.CONVERSIONS
    )


def stg_ad_spend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Publish and return the view of rows with positive spend, including cost per thousand impressions (CPM)."""
    return _build_staging_view(Warehouse.of(spark, warehouse), data_dir, staging.SPEND)


def int_user_touchpoints(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Rebuild and return the journey table: each converted user's touchpoints up to conversion, numbered in sequence."""
    return _build_table(
        Warehouse.of(spark, warehouse), JOURNEYS, Models.of(spark, source)
    )


def mart_attributed_revenue(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Rebuild and return revenue by day, channel and campaign under each of the five attribution models."""
    return _build_table(
        Warehouse.of(spark, warehouse), REVENUE, Models.of(spark, source)
    ).orderBy(*REVENUE.order)


def mart_roas_by_channel(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Rebuild and return the main report: ROAS, CPM and CPA by day, channel and campaign."""
    return _build_table(
        Warehouse.of(spark, warehouse), REPORT, Models.of(spark, source)
    ).orderBy(*REPORT.order)


def compute_control_totals(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    """Return the ``relation_name``, ``row_count`` and ``control_total`` of a published table or view."""
    df = warehouse.table(layer, name)
    control_col = next(column for column in _CONTROL_COLUMNS if column in df.columns)
    metrics = aliased_columns(
        relation_name=string_literals_sql(name),
        row_count="count(*)",
        control_total=money_sum(f"double({control_col})"),
    )
    return df.select(*metrics)


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all six models and return the row count and control total of each published model.

    Raw tables already loaded or merged into the warehouse are read from there; the rest come from ``data_dir``.
    If ``data_dir`` is itself a warehouse, it is the default build target.
    """
    build_in_place = warehouse is None and Store.exists_at(spark, data_dir)
    warehouse = Warehouse.of(spark, data_dir if build_in_place else warehouse)
    for table in RAW_TABLES:
        _publish_raw_source(warehouse, data_dir, table)
    build_models(warehouse, run_id)

    def summarise_model(model_name: str, layer: str) -> DataFrame:
        materialization = "view" if layer == STAGING else "table"
        labels = aliased_columns(
            model="relation_name",
            layer=string_literals_sql(layer),
            stored_as=string_literals_sql(materialization),
        )
        return compute_control_totals(warehouse, layer, model_name).select(
            *labels, "row_count", "control_total"
        )

    return reduce(
        DataFrame.union,
        (summarise_model(*name_and_layer) for name_and_layer in MODEL_LAYERS.items()),
    )


def csv_to_roas_report(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load the landing CSV files, build and test all models, and return the ROAS report.

    Test results are written to ``audit.test_results``, and failures never block the report. If there are no new
    files, a rerun only completes the previous run's unfinished steps.
    """
    warehouse = Warehouse.of(spark, warehouse)
    load.load_lines(warehouse, Models.of(spark, source).raw("landing_lines"))
    models = build_models(
        warehouse, run_id=f"load {warehouse.store.parts(load.LOADED_FILES)[-1].commit}"
    )
    run_schema_tests(spark, models, warehouse)
    return models.report.orderBy(*REPORT.order)
