"""Load landing CSV files into the typed tables of the ``raw`` layer.

Valid records, rejected lines and the list of loaded files are committed in one transaction, so each file is
loaded atomically and reruns skip files that are already loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns, string_literals_sql
from touchledger.models.lineage import Models, ModelSource
from touchledger.operators.skew import lookup_join
from touchledger.plans.feeds import FEEDS
from touchledger.session import run_concurrently
from touchledger.sources.csv_lines import LINE_COLUMNS, parse_lines, read_csv_folder
from touchledger.sources.glossary import RAW_DESCRIPTIONS
from touchledger.sources.schemas import RAW_TABLES
from touchledger.sources.scratch import materialize_if_large
from touchledger.sources.store import Store
from touchledger.sources.warehouse import RAW, Warehouse

LOADED_FILES = "loaded_files"
REJECTED_LINES = "rejected_lines"
DESCRIPTIONS = {
    **RAW_DESCRIPTIONS,
    LOADED_FILES: "Each delivered file that has been loaded, and what it gave",
    REJECTED_LINES: "Delivered lines that could not be read, and why",
}

_FILE_KEY = ("file_name", "target")
_FEED_BY_TABLE = {feed.table: feed for feed in FEEDS}


def _filter_unloaded_lines(
    store: Store, lines_df: DataFrame, targets: Sequence[str]
) -> DataFrame | None:
    """Return the lines from files not yet loaded, or None if there are none and all target tables already exist."""
    target_lines_df = lines_df.where(f"target IN ({string_literals_sql(*targets)})")
    if LOADED_FILES not in store:
        return target_lines_df
    new_lines_df = lookup_join(
        target_lines_df,
        store.read(LOADED_FILES).select(*_FILE_KEY),
        _FILE_KEY,
        "left_anti",
    )
    return (
        None
        if all(target in store for target in targets) and new_lines_df.isEmpty()
        else new_lines_df
    )


def _add_records(store: Store, target: str, records_df: DataFrame) -> DataFrame:
    """Append records to a raw table, through its feed if the feed maintains it, and return the written records."""
    if not _FEED_BY_TABLE[target].maintains(store):
        return store.append(target, records_df).rows
    written_df = store.write(f"{target}_records", records_df).rows
    _FEED_BY_TABLE[target].add_loaded(store, written_df)
    return written_df


def _commit_lines(store: Store, lines_df: DataFrame, targets: Sequence[str]) -> None:
    data_lines_df = lines_df.where("line_no <> 1 AND line_text <> ''")
    parsed_dfs = {
        target: parse_lines(
            data_lines_df.where(f"target = '{target}'"), RAW_TABLES[target]
        )
        for target in targets
    }

    def append_records(target: str) -> DataFrame:
        valid_df = (
            parsed_dfs[target]
            .where("reason IS NULL")
            .select("file_name", "line_no", *RAW_TABLES[target].names)
        )
        written_df = _add_records(store, target, valid_df.distinct().drop("line_no"))
        return written_df.selectExpr(
            "file_name", f"'{target}' AS target", "true AS is_loaded"
        )

    def append_rejects() -> DataFrame:
        rejected_dfs = (
            df.where("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")
            for df in parsed_dfs.values()
        )
        written_df = store.append(
            REJECTED_LINES, reduce(DataFrame.union, rejected_dfs).distinct()
        ).rows
        return written_df.selectExpr(*_FILE_KEY, "false AS is_loaded")

    with store.transaction():
        status_dfs = run_concurrently(
            store.spark,
            append_rejects,
            *[partial(append_records, target) for target in targets],
        )
        # Count the rows actually written. Union in the input lines so files that produced no rows are still recorded.
        load_status_df = reduce(DataFrame.union, status_dfs).union(
            lines_df.selectExpr(*_FILE_KEY, "NULL")
        )
        count_aggs = aliased_columns(
            data_lines="count(is_loaded)",
            loaded_rows="count_if(is_loaded)",
            rejected_lines="count_if(NOT is_loaded)",
        )
        store.append(LOADED_FILES, load_status_df.groupBy(*_FILE_KEY).agg(*count_aggs))


def publish_raw(warehouse: Warehouse, table: str) -> None:
    """Publish a raw table stored in the warehouse, whether it is maintained by a feed or by the CSV load."""
    if table in _FEED_BY_TABLE and _FEED_BY_TABLE[table].maintains(warehouse.store):
        warehouse.follow(_FEED_BY_TABLE[table].publication)
    else:
        warehouse.publish_appended(RAW, table, DESCRIPTIONS[table])


def load_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    targets: Sequence[str] = tuple(RAW_TABLES),
) -> None:
    """Load the new files in ``lines_df`` that belong to ``targets``, and publish the raw tables."""
    tables = (*targets, REJECTED_LINES, LOADED_FILES)
    warehouse.check_names(RAW, *tables)
    new_lines_df = _filter_unloaded_lines(warehouse.store, lines_df, targets)
    if new_lines_df is not None:
        _commit_lines(warehouse.store, new_lines_df, targets)
    for table in tables:
        publish_raw(warehouse, table)


def read_new_deliveries(
    spark: SparkSession, csv_dir: str, warehouse: Warehouse | str | None = None
) -> Models:
    """Read the ``<csv_dir>/<table>/*.csv`` files not yet loaded into the warehouse, as a source for the load jobs."""
    store = Warehouse.of(spark, warehouse).store
    loaded_files_df = store.read(LOADED_FILES) if LOADED_FILES in store else None
    return Models.from_frames(
        landing_lines=materialize_if_large(
            read_csv_folder(spark, csv_dir, loaded_files_df)
        )
    )


def _load_targets(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | str | None,
    *targets: str,
) -> Store:
    warehouse = Warehouse.of(spark, warehouse)
    load_lines(warehouse, Models.of(spark, source).raw("landing_lines"), targets)
    return warehouse.store


def _load_and_read_table(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | str | None,
    target: str,
) -> DataFrame:
    """Load and return a raw table. Rows ingested from a feed have a null ``file_name``."""
    store = _load_targets(spark, source, warehouse, target)
    feed = _FEED_BY_TABLE[target]
    df = feed.current(store) if feed.maintains(store) else store.read(target)
    return df.select("file_name", *RAW_TABLES[target].names)


def load_raw_events_csv(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load touchpoint CSV files and return the raw event table with each record's source file name."""
    return _load_and_read_table(spark, source, warehouse, "raw_events")


def load_conversions_csv(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load conversion CSV files and return the raw conversion table with each record's source file name."""
    return _load_and_read_table(spark, source, warehouse, "conversions")


def load_ad_spend_csv(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load ad spend CSV files and return the raw spend table with each record's source file name."""
    return _load_and_read_table(spark, source, warehouse, "ad_spend")


def load_all_csv_files(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Load every landing file into its raw table, and return the loaded and rejected line counts per file."""
    return _load_targets(spark, source, warehouse, *RAW_TABLES).read(LOADED_FILES)
