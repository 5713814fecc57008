"""Jobs can share a warehouse, warehouses can share a catalog, and published SQL tables stay up to date."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    create_models,
    collect_sorted,
    stopping_at_commit,
)
from tests.test_cli import run_cli
from tests.test_feeds import CORRECTIONS, RAW_TABLES
from touchledger.models.lineage import Models
from touchledger.plans.build import MODEL_LAYERS, build_all_models
from touchledger.plans.export import export_dashboard_files
from touchledger.plans.feeds import (
    FEEDS,
    build_corrected_models,
    merge_spend_restatements,
)
from touchledger.plans.load import load_ad_spend_csv, load_all_csv_files
from touchledger.plans.refresh import incremental_roas_refresh
from touchledger.sources.tables import create_local_df
from touchledger.sources.warehouse import Publication, Warehouse


def create_spend_landing_models(spark, amount):
    return create_models(
        spark,
        landing_lines=[
            (f"{amount}.csv", 2, "ad_spend", f"2025-01-27,email,a,{amount},1")
        ],
    )


def test_warehouse_cannot_overwrite_tables_of_another_warehouse(spark, tmp_path):
    load_ad_spend_csv(
        spark,
        create_spend_landing_models(spark, 5),
        Warehouse(spark, str(tmp_path / "first"), prefix="shared_"),
    )
    with pytest.raises(ValueError, match="another table"):
        load_ad_spend_csv(
            spark,
            create_spend_landing_models(spark, 7),
            Warehouse(spark, str(tmp_path / "second"), prefix="shared_"),
        )
    load_ad_spend_csv(
        spark,
        create_spend_landing_models(spark, 7),
        Warehouse(spark, str(tmp_path / "second"), prefix="apart_"),
    )
    assert [
        collect_sorted(spark.table(f"{prefix}_raw.ad_spend"), "spend_usd")
        for prefix in ("shared", "apart")
    ] == [
        [(5.0,)],
        [(7.0,)],
    ]


def test_load_build_validation_and_freshness_commands_share_warehouse(
    spark, odd_dir, tmp_path
):
    assert run_cli(spark, "load_all_csv_files", odd_dir, "--warehouse", tmp_path) == 0
    assert run_cli(spark, "build_all_models", tmp_path) == 0
    assert run_cli(spark, "run_schema_tests", tmp_path, "--strict") == 1
    assert run_cli(spark, "check_source_freshness", tmp_path, "--strict") == 0
    assert_same_rows(
        spark.table("marts.mart_roas_by_channel"),
        run_reference_sql(odd_dir, "csv_to_roas_report"),
    )


def test_published_table_stays_consistent_after_upserts_failed_commits_and_compaction(
    spark,
):
    warehouse = Warehouse(spark)
    warehouse.follow(Publication("things", "marts", "things", "Some things"))

    def upsert(*rows):
        with warehouse.store.transaction():
            warehouse.store.upsert(
                "things", create_local_df(spark, rows, "key string, value int"), ["key"]
            )

    def read_published_rows():
        return collect_sorted(
            spark.sql(f"SELECT * FROM {warehouse.prefix}marts.things"), "key", "value"
        )

    upsert(("a", 1), (None, 2))
    upsert((None, 3), ("b", 4))
    with stopping_at_commit(3):
        upsert(("a", 5))
    assert read_published_rows() == [(None, 3), ("a", 1), ("b", 4)]
    warehouse.store.compact(max_parts=1)
    upsert(("b", 6))
    assert read_published_rows() == [(None, 3), ("a", 1), ("b", 6)]
    assert len(spark.catalog.listTables(f"{warehouse.prefix}parts")) == 3


@pytest.mark.usefixtures("as_if_huge")
def test_incremental_refresh_updates_published_models(spark):
    models = create_models(spark, **RAW_TABLES, **CORRECTIONS)
    warehouse = Warehouse(spark)
    incremental_roas_refresh(spark, models, warehouse=warehouse, days_per_batch=2)
    rebuilt_models = build_corrected_models(spark, models)
    for name, layer in list(MODEL_LAYERS.items())[3:]:
        assert_same_rows(warehouse.table(layer, name), rebuilt_models[name])
    assert collect_sorted(warehouse.table("raw", "conversions"), "user_id") == [
        ("calm",),
        ("late",),
    ]


def test_incremental_refresh_after_load_and_build_matches_full_rebuild(spark):
    lines = [
        (
            f"{table}.csv",
            line_number,
            table,
            ",".join("" if value is None else str(value) for value in row),
        )
        for table, rows in RAW_TABLES.items()
        for line_number, row in enumerate(rows, 2)
    ]
    warehouse = Warehouse(spark)
    corrections = create_models(spark, **CORRECTIONS)
    load_summary_df = load_all_csv_files(
        spark, create_models(spark, landing_lines=lines), warehouse
    )
    assert sum(row.loaded_rows for row in load_summary_df.collect()) == len(lines)
    build_all_models(spark, warehouse.store.path, warehouse)
    feed_only_models = Models.from_frames(
        **{feed.name: corrections.raw(feed.name) for feed in FEEDS}
    )
    incremental_roas_refresh(
        spark, feed_only_models, warehouse=warehouse, days_per_batch=7
    )
    rebuilt_models = build_corrected_models(
        spark, create_models(spark, **RAW_TABLES, **CORRECTIONS)
    )
    for name, layer in MODEL_LAYERS.items():
        assert_same_rows(warehouse.table(layer, name), rebuilt_models[name])


@pytest.mark.usefixtures("either_size")
def test_spend_restatement_overrides_earlier_and_later_file_loads(spark):
    warehouse = Warehouse(spark)
    load_ad_spend_csv(spark, create_spend_landing_models(spark, 5), warehouse)
    restatements = [(1, datetime(2025, 2, 1), date(2025, 1, 27), "email", "a", 6.0, 1)]
    merge_spend_restatements(
        spark,
        create_models(spark, spend_restatements=restatements),
        warehouse=warehouse,
    )
    late_lines = [
        ("late.csv", n, "ad_spend", f"2025-01-27,email,{name},{n},1")
        for n, name in ((2, "A"), (3, "b"))
    ]
    for _ in range(2):
        spend_df = load_ad_spend_csv(
            spark, create_models(spark, landing_lines=late_lines), warehouse
        )
        assert collect_sorted(spend_df, "spend_usd", "file_name") == [
            (3.0, "late.csv"),
            (6.0, None),
        ]
        assert collect_sorted(
            warehouse.table("raw", "ad_spend"), "campaign", "spend_usd"
        ) == [("a", 6.0), ("b", 3.0)]


def test_published_export_contains_only_files_from_latest_run(spark):
    warehouse = Warehouse(spark)
    for day_offsets in ((0, 40), (1,)):
        spend_rows = [(day(offset), "email", "", 1.0, 1) for offset in day_offsets]
        export_dashboard_files(
            spark, create_models(spark, ad_spend=spend_rows), warehouse=warehouse
        )
    export_df = warehouse.table("exports", "dashboard_export")
    assert collect_sorted(export_df, "report_date", "campaign") == [(day(1), "")]
    assert len(export_df.inputFiles()) == 1
