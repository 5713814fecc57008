"""Test building, publishing, reusing and exporting the models."""

from __future__ import annotations

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    create_models,
    collect_sorted,
    stopping_at_commit,
    write_data_dir,
)
from touchledger.jobs import JOBS
from touchledger.models.lineage import JOURNEY_TABLE, REPORT_MART, Models
from touchledger.models.marts import REPORT_SORT_COLUMNS
from touchledger.plans.build import (
    build_all_models,
    csv_to_roas_report,
    mart_roas_by_channel,
    stg_ad_spend,
)
from touchledger.plans.export import get_current_export_path, export_dashboard_files
from touchledger.sources.store import Store
from touchledger.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")), prefix="built_")
    build_all_models(spark, odd_dir, warehouse)
    return warehouse


def test_publishes_three_views_and_three_tables_with_descriptions(spark, built):
    layers = ("staging", "intermediate", "marts")
    published = [
        table
        for layer in layers
        for table in spark.catalog.listTables(built.prefix + layer)
    ]
    assert [table.tableType for table in published] == ["VIEW"] * 3 + ["EXTERNAL"] * 3
    for table in published:
        assert table.description
        assert all(
            column.description
            for column in spark.catalog.listColumns(f"{table.database}.{table.name}")
        )


@pytest.mark.parametrize(
    "name",
    [
        "touchpoint_weights",
        "lookback_window_attribution",
        "daypart_performance",
        "top_campaigns_by_roas",
    ],
)
def test_jobs_can_reuse_materialized_models(spark, odd_dir, built, name):
    assert_same_rows(
        JOBS[name](spark, Models.from_folder(spark, odd_dir).using(built.store)),
        run_reference_sql(odd_dir, name),
    )


def test_missing_inputs_raise_descriptive_errors(spark, odd_dir):
    with pytest.raises(ValueError, match="No model has been built"):
        Models.from_folder(spark, odd_dir).using(Store(spark))
    with pytest.raises(ValueError, match="reads raw_events"):
        mart_roas_by_channel(spark, Models.from_frames(ad_spend=spark.range(0)))


def test_managed_table_is_not_repointed_to_input_files(spark, odd_dir, tmp_path):
    spark.sql("CREATE NAMESPACE taken_raw")
    create_models(spark).raw("ad_spend").write.saveAsTable("taken_raw.ad_spend")
    with pytest.raises(ValueError, match="another table"):
        stg_ad_spend(spark, odd_dir, Warehouse(spark, str(tmp_path), prefix="taken_"))


def test_build_stops_on_model_failure_and_resumes_on_restart(spark, odd_dir, tmp_path):
    def open_warehouse() -> Warehouse:
        return Warehouse(spark, str(tmp_path), prefix="restarted_")

    with stopping_at_commit(2):
        build_all_models(spark, odd_dir, open_warehouse(), run_id="monday")
    assert not spark.catalog.databaseExists("restarted_marts")
    committed_parts = open_warehouse().store.parts(JOURNEY_TABLE)

    summary_df = build_all_models(spark, odd_dir, open_warehouse(), run_id="monday")
    assert_same_rows(summary_df, run_reference_sql(odd_dir, "build_all_models"))
    assert open_warehouse().store.parts(JOURNEY_TABLE) == committed_parts


def test_report_is_sorted_and_overwritten_on_each_run(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark)
    report_df = mart_roas_by_channel(spark, odd_dir, warehouse)
    assert report_df.select(*REPORT_SORT_COLUMNS).collect() == collect_sorted(
        report_df, *REPORT_SORT_COLUMNS
    )
    mart_roas_by_channel(
        spark,
        write_data_dir(tmp_path, {"ad_spend": [(day(0), "email", "only", 5.0, 1)]}),
        warehouse,
    )
    assert collect_sorted(warehouse.table("marts", REPORT_MART), "campaign") == [
        ("only",)
    ]


def test_pipeline_recovers_from_crash_and_persists_test_results(spark, odd_dir):
    warehouse = Warehouse(spark)
    with stopping_at_commit(3):
        csv_to_roas_report(spark, odd_dir, warehouse)
    assert_same_rows(
        csv_to_roas_report(spark, odd_dir, warehouse),
        run_reference_sql(odd_dir, "csv_to_roas_report"),
    )
    assert warehouse.table("audit", "test_results").count() == 16


def test_export_preserves_special_characters_and_replaces_previous_export(
    spark, tmp_path
):
    names = [
        None,
        "",
        "\ttab",
        '"',
        "#1",
        "a,b",
        "back\\",
        "line\nbreak",
        "null",
        "return\r",
        "ünï",
    ]
    export_dashboard_files(
        spark,
        create_models(spark, ad_spend=[(day(40), "email", "old", 1.0, 1)]),
        str(tmp_path),
    )
    spend = [
        (None, "email", "x", 1.0, 1),
        *[(day(0), "email", name, 1.0, 1) for name in reversed(names)],
    ]
    exported_df = export_dashboard_files(
        spark, create_models(spark, ad_spend=spend), str(tmp_path)
    )

    expected = [
        *[("2025-01", row_no, name) for row_no, name in enumerate(names, 1)],
        ("undated", 1, "x"),
    ]
    assert collect_sorted(exported_df, "report_month", "row_no", "campaign") == expected
    export_dir = Path(
        urlparse(get_current_export_path(Store(spark, str(tmp_path)))).path
    )
    records = []
    for path in sorted(export_dir.glob("*/*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    assert [record["campaign"] for record in records] == [
        name or "" for _, _, name in expected
    ]
