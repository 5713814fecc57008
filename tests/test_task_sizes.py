"""Task counts scale with input size, and stored rows are not shuffled unnecessarily."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    order,
    settings,
    make_touch,
    write_parquet_file,
    write_data_dir,
)
from touchledger.journeys.paths import channel_transitions
from touchledger.journeys.timing import conversion_survival
from touchledger.learning.half_lives import _aggregate_touch_histories
from touchledger.models.lineage import Models
from touchledger.operators import groups
from touchledger.plans import feeds
from touchledger.plans.build import build_all_models
from touchledger.plans.erasure import erase_deleted_users
from touchledger.plans.refresh import incremental_roas_refresh
from touchledger.session import (
    HEAVY_KEY_ROWS,
    SMALL_TABLE_BYTES,
    TASK_INPUT_BYTES,
    overriding,
    get_shuffle_partitions,
)
from touchledger.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("small_tasks")

SKEWED_USER_TOUCHES = 3000
SKEWED_TABLES = {
    "raw_events": [
        make_touch("kiosk", timestamp_at(minutes=minute))
        for minute in range(SKEWED_USER_TOUCHES)
    ]
    + [make_touch("calm", timestamp_at(0))],
    "conversions": [order("kiosk", timestamp_at(9)), order("calm", timestamp_at(9))],
    "event_feed": [
        (1, timestamp_at(20), *make_touch("kiosk", timestamp_at(5), "direct"))
    ],
}


@pytest.fixture
def small_tasks(spark, as_if_huge):
    """Target 2 KiB of input per task, with Spark otherwise configured to scan each table in a single task."""
    with settings(
        spark,
        {
            HEAVY_KEY_ROWS: "1000",
            TASK_INPUT_BYTES: "2048",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
            yield


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return list(Counter(df.select(spark_partition_id()).collect()).values())


@pytest.fixture
def heavy_scans(monkeypatch):
    """Record input row counts per partition each time heavy users' journeys are assigned row numbers."""
    scans = []
    original_stored_slices = groups._stored_slices

    def stored_slices_spy(df, order):
        scans.append(count_rows_per_partition(df))
        return original_stored_slices(df, order)

    monkeypatch.setattr(groups, "_stored_slices", stored_slices_spy)
    return scans


def test_build_scans_stored_heavy_user_in_multiple_tasks(spark, tmp_path, heavy_scans):
    data_dir = write_data_dir(tmp_path, SKEWED_TABLES)
    warehouse = Warehouse(spark)
    feeds.bootstrap_missing_tables(
        warehouse.store, Models.of(spark, data_dir), feeds.FEEDS
    )
    assert_same_rows(
        build_all_models(spark, data_dir, warehouse),
        run_reference_sql(data_dir, "build_all_models"),
    )
    assert sum(heavy_scans[-1]) == SKEWED_USER_TOUCHES
    assert max(heavy_scans[-1]) < SKEWED_USER_TOUCHES / 4


def test_overlapping_overrides_restore_session_config(spark):
    conf_key = "spark.sql.files.minPartitionNum"
    first = overriding(spark, conf_key, 20)
    second = overriding(spark, conf_key, 30)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "30"
    assert spark.conf.get(conf_key) == "1"


def test_refresh_batch_scans_stored_heavy_user_in_multiple_tasks(
    spark, tmp_path, heavy_scans
):
    data_dir = write_data_dir(tmp_path, SKEWED_TABLES)
    with settings(spark, {SMALL_TABLE_BYTES: "4096"}):
        report_df = incremental_roas_refresh(spark, data_dir)
    assert_same_rows(report_df, run_reference_sql(data_dir, "incremental_roas_refresh"))
    assert sum(heavy_scans[-1]) == SKEWED_USER_TOUCHES + 1
    assert max(heavy_scans[-1]) < SKEWED_USER_TOUCHES / 4


def test_erasure_does_not_shuffle_or_sort_retained_rows(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        {
            **SKEWED_TABLES,
            "conversion_changes": [
                (1, timestamp_at(21), True, "calm", None, None, None)
            ],
        },
    )
    warehouse = Warehouse(spark)
    with settings(spark, {SMALL_TABLE_BYTES: "4096"}):
        summary_df = erase_deleted_users(spark, data_dir, warehouse, strict=True)
    assert_same_rows(summary_df, run_reference_sql(data_dir, "erase_deleted_users"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(150)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    for table in ("raw_events", "int_user_touchpoints"):
        (part,) = warehouse.store.parts(table)
        write_plans = [
            plan
            for plan in plans
            if f"RelationCommand {warehouse.store.path}/{part.folder}" in plan
        ]
        assert part.is_partitioned and write_plans
        assert not any(
            "Exchange hashpartitioning" in plan or "Sort" in plan
            for plan in write_plans
        )


def write_user_dataset(base_dir, num_users: int) -> str:
    """Write a data directory in which each user has two touches and every third user converts."""
    steps = [
        (user_index, channel)
        for user_index in range(num_users)
        for channel in ("email", "direct")
    ]
    events = [
        make_touch(f"u{user_index}", timestamp_at(minutes=7 * step), channel)
        for step, (user_index, channel) in enumerate(steps)
    ]
    orders = [
        order(f"u{user_index}", timestamp_at(2, minutes=14 * user_index))
        for user_index in range(0, num_users, 3)
    ]
    return write_data_dir(
        base_dir / str(num_users), {"raw_events": events, "conversions": orders}
    )


def get_user_shuffle_partitions(df: DataFrame, capsys) -> list[int]:
    """Return the partition count of each shuffle on user_id, from the root of the plan to its leaves."""
    df.explain()
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(user_id#.*?, (\d+)\), ",
            capsys.readouterr().out,
        )
    ]


def test_transition_partition_size_stays_bounded_as_user_count_grows(spark, tmp_path):
    small_dir = write_user_dataset(tmp_path, 600)
    large_dir = write_user_dataset(tmp_path, 1800)
    small_max_rows, large_max_rows = (
        max(count_rows_per_partition(Models.of(spark, data_dir).steps.rows()))
        for data_dir in (small_dir, large_dir)
    )
    assert large_max_rows < 1.5 * small_max_rows
    assert_same_rows(
        channel_transitions(spark, large_dir),
        run_reference_sql(large_dir, "channel_transitions"),
    )


def test_survival_shuffle_partitions_scale_with_user_count(spark, tmp_path, capsys):
    small_dir = write_user_dataset(tmp_path, 600)
    large_dir = write_user_dataset(tmp_path, 1800)
    small_df, large_df = (
        conversion_survival(spark, data_dir) for data_dir in (small_dir, large_dir)
    )
    assert (
        get_user_shuffle_partitions(large_df, capsys)[0]
        > 2 * get_user_shuffle_partitions(small_df, capsys)[0]
    )
    assert_same_rows(large_df, run_reference_sql(large_dir, "conversion_survival"))


def test_heavy_user_scanned_in_one_task_is_profiled_in_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    original_aggregated = groups.GroupedRows.aggregated

    def aggregated_spy(steps, *group_columns, **aggregates):
        partition_sizes.extend(count_rows_per_partition(steps.heavy))
        return original_aggregated(steps, *group_columns, **aggregates)

    monkeypatch.setattr(groups.GroupedRows, "aggregated", aggregated_spy)
    data_dir = write_data_dir(tmp_path, SKEWED_TABLES)
    assert_same_rows(
        conversion_survival(spark, data_dir),
        run_reference_sql(data_dir, "conversion_survival"),
    )
    assert sum(partition_sizes) == SKEWED_USER_TOUCHES
    assert max(partition_sizes) < SKEWED_USER_TOUCHES / 4


def test_profiles_do_not_sort_or_shuffle_after_join(spark, tmp_path, capsys):
    profiles_df = Models.of(spark, write_user_dataset(tmp_path, 600)).profiles
    profiles_df.explain()
    post_join_plan, _ = capsys.readouterr().out.split("SortMergeJoin")
    assert "Sort [" not in post_join_plan and "Exchange" not in post_join_plan
    totals_df = profiles_df.selectExpr(
        "count(*)",
        "count_if(converted)",
        "count(conversion_timestamp)",
        "sum(order_value)",
    )
    assert totals_df.first() == (600, 200, 200, 20_000)


def test_touch_history_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, capsys
):
    data_dir = write_user_dataset(tmp_path, 600)
    write_parquet_file(
        tmp_path / "600", "raw_events", SKEWED_TABLES["raw_events"], "kiosk"
    )
    steps = Models.of(spark, data_dir).steps
    histories_df = _aggregate_touch_histories(steps)
    assert steps.heavy is not None
    assert get_user_shuffle_partitions(histories_df, capsys)[
        0
    ] > get_shuffle_partitions(spark)
    assert histories_df.selectExpr("sum(users)", "sum(converters)").first() == (
        602,
        200,
    )
