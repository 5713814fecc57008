"""Test that batches prune partitions of stored tables and avoid full table scans."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    day,
    order,
    settings,
    make_touch,
    write_parquet_file,
    write_data_dir,
)
from touchledger.jobs import JOBS
from touchledger.models.lineage import JOURNEY_TABLE, REVENUE_MART
from touchledger.plans.refresh import incremental_roas_refresh
from touchledger.sources.store import TableLayout, Store

pytestmark = pytest.mark.usefixtures("as_if_huge")

HISTORY_TABLES = {
    "raw_events": [make_touch(f"u{i}", timestamp_at(20 * (i % 4))) for i in range(24)],
    "conversions": [order(f"u{i}", timestamp_at(20 * (i % 4) + 1)) for i in range(24)],
    "ad_spend": [(day(20 * i), "email", "spring", 5.0, 1) for i in range(4)],
}
LATE_TOUCH = make_touch("u3", timestamp_at(60, minutes=10), "direct")


@pytest.fixture
def scans_during(spark, monkeypatch):
    """Yield a function that runs a job and returns ``(table, is_pruned)`` for its batch's scans of earlier commits."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    def capture_scans(action, last_commit: int) -> set[tuple[str, bool]]:
        baseline_id = list_executions().last().executionId()
        execution_snapshots = []
        monkeypatch.setattr(
            Store,
            "compact",
            lambda store: execution_snapshots.append(list_executions()),
        )
        action()
        scans = set()
        newest_first = execution_snapshots[-1].reverseIterator()
        while (execution := newest_first.next()).executionId() > baseline_id:
            plan = execution.physicalPlanDescription()
            for table, commit, filters in re.findall(
                r"/table=(\w+)/commit=(\d+).*?PartitionFilters: \[(.*?)\]", plan
            ):
                if int(commit) <= last_commit:
                    scans.add((table, "partition_key" in filters))
        return scans

    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield capture_scans


def test_lookup_reads_only_matching_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.lay_out("things", TableLayout("nullif(id % 5, 0)", ["id"]))
        store.replace("things", spark.range(100))
    for file in tmp_path.glob("table=things/*/*/partition_key=[134]/*.parquet"):
        file.write_bytes(b"spoiled for the test, so that reading it would fail")
    assert sorted(store.matching("things", spark.range(5, 8, 2), "id").collect()) == [
        (5,),
        (7,),
    ]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_visits", ["visits"]),
        ("stream_conversion_credit", ["order_credit_touches", "order_credit_orders"]),
        (
            "stream_daily_roas",
            ["daily_roas_touches", "daily_roas_orders", "daily_roas_user_credit"],
        ),
    ],
)
def test_streaming_batch_prunes_history_partitions(
    spark, tmp_path, scans_during, name, tables
):
    data_dir = write_data_dir(tmp_path / "data", HISTORY_TABLES)
    store_dir = str(tmp_path / "store")
    JOBS[name](spark, data_dir, store_dir)
    write_parquet_file(tmp_path / "data", "raw_events", [LATE_TOUCH], "late")
    scans = scans_during(
        lambda: JOBS[name](spark, data_dir, store_dir), Store(spark, store_dir).commits
    )
    assert {scan for scan in scans if scan[0] in tables} == {
        (table, True) for table in tables
    }
    assert_same_rows(
        JOBS[name](spark, data_dir, store_dir), run_reference_sql(data_dir, name)
    )


def test_refresh_batch_prunes_five_tables_and_does_not_scan_report(
    spark, tmp_path, scans_during
):
    data_dir = write_data_dir(tmp_path / "data", HISTORY_TABLES)
    store_dir = str(tmp_path / "store")
    incremental_roas_refresh(spark, data_dir, store_dir)
    write_parquet_file(
        tmp_path / "data", "event_feed", [(1, timestamp_at(70), *LATE_TOUCH)], "late"
    )
    scans = scans_during(
        lambda: incremental_roas_refresh(spark, data_dir, store_dir),
        Store(spark, store_dir).commits,
    )
    assert scans == {
        (table, True) for table in (*HISTORY_TABLES, JOURNEY_TABLE, REVENUE_MART)
    }
    assert_same_rows(
        incremental_roas_refresh(spark, data_dir, store_dir),
        run_reference_sql(data_dir, "incremental_roas_refresh"),
    )
