"""Streams end with the batch result, whatever the order of arrival, the size of batches and the stops between."""

from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    order,
    collect_sorted,
    stopping_at_commit,
    make_touch,
    write_parquet_file,
    write_data_dir,
)
from touchledger.jobs import JOBS
from touchledger.sources.store import Store
from touchledger.streaming.credit import stream_conversion_credit
from touchledger.streaming.feed import DROPPED_MESSAGES, stream_stage_events
from touchledger.streaming.runner import Pace
from touchledger.streaming.traffic import (
    stream_hourly_traffic,
    stream_journey_state,
    stream_visits,
)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_a_stream_of_small_batches_survives_a_stop(spark, odd_dir, tmp_path, name):
    with stopping_at_commit(2):
        JOBS[name](spark, odd_dir, str(tmp_path), Pace(files_per_batch=1))
    assert_same_rows(
        JOBS[name](spark, odd_dir, str(tmp_path), Pace(files_per_batch=1)),
        run_reference_sql(odd_dir, name),
    )


@pytest.mark.parametrize("job", [stream_hourly_traffic, stream_journey_state])
def test_a_batch_that_spark_repeats_counts_once(spark, tmp_path, monkeypatch, job):
    def stop(store: Store) -> None:
        raise RuntimeError("stopped after the commit")

    events = generate_edge_case_tables()["raw_events"]
    data_dir = write_data_dir(tmp_path / "data", {"raw_events": events[::2]})
    store_dir = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the commit"
    ):
        patch.setattr(Store, "compact", stop)
        job(spark, data_dir, store_dir)
    write_parquet_file(tmp_path / "data", "raw_events", events[1::2], "later")
    assert_same_rows(
        job(spark, data_dir, store_dir), run_reference_sql(data_dir, job.__name__)
    )


def test_a_late_touch_joins_two_visits(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        {"raw_events": [make_touch("u", timestamp_at(minutes=m)) for m in (0, 60, 91)]},
    )
    assert stream_visits(spark, data_dir, str(tmp_path / "store")).count() == 3
    write_parquet_file(
        tmp_path / "data",
        "raw_events",
        [make_touch("u", timestamp_at(minutes=30))],
        "late",
    )
    visits = stream_visits(spark, data_dir, str(tmp_path / "store"))
    assert collect_sorted(visits, "visit_start", "touches") == [
        (timestamp_at(0), 3),
        (timestamp_at(minutes=91), 1),
    ]


def test_a_touch_that_arrives_after_its_order_takes_its_share(spark, tmp_path):
    tables = {
        "raw_events": [make_touch("u", timestamp_at(30))],
        "conversions": [order("u", timestamp_at(30))],
    }
    data_dir = write_data_dir(tmp_path / "data", tables)
    stream_conversion_credit(spark, data_dir, str(tmp_path / "store"))
    late = [
        make_touch("u", timestamp_at(0), "referral"),
        make_touch("u", timestamp_at(seconds=-1), "direct"),
    ]
    write_parquet_file(tmp_path / "data", "raw_events", late, "late")
    credit = stream_conversion_credit(spark, data_dir, str(tmp_path / "store"))
    assert collect_sorted(credit, "channel", "revenue_linear") == [
        ("email", 50.0),
        ("referral", 50.0),
    ]


def test_unusable_messages_are_set_aside_once(spark, tmp_path):
    messages = [
        (1, timestamp_at(1), *make_touch("u", timestamp_at(0))),
        (2, timestamp_at(1), *make_touch(None, timestamp_at(0))),
        (3, timestamp_at(1), *make_touch("u", None)),
    ]
    stream_stage_events(
        spark,
        write_data_dir(tmp_path / "data", {"event_feed": messages * 2}),
        str(tmp_path / "store"),
    )
    dropped = Store(spark, str(tmp_path / "store")).read(DROPPED_MESSAGES)
    assert collect_sorted(dropped, "message_id", "reason") == [
        (2, "null_user_id"),
        (3, "null_timestamp"),
    ]


def test_a_stream_can_start_before_its_first_file(spark, tmp_path):
    (tmp_path / "raw_events.parquet").mkdir()
    assert stream_journey_state(spark, str(tmp_path)).isEmpty()
