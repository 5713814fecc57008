"""Tests that late-event, order-change and spend-restatement feeds handle replays, restarts and out-of-order batches."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    day,
    create_models,
    order,
    collect_sorted,
    stopping_at_commit,
    make_touch,
)
from touchledger.models.lineage import JOURNEY_TABLE, REPORT_MART, Models
from touchledger.plans import feeds
from touchledger.plans.refresh import incremental_roas_refresh
from touchledger.plans.restate import backfill_report_dates, report_restatement_diff
from touchledger.sources.store import Store

RAW_TABLES = {
    "raw_events": [
        make_touch(user, timestamp_at(0), campaign=user)
        for user in ("calm", "late", "gone")
    ],
    "conversions": [order(user, timestamp_at(9)) for user in ("calm", "late", "gone")],
    "ad_spend": [
        (day(0), "email", campaign, 10.0, 100) for campaign in ("calm", "voided")
    ],
}
CORRECTIONS = {
    "event_feed": [
        (1, timestamp_at(20), *make_touch("late", timestamp_at(5), campaign="late")),
        (2, timestamp_at(20), *make_touch("calm", timestamp_at(19))),
    ],
    "conversion_changes": [(1, timestamp_at(21), True, "gone", None, None, None)],
    "spend_restatements": [(1, timestamp_at(21), day(0), " EMAIL", "Voided", 0.0, 0)],
}


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (feeds.append_event_feed, feeds.EVENT_FEED),
        (feeds.merge_conversion_changes, feeds.CONVERSION_CHANGES),
        (feeds.merge_spend_restatements, feeds.SPEND_RESTATEMENTS),
    ],
)
def test_handles_late_partial_and_replayed_batches(spark, odd_dir, tmp_path, job, feed):
    inputs = Models.from_folder(spark, odd_dir)
    partial_feed_df = inputs.raw(feed.name).where(
        f"{feed.time} >= '{timestamp_at(40)}' AND {feed.id} % 3 > 0"
    )
    job(
        spark,
        Models.from_frames(
            **{feed.table: inputs.raw(feed.table), feed.name: partial_feed_df}
        ),
        str(tmp_path),
    )
    with stopping_at_commit(5):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_reference_sql(odd_dir, job.__name__)
    )

    commits = Store(spark, str(tmp_path)).commits
    job(spark, odd_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).commits == commits


def test_stale_change_does_not_restore_deleted_user(spark, tmp_path):
    for change in [
        (1, timestamp_at(2), True, "u", None, None, None),
        (2, timestamp_at(1), False, *order("u", timestamp_at(1))),
    ]:
        models = create_models(
            spark,
            conversions=[order("u", timestamp_at(0))],
            conversion_changes=[change],
        )
        assert feeds.merge_conversion_changes(spark, models, str(tmp_path)).isEmpty()
        Store(spark, str(tmp_path)).compact(max_parts=1)


def test_refresh_resumes_after_interruption_and_rewrites_only_changed_rows(
    spark, tmp_path
):
    models = create_models(spark, **RAW_TABLES, **CORRECTIONS)
    with stopping_at_commit(3):
        incremental_roas_refresh(spark, models, str(tmp_path))
    report_df = incremental_roas_refresh(spark, models, str(tmp_path))
    assert collect_sorted(report_df, "campaign", "report_date", "revenue_linear") == [
        ("calm", day(0), 100.0),
        ("late", day(0), 50.0),
        ("late", day(5), 50.0),
    ]

    store = Store(spark, str(tmp_path))
    rebuilt_models = feeds.build_corrected_models(spark, models)
    assert_same_rows(models.using(store).touchpoints, rebuilt_models.touchpoints)
    assert_same_rows(models.using(store).revenue, rebuilt_models.revenue)
    for table in (JOURNEY_TABLE, REPORT_MART):
        assert store.history(table).where("campaign = 'calm'").count() == 1


def test_refresh_processes_backlog_in_larger_batches(spark, odd_dir, tmp_path):
    report_df = incremental_roas_refresh(
        spark, odd_dir, str(tmp_path), days_per_batch=30
    )
    assert_same_rows(report_df, run_reference_sql(odd_dir, "incremental_roas_refresh"))
    assert Store(spark, str(tmp_path)).commits == 2


def test_backfill_rebuilds_date_range_from_full_journeys_and_is_idempotent(
    spark, tmp_path
):
    late_spend = [*RAW_TABLES["ad_spend"], (day(5), "email", "late", 10.0, 100)]
    models = create_models(
        spark, **{**RAW_TABLES, "ad_spend": late_spend}, **CORRECTIONS
    )
    for _ in range(2):
        report_df = backfill_report_dates(spark, models, str(tmp_path), day(0), day(4))
        assert collect_sorted(
            report_df, "campaign", "report_date", "revenue_linear", "rebuilt"
        ) == [
            ("calm", day(0), 100.0, True),
            ("late", day(0), 50.0, True),
            ("late", day(5), 0.0, False),
        ]


def test_backfill_rejects_reversed_date_range(spark):
    with pytest.raises(ValueError, match="after its end"):
        backfill_report_dates(
            spark, create_models(spark), first_date=day(1), last_date=day(0)
        )


def test_restatement_diff_is_empty_for_empty_feeds(spark):
    assert report_restatement_diff(spark, create_models(spark, **RAW_TABLES)).isEmpty()
