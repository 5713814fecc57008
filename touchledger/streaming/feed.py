"""Streaming jobs that deduplicate and stage the touchpoint feed and monitor its lateness."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.clock import hour_start, hours_between
from touchledger.functions.columns import aliased_columns
from touchledger.models.staging import EVENTS
from touchledger.quality.freshness import (
    ERROR_AFTER_HOURS,
    WARN_AFTER_HOURS,
    freshness_status,
)
from touchledger.session import run_concurrently
from touchledger.sources.store import Store
from touchledger.sources.warehouse import MARTS, STAGING, Publication, Warehouse
from touchledger.streaming.runner import (
    CATCH_UP,
    Pace,
    RunningTotals,
    StreamJob,
    append_unseen,
)

STAGED_MESSAGES = "staged_messages"
DROPPED_MESSAGES = "dropped_messages"
FEED_LATENESS = "feed_lateness"
STAGED_FEED = Publication(
    STAGED_MESSAGES, STAGING, "stream_stage_events", "Each received touch once, staged"
)


def _deduplicate_messages(store: Store, table: str, messages: DataFrame) -> DataFrame:
    dated_messages = messages.selectExpr("*", "date(received_at) AS received_on")
    return append_unseen(
        store, table, dated_messages, ["message_id"], "received_on"
    ).drop("received_on")


def _stage_message_batch(store: Store, messages: DataFrame) -> None:
    new_messages = _deduplicate_messages(store, "raw_messages", messages)
    run_concurrently(
        store.spark,
        partial(
            store.append,
            STAGED_MESSAGES,
            EVENTS.stage(new_messages, "message_id", "received_at"),
        ),
        partial(store.append, DROPPED_MESSAGES, EVENTS.dropped(new_messages)),
    )


def stream_stage_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Load the feed into a staging table, deduplicating messages no matter how late they are redelivered.

    Messages missing an ID or timestamp are quarantined in ``dropped_messages`` with the reason.
    """
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    return job.run(STAGED_FEED, job.read("event_feed"), _stage_message_batch)


def _update_lateness_counts(store: Store, messages: DataFrame) -> None:
    metric_conditions = {
        "messages": "true",
        "undated": "lag_hours IS NULL",
        "early": "lag_hours < 0",
        "late_warn": f"lag_hours > {WARN_AFTER_HOURS} AND lag_hours <= {ERROR_AFTER_HOURS}",
        "late_error": f"lag_hours > {ERROR_AFTER_HOURS}",
    }
    hourly_totals = RunningTotals(
        FEED_LATENESS,
        key=("hour_start",),
        sums={
            **{metric: f"sum({metric})" for metric in metric_conditions},
            "newest_event": "max(newest_event)",
        },
        figures={
            "status": freshness_status(
                hours_between("newest_event", "hour_start + INTERVAL '1' HOUR")
            )
        },
    )
    count_exprs = {
        metric: f"if({condition}, 1L, 0L)"
        for metric, condition in metric_conditions.items()
    }
    new_messages = _deduplicate_messages(store, "timed_messages", messages)
    messages_with_lag = new_messages.withColumn(
        "lag_hours", hours_between("event_timestamp", "received_at")
    )
    increments = aliased_columns(
        hour_start=hour_start("received_at"),
        **count_exprs,
        newest_event="event_timestamp",
    )
    hourly_totals.add(store, messages_with_lag.select(*increments))


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Count early, late and undated messages per arrival hour, and assign each hour a freshness status."""
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    messages = job.read("event_feed").select(
        "message_id", "received_at", "event_timestamp"
    )
    publication = Publication(
        FEED_LATENESS,
        MARTS,
        "stream_feed_lateness",
        "Early, late and undated messages per hour",
    )
    return job.run(publication, messages, _update_lateness_counts)
