"""Streaming touch aggregations: hourly traffic, sessionized visits and per-user journey state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from touchledger.functions.clock import hour_start
from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    struct_sql,
)
from touchledger.functions.names import PAID_CHANNELS
from touchledger.models.staging import EVENTS
from touchledger.models.touchpoints import get_event_sort_columns
from touchledger.sources.scratch import materialize
from touchledger.sources.store import TableLayout, Store
from touchledger.sources.warehouse import MARTS, Publication, Warehouse
from touchledger.streaming.runner import (
    CATCH_UP,
    Pace,
    RunningTotals,
    StreamJob,
    append_unseen,
)

HOURLY_TRAFFIC = "hourly_traffic"
VISITS = "visits"
JOURNEY_STATE = "journey_state"
VISIT_GAP_MINUTES = 30

_TOUCH_STRUCT_SQL = struct_sql(*get_event_sort_columns("campaign"))


def _update_hourly_traffic(store: Store, events: DataFrame) -> None:
    group_key = ("hour_start", "channel")
    visitors = events.select(*group_key, "user_id", "event_date")
    new_visitors = append_unseen(
        store, "hourly_visitors", visitors, (*group_key, "user_id"), "event_date"
    )
    touches = events.selectExpr(
        *group_key, "1L AS touches", "session_duration_seconds AS total_seconds"
    )
    increments = touches.unionByName(
        new_visitors.selectExpr(*group_key, "1L AS users"), allowMissingColumns=True
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("touches", "users", "total_seconds")
    }
    RunningTotals(HOURLY_TRAFFIC, group_key, sum_exprs, figures={}).add(
        store, increments
    )


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Maintain hourly touch counts, exact distinct users and time on site per channel, including late touches."""
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    events = EVENTS.stage(job.read("raw_events")).select(
        *aliased_columns(hour_start=hour_start("event_timestamp")),
        "channel",
        "user_id",
        "event_date",
        "session_duration_seconds",
    )
    publication = Publication(
        HOURLY_TRAFFIC,
        MARTS,
        "stream_hourly_traffic",
        "Touches and users per hour and channel",
    )
    return job.run(publication, events, _update_hourly_traffic)


def _preaggregate_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate touches by user and fixed time bucket before sorting, since a bucket never spans two visits.

    This leaves at most 48 partial visits per user per day, regardless of the user's event volume.
    """
    time_bucket = f"(hour(event_timestamp) * 60 + minute(event_timestamp)) div {VISIT_GAP_MINUTES}"
    grouped_events = events.groupBy(
        "user_id", *aliased_columns(day="date(event_timestamp)", slot=time_bucket)
    )
    agg_exprs = aliased_columns(
        entry=f"min({_TOUCH_STRUCT_SQL})",
        visit_end="max(event_timestamp)",
        touches="count(*)",
    )
    return grouped_events.agg(*agg_exprs).drop("day", "slot")


def _sessionize_visits(partial_visits: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("entry.event_timestamp")
    gap = col("entry.event_timestamp") - F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "starts_visit", gap > expr(f"INTERVAL '{VISIT_GAP_MINUTES}' MINUTE")
        )
        .withColumn("visit_no", count_if("starts_visit").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            *aliased_columns(
                entry="min(entry)", visit_end="max(visit_end)", touches="sum(touches)"
            )
        )
        .drop("visit_no")
    )


def _merge_visits(store: Store, events: DataFrame) -> None:
    """Merge new touches into stored visits, rewriting only visits within the inactivity gap of a new touch.

    Visits are partitioned by end date, so the lookup is pruned to four daily partitions. The few visits that span
    more than two dates have a null partition value and are always read.
    """
    partition_expr = (
        "if(datediff(date(visit_end), date(visit_start)) <= 1, date(visit_end), NULL)"
    )
    store.lay_out(VISITS, TableLayout.by_date(partition_expr, "user_id"))
    partial_visits = _preaggregate_visits(events)
    affected_visits = None
    if VISITS in store:
        partial_visits = materialize(partial_visits, "pieces")
        gap = f"INTERVAL '{VISIT_GAP_MINUTES}' MINUTE"
        search_ranges = partial_visits.select(
            "user_id",
            *aliased_columns(
                since=f"entry.event_timestamp - {gap}", until=f"visit_end + {gap}"
            ),
        )
        partition_dates = search_ranges.selectExpr(
            "explode(sequence(date(since), date(until) + 1)) AS visit_start"
        )
        overlaps = expr("visit_start <= until AND visit_end >= since")
        pruning_keys = partition_dates.withColumn("visit_end", col("visit_start"))
        affected_visits = store.write(
            "joined_visits",
            store.matching(
                VISITS, search_ranges, "user_id", condition=overlaps, near=pruning_keys
            ),
        )
        partial_visits = partial_visits.union(affected_visits.rows.drop("visit_start"))
    visits = _sessionize_visits(partial_visits).withColumn(
        "visit_start", col("entry.event_timestamp")
    )
    store.upsert(VISITS, visits, ["user_id", "visit_start"], replacing=affected_visits)


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Sessionize each user's touches with a 30-minute inactivity gap. A late touch can merge two visits."""
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    events = EVENTS.stage(job.read("raw_events")).select(
        "user_id", *get_event_sort_columns("campaign")
    )
    entry_columns = (
        "entry.channel AS entry_channel",
        "entry.campaign AS entry_campaign",
    )
    columns = ("user_id", "visit_start", "visit_end", "touches", *entry_columns)
    publication = Publication(
        VISITS,
        MARTS,
        "stream_visits",
        "Each user's touches merged into visits",
        columns,
    )
    return job.run(publication, events, _merge_visits)


def stream_journey_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Maintain each user's first, last and last paid touch by event time, so orders can be attributed on arrival.

    This is a streaming aggregation with one small state row per user. Each batch upserts only the users it contains.
    """
    job = StreamJob(spark, data_dir, store_dir, pace, warehouse)
    agg_exprs = aliased_columns(
        touches="count(*)",
        opening=f"min({_TOUCH_STRUCT_SQL})",
        latest=f"max({_TOUCH_STRUCT_SQL})",
        paid=f"max({_TOUCH_STRUCT_SQL}) FILTER (WHERE channel IN ({string_literals_sql(*PAID_CHANNELS)}))",
    )
    columns = aliased_columns(
        first_seen="opening.event_timestamp",
        first_channel="opening.channel",
        last_seen="latest.event_timestamp",
        last_channel="latest.channel",
        last_paid_at="paid.event_timestamp",
        last_paid_channel="paid.channel",
        last_paid_campaign="paid.campaign",
    )
    journey_state = (
        EVENTS.stage(job.read("raw_events"))
        .groupBy("user_id")
        .agg(*agg_exprs)
        .select("user_id", "touches", *columns)
    )
    publication = Publication(
        JOURNEY_STATE,
        MARTS,
        "stream_journey_state",
        "Each user's first, last and last paid touch",
    )
    return job.run(
        publication,
        journey_state,
        lambda store, batch: store.upsert(JOURNEY_STATE, batch, ["user_id"]),
        "update",
    )
