"""Detect bots and shared devices, and measure their impact on attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchledger.functions.columns import aliased_columns, stack_rows
from touchledger.functions.money import cents_sum
from touchledger.functions.weights import (
    ATTRIBUTION_MODELS,
    REVENUE_COLUMNS,
    unpivot_models,
)
from touchledger.models.credit import build_credit_ledger
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.touchpoints import (
    ORDER_COLUMNS,
    PRECEDES_ORDER,
    get_first_orders,
    get_first_event_per_session,
    heavy_users,
)
from touchledger.operators.groups import GroupedRows, running_sum
from touchledger.operators.skew import lookup_join
from touchledger.session import run_concurrently
from touchledger.sources.scratch import materialize, materialize_if_large

BURST_MINUTES = 10
BURST_SESSIONS = 20
VOLUME_SESSIONS = 200


def detect_bot_users(
    sessions: GroupedRows,
    burst_sessions: int = BURST_SESSIONS,
    volume_sessions: int = VOLUME_SESSIONS,
) -> DataFrame:
    """Return users whose session count reaches the burst or volume threshold. Expects one row per session.

    Bursts are found with a sweep line: a session enters the sliding window (+1) ten minutes before its timestamp
    and leaves (-1) just after it. A running sum of these deltas counts every window without a self-join.
    """
    window_deltas = stack_rows(
        [
            {
                "moment": f"event_timestamp - INTERVAL '{BURST_MINUTES}' MINUTE",
                "change": 1,
            },
            {"moment": "event_timestamp", "change": -1},
        ]
    )
    peaks = (
        sessions.with_totals(sessions="count(*)")
        .where(f"sessions >= {min(burst_sessions, volume_sessions):d}")
        .transform(lambda df: df.select("user_id", "sessions", window_deltas))
        .windowed(("moment", "change"), still_inside=running_sum("change"))
        .where("change = -1")
        .aggregated(
            "sessions",
            peak="min(struct(-still_inside - 1 AS negated_sessions, moment))",
        )
        .selectExpr(
            "user_id",
            "sessions",
            "-peak.negated_sessions AS peak_sessions",
            "peak.moment AS peak_start",
        )
    )
    reason = f"if(peak_sessions >= {burst_sessions:d}, 'burst', if(sessions >= {volume_sessions:d}, 'volume', NULL))"
    return peaks.withColumn("reason", expr(reason)).where("reason IS NOT NULL")


def automated_traffic_users(
    spark: SparkSession,
    source: ModelSource,
    burst_sessions: int = BURST_SESSIONS,
    volume_sessions: int = VOLUME_SESSIONS,
) -> DataFrame:
    """Find bots and shared ids whose ten-minute session bursts or total session volume distort journeys."""
    events = Models.of(spark, source).events
    # Prefiltering on event count excludes nearly all users, which avoids shuffling their sessions.
    high_volume_users = (
        events.groupBy("user_id")
        .count()
        .where(f"count >= {min(burst_sessions, volume_sessions):d}")
    )
    candidate_users, skewed_users = run_concurrently(
        spark,
        lambda: materialize(high_volume_users.select("user_id")),
        lambda: heavy_users(events),
    )
    sessions = (
        lookup_join(events, candidate_users, ["user_id"], "left_semi")
        .groupBy("user_id", "session_id")
        .agg(*aliased_columns(event_timestamp="min(event_timestamp)"))
    )
    return detect_bot_users(
        GroupedRows.split(materialize_if_large(sessions), skewed_users),
        burst_sessions,
        volume_sessions,
    )


def _build_clean_ledger(models: Models) -> GroupedRows:
    """Build the channel ledger from each session's first event and each user's first order, excluding bots."""
    buyer_events = GroupedRows.of_join(
        models.events, get_first_orders(models.conversions), models.heavy_users
    )
    first_events = buyer_events.transform(
        lambda df: get_first_event_per_session(df, "channel", *ORDER_COLUMNS)
    )
    # Apply the volume threshold first, so that no skewed user keys remain.
    low_volume_sessions = first_events.with_totals(volume="count(*)").where(
        f"volume < {VOLUME_SESSIONS}"
    )
    sessions = GroupedRows(
        ("user_id",), materialize(low_volume_sessions.rows(), "sessions")
    )
    burst_users = detect_bot_users(sessions).select("user_id")
    clean_sessions = sessions.transform(
        lambda df: df.join(burst_users, "user_id", "left_anti")
    )
    return build_credit_ledger(clean_sessions.where(PRECEDES_ORDER), "channel")


def cleaned_traffic_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compare channel attribution before and after removing duplicate rows and bot users."""
    models = Models.of(spark, source)
    ledgers = {
        "before": models.ledger(through="channel"),
        "after": _build_clean_ledger(models),
    }
    ledger_dfs, agg_exprs = [], {}
    for side, ledger in ledgers.items():
        ledger_dfs.append(
            ledger.rows().selectExpr(
                "channel", "touches", *REVENUE_COLUMNS, f"'{side}' AS side"
            )
        )
        agg_exprs[f"touches_{side}"] = f"sum(if(side = '{side}', touches, 0))"
        agg_exprs |= {
            f"revenue_{side}_{model}": cents_sum(
                f"if(side = '{side}', revenue_{model}, 0)"
            )
            for model in ATTRIBUTION_MODELS
        }
    channels = (
        DataFrame.union(*ledger_dfs)
        .groupBy("channel")
        .agg(*aliased_columns(**agg_exprs))
    )
    by_model = channels.select("*", unpivot_models("revenue_before", "revenue_after"))
    return by_model.select(
        "channel",
        "model",
        "touches_before",
        "touches_after",
        "revenue_before",
        "revenue_after",
    )
