"""Conversion journeys: each touchpoint joined to the orders it precedes, numbered per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchledger.functions.columns import aliased_columns, struct_sql
from touchledger.operators.bloom import apply_bloom_filter
from touchledger.operators.groups import (
    GroupedRows,
    WindowMeasure,
    group_size,
    position,
)
from touchledger.operators.skew import HeavyKeys, find_heavy_keys, join_on, salted_join
from touchledger.sources.tables import is_small

# Journeys are sorted by timestamp. The other columns are tie-breakers that keep reruns deterministic.
EVENT_SORT_COLUMNS = (
    "event_timestamp",
    "session_id",
    "channel",
    "campaign",
    "device",
    "page_visited",
    "session_duration_seconds",
)
LAST_EVENT_SORT_COLUMN = EVENT_SORT_COLUMNS[-1]
# A user's first order is the earliest one, with ties broken by the lowest order value.
CONVERSION_SORT_COLUMNS = ("conversion_timestamp", "order_value")
ORDER_COLUMNS = ("conversion_timestamp", "conversion_date", "order_value")

POSITION_COLUMNS = (
    "touchpoint_position",
    "total_touchpoints",
    "is_first_touch",
    "is_last_touch",
    "touchpoint_type",
)
TOUCHPOINT_COLUMNS = (
    "session_id",
    "user_id",
    "event_timestamp",
    "event_date",
    "channel",
    "campaign",
    "device",
    "page_visited",
    "session_duration_seconds",
    *ORDER_COLUMNS,
    *POSITION_COLUMNS,
)

PRECEDES_ORDER = "event_timestamp <= conversion_timestamp"


def get_event_sort_columns(last_column: str) -> tuple[str, ...]:
    """Return ``EVENT_SORT_COLUMNS`` up to and including ``last_column``, the last one the caller needs.

    Events that tie on this prefix are interchangeable to the caller, so the remaining columns, especially long
    page URLs, do not need to be scanned, shuffled or compared.
    """
    return EVENT_SORT_COLUMNS[: EVENT_SORT_COLUMNS.index(last_column) + 1]


def get_pair_sort_columns(last_column: str) -> tuple[str, ...]:
    """Return the sort columns for touchpoint-order pairs: event columns first, then conversion columns."""
    return (*get_event_sort_columns(last_column), *CONVERSION_SORT_COLUMNS)


def prune_event_columns(events: GroupedRows, last_column: str) -> GroupedRows:
    """Drop the event sort columns that come after ``last_column``."""
    unused_columns = EVENT_SORT_COLUMNS[len(get_event_sort_columns(last_column)) :]
    return events.transform(lambda df: df.drop(*unused_columns))


def heavy_users(events: DataFrame, conversions: DataFrame | None = None) -> HeavyKeys:
    """Find users with too many touchpoints or orders for a single task."""
    orders = None if conversions is None else conversions.where("user_id IS NOT NULL")
    return find_heavy_keys(
        events.where("user_id IS NOT NULL"), "user_id", partners=orders
    )


def join_touches_to_orders(
    events: DataFrame, conversions: DataFrame, heavy_keys: HeavyKeys | None = None
) -> GroupedRows:
    """Join each staged event to the same user's orders placed at or after it, grouped by user.

    Events after an order cannot have caused it and are excluded. Users are expected to have one order. Multiple
    orders produce one pair per event and order, and all of a user's pairs form a single journey.
    """
    heavy_keys = heavy_users(events, conversions) if heavy_keys is None else heavy_keys
    events = events.drop("event_hour", "event_dow")
    return GroupedRows.of_join(
        events, conversions, heavy_keys, condition=expr(PRECEDES_ORDER)
    )


def number_touches(
    pairs: GroupedRows,
    last_column: str = LAST_EVENT_SORT_COLUMN,
    **measures: WindowMeasure,
) -> GroupedRows:
    """Add the touchpoint position and type, journey length, first/last-touch flags and any extra ``measures``."""
    is_first = "touchpoint_position = 1"
    is_last = "touchpoint_position = total_touchpoints"
    return (
        prune_event_columns(pairs, last_column)
        .windowed(
            get_pair_sort_columns(last_column),
            touchpoint_position=position(),
            total_touchpoints=group_size(),
            **measures,
        )
        .with_columns(
            is_first_touch=is_first,
            is_last_touch=is_last,
            touchpoint_type=f"CASE WHEN {is_first} THEN 'first' WHEN {is_last} THEN 'last' ELSE 'middle' END",
        )
    )


def get_first_orders(conversions: DataFrame, *user_columns: str) -> DataFrame:
    """Return each user's first staged conversion, keeping ``user_columns``, which must be constant per user."""
    first_order_sql = f"min({struct_sql(*CONVERSION_SORT_COLUMNS, 'conversion_date')})"
    identified = conversions.where("user_id IS NOT NULL")
    group_keys = ("user_id", *user_columns)
    return (
        identified.groupBy(*group_keys)
        .agg(*aliased_columns(earliest=first_order_sql))
        .select(*group_keys, "earliest.*")
    )


def get_last_order_times(conversions: DataFrame) -> DataFrame:
    """Return each user's latest ``conversion_timestamp``."""
    return conversions.groupBy("user_id").agg(
        *aliased_columns(conversion_timestamp="max(conversion_timestamp)")
    )


def find_affected_users(
    new_events: DataFrame, changed_orders: DataFrame, all_orders: DataFrame
) -> DataFrame:
    """Find users with changed orders or a new event preceding an order. Most new events affect no journey."""
    first_event_times = new_events.groupBy("user_id").agg(
        *aliased_columns(event_timestamp="min(event_timestamp)")
    )
    if not is_small(all_orders):
        all_orders = apply_bloom_filter(all_orders, new_events, ["user_id"])
    buyers = join_on(
        first_event_times,
        get_last_order_times(all_orders),
        ["user_id"],
        "left_semi",
        expr(PRECEDES_ORDER),
    )
    return buyers.select("user_id").union(changed_orders.select("user_id")).distinct()


def get_first_event_per_session(
    events: DataFrame, last_column: str, *user_columns: str
) -> DataFrame:
    """Return the first event per user and session, with the columns from :func:`get_event_sort_columns`.

    ``user_columns`` lists additional columns to keep, which must be constant per user.
    """
    event_struct = struct_sql(
        *[name for name in get_event_sort_columns(last_column) if name != "session_id"],
        "event_date",
    )
    group_keys = ("user_id", "session_id", *user_columns)
    first_events = events.groupBy(*group_keys).agg(
        *aliased_columns(opening=f"min({event_struct})")
    )
    return first_events.select(*group_keys, "opening.*")


def flag_events(
    events: DataFrame, conversions: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Left join staged events to the orders they precede; ``is_converted_user`` is false for unmatched events."""
    precedes_order = expr(PRECEDES_ORDER)
    if heavy_keys.has_many_partners:
        # An outer join cannot split a user's orders across salt buckets, so find unmatched events separately.
        pairs = salted_join(events, conversions, heavy_keys, "inner", precedes_order)
        unmatched = salted_join(
            events,
            get_last_order_times(conversions),
            heavy_keys,
            "left_anti",
            precedes_order,
        )
        flagged = pairs.unionByName(unmatched, allowMissingColumns=True)
    else:
        flagged = salted_join(events, conversions, heavy_keys, "left", precedes_order)
    return flagged.withColumn(
        "is_converted_user", expr("conversion_timestamp IS NOT NULL")
    )
