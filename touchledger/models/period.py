"""Detect the date range the log covers. Unset or incorrect clocks can produce outlier rows years outside it."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchledger.functions.clock import split_on_gaps
from touchledger.functions.columns import aliased_columns

# A day is busy if its row count is at least the daily mean divided by this value.
_BUSY_DAY_DIVISOR = 20


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @property
    def sql_range(self) -> str:
        """The range formatted as the bounds of a SQL ``BETWEEN`` predicate."""
        return f"DATE '{self.first}' AND DATE '{self.last}'"


def detect_tracked_period(events: DataFrame, conversions: DataFrame) -> Period:
    """Return the date cluster with the most touches and orders, up to its last busy day. Collects one count per day."""
    dates = events.select("event_date").union(conversions.select("conversion_date"))
    daily_counts = dict(
        dates.groupBy(*aliased_columns(day="unix_date(event_date)")).count().collect()
    )
    if not daily_counts:
        return Period(date.min, date.min)
    total, cluster = max(
        (sum(map(daily_counts.get, cluster)), cluster)
        for cluster in split_on_gaps(daily_counts)
    )
    last_busy_day = max(
        day
        for day in cluster
        if daily_counts[day] * _BUSY_DAY_DIVISOR * len(cluster) >= total
    )
    return Period(
        *(date(1970, 1, 1) + timedelta(day) for day in (cluster[0], last_busy_day))
    )
