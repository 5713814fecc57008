"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``), passed as column names or SQL strings.

``date_trunc``, ``unix_timestamp`` and Python datetime literals convert through the session time zone, which shifts
values around daylight-saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# Longer gaps are treated as clock errors rather than periods of inactivity.
MAX_GAP_DAYS = 60


def split_on_gaps(days: Iterable[int]) -> list[list[int]]:
    """Sort day numbers and split them into segments at gaps longer than ``MAX_GAP_DAYS``."""
    segments: list[list[int]] = []
    for day in sorted(days):
        if not segments or day - segments[-1][-1] > MAX_GAP_DAYS:
            segments.append([])
        segments[-1].append(day)
    return segments


def timestamp(moment: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(str(moment)).cast("timestamp_ntz")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return expr(f"double(cast(({end}) - ({start}) AS decimal(18, 6))) / 3600")


def hour_start(moment: str) -> Column:
    """Truncate ``moment`` to the hour."""
    return expr(
        f"cast(date({moment}) AS timestamp_ntz) + make_dt_interval(0, hour({moment}))"
    )


def week_start(day: str) -> Column:
    """Return the Monday on or before ``day``."""
    return expr(f"trunc({day}, 'week')")


def month_start(day: str) -> Column:
    """Return the first day of the month containing ``day``."""
    return expr(f"trunc({day}, 'month')")
