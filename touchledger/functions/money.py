"""Rounding and summing of dollar amounts, passed as column names or SQL strings.

Amounts are doubles. To make totals exact and independent of row order, they are scaled to whole numbers before
summing but still stored as doubles. These sums are exact below 2**53 scaled units. Larger sums lose precision
instead of failing the job with a decimal or integer overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import expr


def round_cents_sql(amount: str) -> str:
    """Build SQL that rounds to 8 decimal places and then to 2, with ties rounded away from zero.

    The first step removes floating-point error, so 129.575 rounds up however it was computed. ``round`` converts
    every value to a string, so amounts below 1e6 in magnitude use an arithmetic fast path for the same two steps.
    Adding zero normalises negative zero.
    """
    fast_path_sql = (
        f"signum({amount}) * floor((rint(abs({amount}) * 1e8) + 5e5) / 1e6) / 100 + 0D"
    )
    return f"if(abs({amount}) < 1e6, {fast_path_sql}, round(round({amount}, 8), 2))"


def round_cents(amount: str) -> Column:
    """Round the amount to the nearest cent; see :func:`round_cents_sql`."""
    return expr(round_cents_sql(amount))


def rounded_ratio_sql(numerator: str, denominator: str, per: int = 1) -> str:
    """Build SQL for ``numerator / denominator * per`` rounded to cents; null unless the denominator is positive."""
    return f"if({denominator} > 0, {round_cents_sql(f'({numerator}) / ({denominator}) * {per}')}, NULL)"


def rounded_ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return the ratio rounded to cents; see :func:`rounded_ratio_sql`."""
    return expr(rounded_ratio_sql(numerator, denominator, per))


def cents_sum(amount: str) -> Column:
    """Return the exact sum of amounts already rounded to cents, such as attributed revenue; 0 for empty input."""
    return expr(f"coalesce(sum(rint(({amount}) * 100)), 0) / 100")


def _split_sum_sql(amount: str) -> tuple[str, str]:
    scaled_amount = f"rint(({amount}) * 1e4)"
    return f"sum({scaled_amount})", f"sum(({amount}) - {scaled_amount} / 1e4)"


def money_sum(amount: str, if_empty: str = "0") -> Column:
    """Sum amounts, returning ``if_empty`` for empty input. Exact for amounts with up to four decimal places."""
    scaled_sum, remainder_sum = _split_sum_sql(amount)
    return expr(f"coalesce({scaled_sum} / 1e4 + {remainder_sum}, {if_empty})")


def money_sum_over(amount: str, window: WindowSpec) -> Column:
    """Compute :func:`money_sum` over a window frame, returning null for an empty frame."""
    scaled_sum, remainder_sum = (
        expr(sum_sql).over(window) for sum_sql in _split_sum_sql(amount)
    )
    return scaled_sum / 1e4 + remainder_sum
