"""Touchpoint weights (each touch's share of an order) for the rule-based attribution models.

The expressions read these columns of the journey table: ``touchpoint_position``, ``total_touchpoints``,
``event_date`` and ``conversion_date``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from touchledger.functions.columns import string_literals_sql, stack_rows

HALF_LIFE_DAYS = 7
# U-shaped model shares for the first touch, all middle touches combined, and the last touch.
U_SHAPE = (0.4, 0.2, 0.4)
# Touch age is measured in calendar days, not 24-hour periods.
DAYS_TO_ORDER = "datediff(conversion_date, event_date)"


def first_touch() -> Column:
    """Assign all credit to the first touch of the journey."""
    return expr("double(touchpoint_position = 1)")


def last_touch() -> Column:
    """Assign all credit to the last touch of the journey."""
    return expr("double(touchpoint_position = total_touchpoints)")


def linear() -> Column:
    """Split credit equally across all touches."""
    return expr("1D / total_touchpoints")


def time_decay(half_life_days: float | str = HALF_LIFE_DAYS) -> Column:
    """Return a raw weight that halves every ``half_life_days`` before the order; see :func:`normalise_weight`."""
    return expr(f"pow(2, -{DAYS_TO_ORDER} / double({half_life_days}))")


def u_shaped(
    shares: tuple[float, float, float] = U_SHAPE, renormalize: bool = False
) -> Column:
    """Assign fixed shares to the first and last touches, and split the middle share equally across the rest.

    A two-touch journey has no middle touches, so the middle share is left unattributed unless ``renormalize``
    redistributes it to the first and last touches in proportion to their shares.
    """
    first_share, middle_share, last_share = shares
    two_touch_divisor = first_share + last_share if renormalize else 1.0
    endpoint_share = f"if(touchpoint_position = 1, {first_share}D, {last_share}D)"
    is_middle = "touchpoint_position NOT IN (1, total_touchpoints)"
    return expr(
        f"CASE total_touchpoints WHEN 1 THEN 1D WHEN 2 THEN {endpoint_share} / {two_touch_divisor}D"
        f" ELSE if({is_middle}, {middle_share}D / (total_touchpoints - 2), {endpoint_share}) END"
    )


def normalise_weight(weight: str, journey_total: str) -> Column:
    """Divide a raw weight by its journey's total, returning 0 if the total has underflowed to 0."""
    return expr(f"coalesce(try_divide({weight}, {journey_total}), 0D)")


# A rule may check whether a touch is first or last, but must not depend on the position of a middle touch: the middle
# touches of heavy users are pre-aggregated before attribution.
ATTRIBUTION_RULES: dict[str, Callable[[], Column]] = {
    "first_touch": first_touch,
    "last_touch": last_touch,
    "linear": linear,
    "time_decay": time_decay,
    "u_shaped": u_shaped,
}
ATTRIBUTION_MODELS = tuple(ATTRIBUTION_RULES)
WEIGHT_COLUMNS = tuple(f"weight_{model}" for model in ATTRIBUTION_MODELS)
REVENUE_COLUMNS = tuple(f"revenue_{model}" for model in ATTRIBUTION_MODELS)


def attribution_weight(model: str) -> Column:
    """Return the weight for the named model (unnormalised for time decay), or null if no name matches exactly."""
    return (
        ATTRIBUTION_RULES[model]()
        if model in ATTRIBUTION_RULES
        else lit(None).cast("double")
    )


def unpivot_models(*measures: str) -> Column:
    """Unpivot per-model columns into one row per attribution model.

    ``unpivot_models("revenue")`` generates the columns ``model`` and ``revenue`` from ``revenue_linear`` and the
    other ``revenue_<model>`` columns.
    """
    return stack_rows(
        {
            "model": string_literals_sql(model),
            **{name: f"{name}_{model}" for name in measures},
        }
        for model in ATTRIBUTION_MODELS
    )
