"""Compute each touch's weight and revenue under all five attribution models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from touchledger.functions import weights
from touchledger.functions.columns import aliased_columns, stack_rows, struct_sql
from touchledger.functions.money import cents_sum, round_cents
from touchledger.functions.weights import (
    ATTRIBUTION_MODELS,
    REVENUE_COLUMNS,
    WEIGHT_COLUMNS,
    attribution_weight,
)
from touchledger.models.touchpoints import (
    LAST_EVENT_SORT_COLUMN,
    get_event_sort_columns,
    number_touches,
    get_pair_sort_columns,
)
from touchledger.operators.groups import GroupedRows, total


def revenue_sum_exprs() -> dict[str, Column]:
    """Return an exact sum expression for each ``revenue_*`` column, keyed by column name."""
    return {name: cents_sum(name) for name in REVENUE_COLUMNS}


def _add_credit_columns(journeys: GroupedRows) -> GroupedRows:
    """Add ``weight_*`` and ``revenue_*``. Revenues are rounded independently; remainders are not redistributed."""
    weight_exprs = {
        f"weight_{model}": attribution_weight(model) for model in ATTRIBUTION_MODELS
    }
    weight_exprs["weight_time_decay"] = weights.normalise_weight(
        "weight_time_decay_raw", "decay_total"
    )
    revenue_exprs = {
        f"revenue_{model}": round_cents(f"order_value * weight_{model}")
        for model in ATTRIBUTION_MODELS
    }
    return journeys.with_columns(**weight_exprs).with_columns(**revenue_exprs)


def _number_pairs(pairs: GroupedRows, through: str) -> GroupedRows:
    with_decay = pairs.with_columns(weight_time_decay_raw=weights.time_decay())
    return number_touches(
        with_decay, through, decay_total=total("weight_time_decay_raw")
    )


def attribute_pairs(pairs: GroupedRows) -> GroupedRows:
    """Add positions and attribution credit to touch-order pairs using a single window."""
    return _add_credit_columns(_number_pairs(pairs, LAST_EVENT_SORT_COLUMN))


def attribute_journeys(journeys: GroupedRows) -> GroupedRows:
    """Add attribution credit to the rows of a materialized journey table."""
    with_decay = journeys.with_columns(weight_time_decay_raw=weights.time_decay())
    return _add_credit_columns(
        with_decay.with_totals(decay_total="sum(weight_time_decay_raw)")
    )


def _aggregate_heavy_journeys(
    pairs: DataFrame, keys: Sequence[str], through: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count each heavy journey's ``touches`` by ``group_cols`` and position (first, middle or last).

    No model distinguishes middle positions, so those touches all get position 2, and the first and last are found
    with min and max. Spark partially aggregates these groups before the shuffle, and no journey needs to be sorted.
    """
    sort_key = struct_sql(*get_pair_sort_columns(through))
    group_aggs = aliased_columns(
        size="count(*)", earliest=f"min({sort_key})", latest=f"max({sort_key})"
    )
    touch_groups = pairs.groupBy(*group_cols, *keys).agg(
        *group_aggs, *aliased_columns(weight_time_decay_raw=weights.time_decay())
    )
    journey_aggs = aliased_columns(
        total_touchpoints="sum(size)",
        decay_total="sum(size * weight_time_decay_raw)",
        opening="min(earliest)",
        closing="max(latest)",
    )
    # Safe to broadcast: one row per heavy journey, and the number of heavy journeys is bounded.
    journey_totals = broadcast(touch_groups.groupBy(*keys).agg(*journey_aggs))
    first_count = "bigint(earliest = opening)"
    last_count = "bigint(latest = closing AND total_touchpoints > 1)"
    position_rows = [
        {"touchpoint_position": "1L", "touches": first_count},
        {
            "touchpoint_position": "2L",
            "touches": f"size - {first_count} - {last_count}",
        },
        {"touchpoint_position": "total_touchpoints", "touches": last_count},
    ]
    return (
        touch_groups.join(journey_totals, list(keys))
        .select("*", stack_rows(position_rows))
        .where("touches > 0")
    )


def build_credit_ledger(
    pairs: GroupedRows, through: str, *extra_cols: str
) -> GroupedRows:
    """Return pre-aggregated credit, valid only for summing. Each row holds the total credit of ``touches`` touches.

    Rows keep the event and conversion dates, ``order_value``, the channel and campaign (up to ``through``), and
    ``extra_cols``, which must be functionally dependent on the user and the event columns up to ``through``.
    """
    light_pairs = _number_pairs(replace(pairs, heavy=None), through).with_columns(
        touches="1L"
    )
    if pairs.heavy is None:
        return _add_credit_columns(light_pairs)
    campaign_cols = [
        name
        for name in ("channel", "campaign")
        if name in get_event_sort_columns(through)
    ]
    group_cols = (
        "event_date",
        *campaign_cols,
        *extra_cols,
        "conversion_date",
        "order_value",
    )
    passthrough_cols = (
        *pairs.keys,
        *group_cols,
        "touchpoint_position",
        "total_touchpoints",
        "touches",
    )

    def scale_by_touch_count(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *passthrough_cols,
            *[
                f"{metric} * touches AS {metric}"
                for metric in (*WEIGHT_COLUMNS, *REVENUE_COLUMNS)
            ],
        )

    return _add_credit_columns(
        replace(
            light_pairs,
            heavy=_aggregate_heavy_journeys(
                pairs.heavy, pairs.keys, through, group_cols
            ),
        )
    ).transform(scale_by_touch_count)
