"""Parameter sweeps for the rule-based models. Each sweep reads and joins the touches once for all parameter values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, try_divide

from touchledger.functions import weights
from touchledger.functions.columns import (
    aliased_columns,
    string_literals_sql,
    stack_rows,
)
from touchledger.functions.money import cents_sum, round_cents
from touchledger.models.credit import build_credit_ledger, revenue_sum_exprs
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.marts import CAMPAIGN_KEY


def lookback_window_attribution(
    spark: SparkSession,
    source: ModelSource,
    window_days: Sequence[int] = (1, 7, 30, 90),
) -> DataFrame:
    """Compute channel attribution under all five models for each lookback window, in days before the order."""
    explode_windows_sql = (
        f"explode(array({', '.join(f'{days:d}' for days in set(window_days))}))"
    )
    touches_in_window = (
        Models.of(spark, source)
        .pairs.with_columns(window_days=explode_windows_sql)
        .where(
            "conversion_timestamp - event_timestamp <= make_dt_interval(window_days)"
        )
    )
    # Treat each (user, lookback window) pair as a separate journey.
    journeys = replace(touches_in_window, keys=("user_id", "window_days"))
    buyers = build_credit_ledger(journeys, "channel").aggregated(
        "channel", touches="sum(touches)", **revenue_sum_exprs()
    )
    agg_exprs = aliased_columns(
        touches="sum(touches)", converted_users="count(*)", **revenue_sum_exprs()
    )
    return buyers.groupBy("window_days", "channel").agg(*agg_exprs)


def half_life_sweep(
    spark: SparkSession,
    source: ModelSource,
    half_lives: Sequence[int] = (1, 3, 7, 14, 30),
) -> DataFrame:
    """Compute time-decay revenue and revenue share per campaign for each half-life."""
    if min(half_lives) <= 0:
        raise ValueError("Half-lives must be above zero.")
    raw_weights = {days: weights.time_decay(days) for days in half_lives}
    touches = (
        Models.of(spark, source)
        .pairs.with_totals(
            **{f"total_{days}": F.sum(weight) for days, weight in raw_weights.items()}
        )
        .rows()
        .withColumns({f"raw_{days}": weight for days, weight in raw_weights.items()})
    )
    unpivot_expr = stack_rows(
        {"half_life_days": days, "raw": f"raw_{days}", "total": f"total_{days}"}
        for days in raw_weights
    )
    campaigns = (
        touches.select(*CAMPAIGN_KEY, "order_value", unpivot_expr)
        .withColumn("weight", weights.normalise_weight("raw", "total"))
        .withColumn("credit", round_cents("order_value * weight"))
        .groupBy("half_life_days", *CAMPAIGN_KEY)
        .agg(*aliased_columns(revenue=cents_sum("credit")))
    )
    # Small enough to broadcast: one row per half-life.
    totals = broadcast(
        campaigns.groupBy("half_life_days").agg(
            *aliased_columns(all_revenue=cents_sum("revenue"))
        )
    )
    share = try_divide("revenue", "all_revenue")
    return (
        campaigns.join(totals, "half_life_days")
        .withColumn("revenue_share", share)
        .drop("all_revenue")
    )


def _parse_split(split: str) -> tuple[float, float, float]:
    percents = [float(percent) for percent in split.split("/")]
    if (
        len(percents) != 3
        or min(percents) < 0
        or abs(sum(percents) - 100) > 1e-9
        or percents[1] == 100
    ):
        raise ValueError(
            f"{split!r} is not first/middle/last percent that add up to 100 and credit an end."
        )
    return percents[0] / 100, percents[1] / 100, percents[2] / 100


def position_split_sweep(
    spark: SparkSession,
    source: ModelSource,
    splits: Sequence[str] = ("40/20/40", "30/40/30", "60/20/20", "20/20/60"),
) -> DataFrame:
    """Compute U-shaped channel attribution for each first/middle/last split, renormalising two-touch journeys."""
    split_columns = {split: f"split_{index}" for index, split in enumerate(splits)}
    weight_exprs = {
        name: weights.u_shaped(_parse_split(split), renormalize=True)
        for split, name in split_columns.items()
    }
    unpivot_expr = stack_rows(
        {"split_name": string_literals_sql(split), "weight": name}
        for split, name in split_columns.items()
    )
    return (
        Models.of(spark, source)
        .ledger(through="channel")
        .rows()
        .withColumns(weight_exprs)
        .select("channel", "order_value", "touches", unpivot_expr)
        .groupBy("split_name", "channel")
        .agg(
            *aliased_columns(
                credited_conversions="sum(touches * weight)",
                revenue="sum(touches * weight * order_value)",
            )
        )
    )
