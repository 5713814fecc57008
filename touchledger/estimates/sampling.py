"""User-level sampling and bootstrapping. Users are selected by a hash of their id, so reruns are deterministic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.columns import aliased_columns
from touchledger.functions.money import cents_sum, money_sum
from touchledger.models.credit import build_credit_ledger
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.touchpoints import join_touches_to_orders
from touchledger.sources.scratch import materialize

_HASH_RANGE = 1 << 32
_DRAWS_PER_BLOCK = 1 << 18
_BOOTSTRAP_SCHEMA = "channel string, replicate int, cents double, users double"


def sampled_attribution_estimate(
    spark: SparkSession, source: ModelSource, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate linear channel attribution from a ``share`` of the users, sampled before any shuffle."""
    if not 0 < share <= 1:
        raise ValueError("The share of users must be above 0 and at most 1.")
    models = Models.of(spark, source)
    is_sampled = f"pmod(xxhash64(user_id, {seed:d}), {_HASH_RANGE}) < {round(share * _HASH_RANGE)}"
    pairs = join_touches_to_orders(
        models.events.where(is_sampled), models.conversions.where(is_sampled)
    )
    buyers = build_credit_ledger(pairs, "channel").aggregated(
        "channel", revenue=cents_sum("revenue_linear")
    )
    agg_exprs = aliased_columns(
        sampled_users="count(*)", approx_revenue_linear=cents_sum("revenue") / share
    )
    return buyers.groupBy("channel").agg(*agg_exprs)


def _compute_bootstrap_sums(
    replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield one partition's partial sums of revenue (in cents) and users for each channel and replicate.

    A user's weight in each replicate is Poisson with mean 1. It is derived from a multiply-shift hash of the user,
    so all of the user's rows get the same weight regardless of which task processes them.
    """
    multipliers = np.random.default_rng(0).integers(
        0, 1 << 64, replicates, dtype=np.uint64
    ) | np.uint64(1)
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(float)
    block_size = max(_DRAWS_PER_BLOCK // replicates, 1)
    for batch in batches:
        for channel, channel_pdf in batch.groupby("channel", dropna=False):
            user_hashes = channel_pdf["user_hash"].to_numpy().view(np.uint64)
            amounts = channel_pdf[["cents", "users"]].to_numpy(float)
            sums = np.zeros((2, replicates))
            for start in range(0, len(channel_pdf), block_size):
                hashes = np.outer(
                    user_hashes[start : start + block_size], multipliers
                ) >> np.uint64(48)
                sums += (
                    amounts[start : start + block_size].T
                    @ weight_lookup[hashes.view(np.int64)]
                )
            key_columns = {
                "channel": None if pd.isna(channel) else channel,
                "replicate": np.arange(replicates),
            }
            yield pd.DataFrame({**key_columns, "cents": sums[0], "users": sums[1]})


def roas_confidence_intervals(
    spark: SparkSession, source: ModelSource, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a 95% confidence interval for each paid channel's linear ROAS by resampling buyers, with spend fixed.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006), which needs a single pass and no global list of buyers.
    Each replicate is scaled to the actual number of buyers.
    """
    models = Models.of(spark, source)
    # Each buyer has exactly one first touch, so `users` sums to the number of buyers.
    credits = models.ledger(through="channel").aggregated(
        "channel",
        cents="sum(rint(revenue_linear * 100))",
        users="count_if(touchpoint_position = 1)",
    )
    credits = materialize(
        credits.selectExpr(
            f"xxhash64(user_id, {seed:d}) user_hash", "channel", "cents", "users"
        )
    )
    bootstrap_stats = (
        credits.mapInPandas(
            partial(_compute_bootstrap_sums, replicates), _BOOTSTRAP_SCHEMA
        )
        .groupBy("channel", "replicate")
        .agg(*aliased_columns(cents="sum(cents)", users="sum(users)"))
        .selectExpr(
            "channel",
            "try_divide(cents, sum(users) OVER (PARTITION BY replicate)) AS cents_per_buyer",
        )
        .groupBy("channel")
        .agg(
            *aliased_columns(
                spread="stddev(cents_per_buyer)",
                limits="percentile(cents_per_buyer, array(0.025D, 0.975D))",
            )
        )
    )
    observed = credits.groupBy("channel").agg(
        *aliased_columns(credited_users="count_if(cents <> 0)", cents="sum(cents)")
    )
    spend = (
        models.spend.where("channel IS NOT NULL")
        .groupBy("channel")
        .agg(*aliased_columns(total_spend=money_sum("spend_usd")))
    )
    buyer_count = credits.selectExpr("coalesce(sum(users), 0)").first()[0]

    def build_roas_sql(cents_expr: str) -> str:
        return f"coalesce({cents_expr}, 0) / 100 / total_spend"

    metric_exprs = aliased_columns(
        credited_users="coalesce(credited_users, 0)",
        roas=build_roas_sql("cents"),
        std_error=build_roas_sql(f"spread * {buyer_count}"),
        roas_low=build_roas_sql(f"limits[0] * {buyer_count}"),
        roas_high=build_roas_sql(f"limits[1] * {buyer_count}"),
    )
    channels = spend.join(observed, "channel", "left").join(
        bootstrap_stats, "channel", "left"
    )
    return channels.select("channel", "total_spend", *metric_exprs)
