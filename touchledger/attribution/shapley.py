"""Shapley value attribution, treating channels as players in a cooperative game to convert users."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.names import CHANNEL_GROUPS
from touchledger.models.lineage import Models, ModelSource
from touchledger.models.steps import aggregate_by_channel_set
from touchledger.sources.tables import create_local_df


def shapley_channel_attribution(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute each channel's marginal contribution to the conversion rate, averaged over all channel permutations.

    A coalition's value is the conversion rate of users who touched only channels within it. Spark aggregates users
    into at most 255 channel sets, and the exact Shapley values are computed on the driver.
    """
    channel_sets = aggregate_by_channel_set(Models.of(spark, source).profiles).collect()
    channel_bits = {group: 1 << index for index, group in enumerate(CHANNEL_GROUPS)}
    user_counts = {
        group: sum(row.users for row in channel_sets if row.channel_set & bit)
        for group, bit in channel_bits.items()
    }
    players = {group: bit for group, bit in channel_bits.items() if user_counts[group]}
    grand_coalition = sum(players.values())
    total_users = sum(row.users for row in channel_sets)

    def conversion_rate(coalition: int) -> float:
        subsets = [
            row for row in channel_sets if row.channel_set | coalition == coalition
        ]
        return (
            sum(row.converters for row in subsets) / sum(row.users for row in subsets)
            if subsets
            else 0.0
        )

    payoffs = {
        coalition: conversion_rate(coalition)
        for coalition in range(grand_coalition + 1)
        if not coalition & ~grand_coalition
    }

    def shapley_value(bit: int) -> float:
        marginal_gains = {
            coalition: payoffs[coalition | bit] - payoffs[coalition]
            for coalition in payoffs
            if not coalition & bit
        }
        return sum(
            gain / comb(len(players) - 1, coalition.bit_count())
            for coalition, gain in marginal_gains.items()
        ) / len(players)

    shapley_values = {group: shapley_value(bit) for group, bit in players.items()}
    rows = [
        (group, user_counts[group], value, value * total_users)
        for group, value in shapley_values.items()
    ]
    return create_local_df(
        spark,
        rows,
        "channel_group string, users bigint, shapley_value double, attributed_conversions double",
    )
