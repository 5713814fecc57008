"""Skew-resistant operators match native Spark or brute-force results and distribute heavy keys across partitions."""

from __future__ import annotations

from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    sort_array,
    spark_partition_id,
)

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    timestamp_at,
    order,
    collect_sorted,
    settings,
    make_touch,
    write_data_dir,
)
from touchledger.journeys.paths import make_pattern_preserving_pruner
from touchledger.models.lineage import Models
from touchledger.operators import bloom
from touchledger.operators.absorption import compute_absorption_probabilities
from touchledger.operators.components import connected_components
from touchledger.operators.groups import (
    GroupedRows,
    group_size,
    position,
    lag_value,
    running_max,
    running_sum,
    total,
)
from touchledger.operators.sequences import collect_sequences, without_runs
from touchledger.operators.skew import (
    find_heavy_keys,
    join_on,
    lookup_join,
    salted_join,
)
from touchledger.sources.tables import create_local_df

# Prevent Spark from coalescing the tiny shuffle partitions and files used in these tests.
NO_COALESCE_CONF = {
    **LARGE_SCALE_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "8",
}


@pytest.fixture
def skewed(spark):
    """Yield 900 rows: a third with the key 'hot', a third with a null key, and the rest across 100 light keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS key"
    with settings(spark, NO_COALESCE_CONF):
        yield spark.range(900, numPartitions=8).selectExpr(
            key_expr, "id * 7 % 900 AS time", "pmod(hash(id), 4) AS value"
        )


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_heavy_keys_including_null(skewed):
    heavy_keys = find_heavy_keys(skewed, "key")
    assert collect_sorted(
        heavy_keys.heavy_rows(skewed).groupBy("key").count(), "key", "count"
    ) == [(None, 300), ("hot", 300)]
    assert heavy_keys.light_rows(skewed).count() == 300
    assert heavy_keys.is_complete


def test_sliced_windows_match_native_windows(spark, skewed):
    windowed = GroupedRows.of(skewed, "key").windowed(
        ["time"],
        place=position(),
        size=group_size(),
        whole=total("value"),
        so_far=running_sum("value"),
        latest=running_max("if(value = 0, time, NULL)"),
        before=lag_value("value"),
    )
    expected_sql = """
        SELECT *, bigint(row_number() OVER w) place, count(*) OVER (PARTITION BY key) size,
            sum(value) OVER (PARTITION BY key) whole, sum(value) OVER w so_far,
            max(if(value = 0, time, NULL)) OVER w latest, lag(value) OVER w before
        FROM {rows} WINDOW w AS (PARTITION BY key ORDER BY time)"""
    assert_same_rows(windowed.rows(), spark.sql(expected_sql, rows=skewed))


def test_duplicate_rows_are_numbered_across_partitions(skewed):
    duplicates_df = skewed.selectExpr("'hot' AS key", "0 AS time")
    numbered_df = (
        GroupedRows.of(duplicates_df, "key").windowed(["time"], place=position()).rows()
    )
    assert collect_sorted(numbered_df, "place") == list(zip(range(1, 901)))
    assert max_partition_rows(numbered_df) < 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    right_df = skewed.where("time < 60").selectExpr("key", "time * 9 AS until")
    condition = expr("time <= until")
    heavy_keys = find_heavy_keys(skewed, "key", partners=right_df)
    assert heavy_keys.has_many_partners
    salted_df = salted_join(skewed, right_df, heavy_keys, how, condition)
    assert_same_rows(salted_df, join_on(skewed, right_df, ["key"], how, condition))


def test_lookup_join_with_large_table_distributes_heavy_key(spark, skewed):
    hot_key_df = skewed.where("key = 'hot'")
    matched_df = lookup_join(
        hot_key_df,
        create_local_df(spark, [("hot",), ("cold",)], "key string"),
        ["key"],
        "left_semi",
    )
    assert matched_df.count() == 300
    assert max_partition_rows(matched_df) <= 150


@pytest.mark.parametrize(
    "keys", [3, 20], ids=["few heavy keys", "more heavy keys than tasks"]
)
def test_sequences_are_complete_and_ordered(skewed, keys):
    df = skewed.withColumn("key", col("time") % keys)
    groups = GroupedRows.of(df, "key")
    assert groups.are_light_keys_small == (keys == 3)
    expected = {
        key: [value for value, _ in groupby(row[2] for row in group_rows)]
        for key, group_rows in groupby(
            collect_sorted(df, "key", "time", "value"), lambda row: row[0]
        )
    }
    assert (
        dict(collect_sequences(groups, ["time"], "value", without_runs).collect())
        == expected
    )


def test_pruning_preserves_journey_patterns(spark):
    rng = Random(3)
    journeys = [
        rng.choices(range(4), weights=(30, 8, 2, 1), k=length) for length in range(45)
    ]
    df = create_local_df(spark, zip(journeys), "steps array<int>").select(
        "steps", make_pattern_preserving_pruner(3)(col("steps"))
    )
    for steps, pruned_steps in df.collect():
        assert all(
            set(combinations(pruned_steps, length)) == set(combinations(steps, length))
            for length in (1, 2, 3)
        )
        assert len(pruned_steps) < 30


@pytest.mark.usefixtures("either_size")
def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 300)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "one int, other int")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted(members_df, "nodes") == [
        (list(range(100)),),
        (list(range(200, 300)),),
        ([400, 401],),
    ]


@pytest.mark.usefixtures("either_size")
def test_absorption_probabilities_match_linear_system_solution(spark):
    rng = np.random.default_rng(4)
    transitions = rng.integers(0, 3, (12, 12))
    absorbed = rng.integers(0, 3, 12)
    # The last two states only transition within their pair or exit the chain. The first has a dominant self-loop.
    transitions[-2:, :-2], absorbed[-2:], transitions[0, 0] = 0, 0, 10**6
    visits = transitions.sum(axis=1) + absorbed + 1
    edges = [
        (*endpoints, count) for endpoints, count in np.ndenumerate(transitions) if count
    ]
    result_df = compute_absorption_probabilities(
        create_local_df(
            spark,
            zip(range(12), visits, absorbed),
            "state bigint, visits bigint, absorbed bigint",
        ),
        create_local_df(spark, edges, "origin bigint, target bigint, moves bigint"),
    )
    probabilities = [
        probability
        for _, probability in collect_sorted(result_df, "state", "probability")
    ]
    assert probabilities == pytest.approx(
        np.linalg.solve(np.diag(visits) - transitions, absorbed), abs=1e-10
    )
    assert probabilities[-2:] == [0.0, 0.0]


def test_absorption_solves_long_chain_ending_in_cycle(spark):
    # Of each state's 5,000 visits, 4,998 transition to the next state, 0 or 1 are absorbed, and the rest drop out.
    num_states = 5000
    absorbed = np.arange(num_states) % 3 // 2
    next_states = [*range(1, num_states), num_states - 7]
    result_df = compute_absorption_probabilities(
        create_local_df(
            spark,
            zip(range(num_states), [5000] * num_states, absorbed),
            "state bigint, visits bigint, absorbed bigint",
        ),
        create_local_df(
            spark,
            zip(range(num_states), next_states, [4998] * num_states),
            "origin bigint, target bigint, moves bigint",
        ),
    )
    cycle_probabilities = np.linalg.solve(
        5000 * np.eye(7) - 4998 * np.roll(np.eye(7), 1, axis=1), absorbed[-7:]
    )
    expected = list(cycle_probabilities[::-1])
    for absorbed_count in absorbed[-8::-1]:
        expected.append((absorbed_count + 4998 * expected[-1]) / 5000)
    probabilities = [
        probability
        for _, probability in collect_sorted(result_df, "state", "probability")
    ]
    assert probabilities == pytest.approx(expected[::-1], abs=1e-10)


def test_detects_heavy_users_by_touch_order_join_size(spark, tmp_path):
    events = [
        make_touch("busy", timestamp_at(seconds=second)) for second in range(20_000)
    ] + [make_touch("calm", timestamp_at(0))]
    orders = [
        order("busy", timestamp_at(seconds=second * 5)) for second in range(200)
    ] + [order("calm", timestamp_at(1))]
    models = Models.from_folder(
        spark, write_data_dir(tmp_path, {"raw_events": events, "conversions": orders})
    )
    assert (
        collect_sorted(
            models.heavy_users.heavy_rows(models.conversions).distinct(), "user_id"
        )
        == [("busy",)] * 200
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert max_partition_rows(models.touchpoints) < models.touchpoints.count() / 3


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "_FILTER_WORDS", words)
    probe_df = spark.range(5000).selectExpr("nullif(string(id), '0') AS key")
    build_df = probe_df.where("key IS NULL OR key LIKE '%7'")
    filtered_df = bloom.apply_bloom_filter(probe_df, build_df, ["key"])
    assert build_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() == (5000 if words == 1 else 501)
