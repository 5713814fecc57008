"""Connected components for graphs with long chains and very high-degree nodes.

Each iteration merges every node into its minimum-hash neighbour, which shrinks any graph by a constant fraction on
average (Bögeholz et al., "In-database connected component analysis", 2018). Once the remaining graph is small, it
is solved in a single task (Łącki et al., "Connected components at scale via local contractions", 2018).
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame

from touchledger.functions.columns import aliased_columns, stack_rows
from touchledger.operators.skew import find_heavy_keys, salted_join
from touchledger.session import SMALL_GRAPH_EDGES, get_size_limit
from touchledger.sources.scratch import materialize


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints, nodes = pd.factorize(pd.concat([edges["one"], edges["other"]]))
    parents = list(range(len(nodes)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in endpoints.reshape(2, -1).T.tolist():
        parents[find_root(src)] = find_root(dst)
    return pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[[find_root(node) for node in range(len(nodes))]],
        }
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("one", "other")
    neighbours = edges.select(
        stack_rows(
            {"node": node, "neighbour": neighbour}
            for node in endpoints
            for neighbour in endpoints
        )
    )
    return neighbours.groupBy("node").agg(
        *aliased_columns(component=f"min_by(neighbour, xxhash64({seed}, neighbour))")
    )


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    targets = merges.selectExpr(f"node AS {column}", "component AS merged_into")
    joined = salted_join(df, targets, find_heavy_keys(df, column), "left")
    return joined.selectExpr(
        *[
            f"coalesce(merged_into, {n}) AS {n}" if n == column else n
            for n in df.columns
        ]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by an edge (``one``, ``other``) with a representative node of its ``component``."""
    max_local_edges = get_size_limit(edges.sparkSession, SMALL_GRAPH_EDGES)
    node_type = edges.schema["one"].dataType.simpleString()
    contractions = []
    for seed in count():
        canonical_edges = edges.where("one <> other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        if edges.count() <= max_local_edges:
            break
        contractions.append(
            materialize(_find_min_hash_neighbours(edges, seed), "merges")
        )
        edges = _relabel_nodes(
            materialize(_relabel_nodes(edges, "one", contractions[-1]), "edges"),
            "other",
            contractions[-1],
        )

    components = edges.groupBy().applyInPandas(
        _union_find, f"node {node_type}, component {node_type}"
    )
    for merges in reversed(contractions):
        components = _relabel_nodes(
            merges, "component", materialize(components, "components")
        )
    return materialize(components, "components")
