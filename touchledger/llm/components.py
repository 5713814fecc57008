"""Join-based connected components. No task has to hold the full graph or an entire component in memory."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from touchledger.llm.frames import checkpoint_to_parquet


def relabel_nodes(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their component labels. Unmatched nodes keep their own id."""
    for column in columns:
        labels = components.select(
            col("node").alias(column), col("component").alias("_label")
        )
        df = (
            df.join(labels, column, "left")
            .withColumn(column, coalesce("_label", column))
            .drop("_label")
        )
    return df


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("one") < hash_node("other"), col("one")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        explode(array("one", "other")).alias("node"), min_endpoint.alias("lesser")
    )
    return endpoints.groupBy("node").agg(
        min_by("lesser", hash_node("lesser")).alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``one``, ``other``) edge list with a representative node of its ``component``.

    Each iteration contracts every node into its minimum-hash neighbour, until no edges remain. The number of
    iterations is logarithmic in the length of the longest chain. Each hash seed is used for two consecutive
    iterations, which fully contracts any star graph.
    """
    merge_history = []
    for iteration in count():
        canonical_edges = edges.select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        edges = checkpoint_to_parquet(
            canonical_edges.where("one < other").distinct(), "links"
        )
        if edges.count() == 0:
            break
        merge_history.append(
            checkpoint_to_parquet(_find_min_neighbours(edges, iteration // 2), "merges")
        )
        edges = relabel_nodes(edges, merge_history[-1], "one", "other")

    components = (
        merge_history.pop() if merge_history else edges.toDF("node", "component")
    )
    for merges in reversed(merge_history):
        components = checkpoint_to_parquet(
            relabel_nodes(merges, components, "component"), "components"
        )
    return components.select("node", "component")
