"""Collect each group into an ordered array of small integers without loading a whole heavy group into memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_append, col, expr, get, struct, when

from touchledger.functions.columns import aliased_columns
from touchledger.operators.groups import GroupedRows, position
from touchledger.session import HEAVY_KEY_ROWS, get_size_limit

SequenceReducer = Callable[[Column], Column]

# Three levels with a fan-in of 2,000 leave one chunk per eight billion rows for the final merge.
_FAN_IN = 2_000
_TREE_DEPTH = 3


def collect_sequences(
    groups: GroupedRows,
    order: Sequence[str],
    symbol: str,
    reducer: SequenceReducer,
    least: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with its non-null ``symbol`` values in a ``symbols`` array sorted by ``order``.

    Heavy keys use tree aggregation over small chunks. ``reducer`` drops from each chunk the symbols that are
    irrelevant to the caller regardless of the chunk's position. Columns in ``least`` are aggregated with ``min``.
    """
    min_aggs = {name: f"min({name})" for name in least}
    fan_in = min(
        max(get_size_limit(groups.light.sparkSession, HEAVY_KEY_ROWS), 2), _FAN_IN
    )

    def collect_directly(df: DataFrame) -> DataFrame:
        collect_sql = f"collect_list(if({symbol} IS NULL, NULL, struct({', '.join(order)}, {symbol} AS _symbol)))"
        return df.groupBy(*groups.keys).agg(
            *aliased_columns(symbols=f"sort_array({collect_sql})._symbol", **min_aggs)
        )

    def merge_chunks(chunks: DataFrame, *extra_keys: Column) -> DataFrame:
        concat_sql = (
            "flatten(sort_array(collect_list(struct(_place, symbols))).symbols)"
        )
        merged = chunks.groupBy(*groups.keys, *extra_keys).agg(
            *aliased_columns(symbols=concat_sql, **min_aggs)
        )
        return merged.withColumn("symbols", reducer(col("symbols")))

    def tree_aggregate(df: DataFrame) -> DataFrame:
        chunks = df.withColumn(
            "symbols", expr(f"if({symbol} IS NULL, array(), array({symbol}))")
        )
        for _ in range(_TREE_DEPTH):
            chunks = merge_chunks(
                chunks, *aliased_columns(_place=f"_place div {fan_in}")
            )
        return merge_chunks(chunks)

    if groups.heavy is None:
        return collect_directly(groups.light)
    numbered = groups.windowed(order, _place=position())
    light = (
        collect_directly(groups.light)
        if groups.are_light_keys_small
        else tree_aggregate(numbered.light)
    )
    return light.unionByName(tree_aggregate(numbered.heavy))


def without_runs(symbols: Column) -> Column:
    """Remove consecutive duplicates from the array."""
    return F.filter(
        symbols, lambda symbol, index: ~symbol.eqNullSafe(get(symbols, index - 1))
    )


def keep_state_changes(
    initial_state: Column, transition: Callable[[Column, Column], Column]
) -> SequenceReducer:
    """Build a reducer that keeps only the symbols for which ``transition(state, symbol)`` changes the state."""

    def accumulate(acc: Column, symbol: Column) -> Column:
        next_state = transition(acc["state"], symbol)
        updated_acc = struct(
            next_state.alias("state"), array_append(acc["kept"], symbol).alias("kept")
        )
        return when(next_state == acc["state"], acc).otherwise(updated_acc)

    def reduce_sequence(symbols: Column) -> Column:
        initial_acc = struct(
            initial_state.alias("state"), F.slice(symbols, 1, 0).alias("kept")
        )
        return aggregate(symbols, initial_acc, accumulate, lambda acc: acc["kept"])

    return reduce_sequence
