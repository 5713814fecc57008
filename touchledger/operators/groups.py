"""Window functions over groups of any size.

A Spark window sorts each group in one task. :class:`GroupedRows` keeps that single-shuffle plan for light keys
and handles heavy (skewed) keys separately: their rows are range-partitioned into sorted slices, and one summary
row per slice carries counts, sums and lag values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    spark_partition_id,
)

from touchledger.functions.columns import (
    Expression,
    column,
    column_map,
    aliased_columns,
)
from touchledger.operators.bloom import apply_bloom_filter
from touchledger.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    join_on,
    salted_join,
    repartition_by_input_size,
)
from touchledger.session import get_shuffle_partitions
from touchledger.sources.scratch import materialize
from touchledger.sources.tables import is_small, estimate_task_count

_SLICE_COL = "_slice"
# Row ID that is consecutive within a slice.
_SERIAL_COL = "_serial"

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated across slices. Each field builds SQL from a SQL window spec.

    ``in_group`` computes the value over a whole group. ``carried`` aggregates each slice, then uses a window over
    the group's slices to compute the carry-over each needs from the others. ``in_slice`` combines that carry-over
    with the slice's own rows.
    """

    in_group: Callable[[str], str]
    carried: Callable[[str], str]
    in_slice: Callable[[str, str], str]


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a 64-bit integer."""
    return WindowMeasure(
        in_group=lambda rows: f"bigint(row_number() OVER ({rows}))",
        carried=lambda slices: f"sum(count(*)) OVER ({slices} {_RUNNING_FRAME}) - max({_SERIAL_COL})",
        in_slice=lambda rows, carry: f"{_SERIAL_COL} + {carry}",
    )


def total(value: str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the whole group."""
    return WindowMeasure(
        in_group=lambda rows: f"sum({value}) OVER ({rows} {_UNBOUNDED_FRAME})",
        carried=lambda slices: f"sum(sum({value})) OVER ({slices} {_UNBOUNDED_FRAME})",
        in_slice=lambda rows, carry: carry,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the group's row count."""
    return total("1")


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value`` through the current row. ``value`` must not be null."""
    return WindowMeasure(
        in_group=lambda rows: f"sum({value}) OVER ({rows} {_RUNNING_FRAME})",
        carried=lambda slices: f"sum(sum({value})) OVER ({slices} {_PRECEDING_FRAME})",
        in_slice=lambda rows, carry: f"sum({value}) OVER ({rows} {_RUNNING_FRAME}) + coalesce({carry}, 0)",
    )


def running_max(value: str) -> WindowMeasure:
    """Return a measure for the cumulative maximum of ``value`` through the current row, ignoring nulls."""
    return WindowMeasure(
        in_group=lambda rows: f"max({value}) OVER ({rows} {_RUNNING_FRAME})",
        carried=lambda slices: f"max(max({value})) OVER ({slices} {_PRECEDING_FRAME})",
        in_slice=lambda rows, carry: f"greatest(max({value}) OVER ({rows} {_RUNNING_FRAME}), {carry})",
    )


def lag_value(value: str) -> WindowMeasure:
    """Return a measure for the previous row's ``value``, or null on the first row. ``value`` must not be null."""
    return WindowMeasure(
        in_group=lambda rows: f"lag({value}) OVER ({rows})",
        carried=lambda slices: f"lag(max_by({value}, {_SERIAL_COL})) OVER ({slices})",
        in_slice=lambda rows, carry: f"coalesce(lag({value}) OVER ({rows}), {carry})",
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _stored_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize the rows so that all readers see the same sampled range boundaries.

    The first shuffle stops range sampling from rescanning the source table. Its partition ID is the last range
    key, so large runs of duplicate rows are split as well.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return materialize(
        rows.repartitionById(num_partitions, spark_partition_id())
        .withColumn(_SLICE_COL, spark_partition_id())
        .repartitionByRange(num_partitions, *order, _SLICE_COL)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _SLICE_COL: spark_partition_id(),
                _SERIAL_COL: monotonically_increasing_id(),
            }
        ),
        "slices",
    )


def _compute_measures_across_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slices = _stored_slices(rows, (*keys, *order))
    slice_key = (*keys, _SLICE_COL)
    carry_exprs = {
        f"_carried_{name}": measure.carried(_window_spec_sql(keys, [_SLICE_COL]))
        for name, measure in measures.items()
    }
    # Safe to broadcast: slices are ranges of (key, order), so the row count is at most slices plus heavy keys.
    slice_summaries = broadcast(
        slices.groupBy(*slice_key).agg(*aliased_columns(**carry_exprs))
    )
    slice_window = _window_spec_sql(slice_key, [_SERIAL_COL])
    measure_exprs = {
        name: measure.in_slice(slice_window, f"_carried_{name}")
        for name, measure in measures.items()
    }
    if any(slice_window in expr for expr in measure_exprs.values()):
        # Hash partitioning would put some slices in the same partition and leave other tasks idle.
        slices = slices.repartitionById(
            get_shuffle_partitions(rows.sparkSession), _SLICE_COL
        )
    joined = join_on(slices, slice_summaries, slice_key, null_safe=True)
    return joined.withColumns(column_map(**measure_exprs)).drop(
        _SLICE_COL, _SERIAL_COL, *carry_exprs
    )


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys`` and split into light and heavy keys. ``heavy`` is None if no key is heavy.

    ``are_light_keys_small`` is false if there were too many heavy keys to isolate them all. Each remaining group
    can still be sorted in a single task, but might not fit in memory.
    """

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    are_light_keys_small: bool = True

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> GroupedRows:
        """Group ``rows``. They are read more than once, so they should be materialized or cheap to compute."""
        return cls.split(rows, find_heavy_keys(rows, *keys))

    @classmethod
    def split(cls, rows: DataFrame, heavy: HeavyKeys) -> GroupedRows:
        """Group ``rows`` whose heavy keys are already known."""
        return cls(
            heavy.columns,
            heavy.light_rows(rows),
            heavy.heavy_rows(rows) if heavy else None,
            heavy.is_complete,
        )

    @classmethod
    def of_join(
        cls,
        rows: DataFrame,
        partners: DataFrame,
        heavy: HeavyKeys,
        how: str = "inner",
        condition: Column | None = None,
    ) -> GroupedRows:
        """Join and group by the join key. ``partners`` must be unique per key unless ``heavy`` accounts for it.

        For light keys, later windows reuse the join's shuffle. Heavy keys use a broadcast join if their rows in
        ``partners`` are few enough, and a salted join otherwise. An inner join against a large ``partners`` table
        uses a Bloom filter to drop most unmatched rows before the shuffle.

        A task buffers its rows once for the join and again for each later sort, so the partition count scales with
        the input to keep partition size bounded.
        """
        light, light_partners = heavy.light_rows(rows), heavy.light_rows(partners)
        if use_bloom_filter := how == "inner" and not is_small(partners):
            light = apply_bloom_filter(light, partners, heavy.columns)
        if (use_bloom_filter or how == "left") and not is_small(rows):
            num_partitions = estimate_task_count(rows)
            light, light_partners = (
                side.repartition(num_partitions, *heavy.columns)
                for side in (light, light_partners)
            )
        light = join_on(light, light_partners, heavy.columns, how, condition)
        if not heavy:
            return cls(heavy.columns, light)
        rows = heavy.heavy_rows(rows)
        partners = heavy.heavy_rows(partners)
        if heavy.has_many_partners:
            joined = salted_join(rows, partners, heavy, how, condition)
        else:
            joined = join_on(rows, broadcast(partners), heavy.columns, how, condition)
        return cls(heavy.columns, light, joined, heavy.is_complete)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> GroupedRows:
        """Apply ``func``, which must process each key independently and preserve the key columns.

        Light keys keep their partitioning, so grouping by them needs no further shuffle.
        """
        return replace(
            self,
            light=func(self.light),
            heavy=None if self.heavy is None else func(self.heavy),
        )

    def where(self, condition: Expression) -> GroupedRows:
        """Filter rows by ``condition``."""
        return self.transform(lambda rows: rows.where(condition))

    def with_columns(self, **expressions: Expression) -> GroupedRows:
        """Add columns computed from row-level expressions."""
        columns = column_map(**expressions)
        return (
            self.transform(lambda rows: rows.withColumns(columns)) if columns else self
        )

    def spread(self) -> GroupedRows:
        """Repartition heavy-key rows ahead of sort-based aggregates, such as ``min`` of a struct.

        Otherwise each task sorts everything it scanned, which can be millions of rows in a table clustered by key.
        """
        return (
            self
            if self.heavy is None
            else replace(self, heavy=repartition_by_input_size(self.heavy))
        )

    def rows(self) -> DataFrame:
        """Return the union of light-key and heavy-key rows."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def aggregated(self, *extra_keys: str, **aggregates: Expression) -> DataFrame:
        """Aggregate to one row per combination of the group keys and ``extra_keys``."""
        columns = aliased_columns(**aggregates)
        return self.transform(
            lambda rows: rows.groupBy(*self.keys, *extra_keys).agg(*columns)
        ).rows()

    def with_totals(self, **aggregates: Expression) -> GroupedRows:
        """Add group-level aggregates to every row. Each must be a single aggregate function."""
        window = Window.partitionBy(*self.keys)
        light = self.light.withColumns(
            {name: column(value).over(window) for name, value in aggregates.items()}
        )
        if self.heavy is None:
            return replace(self, light=light)
        # Safe to broadcast: one row per heavy key, and the number of heavy keys is bounded.
        totals = broadcast(
            self.heavy.groupBy(*self.keys).agg(*aliased_columns(**aggregates))
        )
        return replace(
            self,
            light=light,
            heavy=join_on(self.heavy, totals, self.keys, null_safe=True),
        )

    def windowed(self, order: Sequence[str], **measures: WindowMeasure) -> GroupedRows:
        """Evaluate the window ``measures`` over each group and add them as columns.

        Groups are sorted by the columns in ``order``, ascending with nulls first. Rows that tie must be
        interchangeable.
        """
        window = _window_spec_sql(self.keys, order)
        light = self.light.withColumns(
            {
                name: F.expr(measure.in_group(window))
                for name, measure in measures.items()
            }
        )
        heavy = (
            None
            if self.heavy is None
            else _compute_measures_across_slices(self.heavy, self.keys, order, measures)
        )
        return replace(self, light=light, heavy=heavy)
