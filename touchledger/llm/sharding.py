"""Pack a corpus into shards of similar size, keeping each group of documents in a single shard.

Spark computes each group's total size and builds a histogram of those sizes. Bin packing runs only on the histogram,
and groups are joined back to their shards by their rank among groups of the same size. Sizes of 64 KiB and above are
rounded up to 16 significant bits, which keeps the histogram under two million entries for any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lead,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from touchledger.llm.frames import (
    join_results,
    digest,
    checkpoint_to_parquet,
    text_or_empty,
    workspace,
)
from touchledger.llm.packing import pack_evenly, pack_to_capacity
from touchledger.session import HEAVY_KEY_ROWS, get_shuffle_partitions, get_size_limit
from touchledger.sources.tables import create_local_df

_SIZE_BITS = 16


def _round_up_to_size_class(size: Column) -> Column:
    step = F.pow(lit(2), greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))).cast(
        "long"
    )
    return size + pmod(-size, step)


def _part_offsets(rows: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` for each key and ``part``, with the key's row count in earlier parts as ``offset``.

    The offsets allow a key's rows to be numbered in parallel, with one task per part.
    """
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("part"))
    return (
        rows.groupBy(key, "part")
        .count()
        .withColumn("offset", running_total - col("count"))
    )


def _find_heavy_order_values(members: DataFrame, skew_threshold: int) -> list[int]:
    """Return the ``order`` values shared by more than ``skew_threshold`` rows, which hashing cannot spread out.

    The result is capped at the number of shuffle partitions, so any omitted value fits in an average-sized task.
    """
    counts = (
        members.groupBy("order")
        .count()
        .where(col("count") > skew_threshold)
        .orderBy(desc("count"), "order")
    )
    return [
        row.order for row in counts.take(get_shuffle_partitions(members.sparkSession))
    ]


def _assign_groups_to_shards(
    members: DataFrame, n_shards: int | None, capacity: int | None
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    spark = members.sparkSession
    groups = members.groupBy("group").agg(
        _round_up_to_size_class(F.sum("size")).alias("size")
    )
    groups = checkpoint_to_parquet(
        groups.withColumn(
            "part", pmod(xxhash64("group"), get_shuffle_partitions(spark))
        ),
        "groups",
    )
    offsets = checkpoint_to_parquet(_part_offsets(groups, "size"), "parts")
    histogram = dict(offsets.groupBy("size").sum("count").collect())
    plan = (
        pack_evenly(histogram, n_shards)
        if n_shards
        else pack_to_capacity(histogram, capacity)
    )

    next_start = lead("first", default=1 << 62).over(
        Window.partitionBy("size").orderBy("first")
    )
    placements = create_local_df(
        spark, plan, "size long, first long, shard int"
    ).withColumn("end", next_start)
    partition_placements = offsets.join(placements, "size").where(
        "first < offset + count AND offset < end"
    )
    rank = row_number().over(Window.partitionBy("size", "part").orderBy("group")) - 1
    ranked = groups.withColumn("rank", rank).join(
        partition_placements, ["size", "part"]
    )
    return ranked.where("first <= offset + rank AND offset + rank < end").select(
        "group", "shard"
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    capacity: int | None = None,
    group_col: str | None = None,
    row_overhead: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bin-pack documents into shards of ``capacity`` bytes, or into ``n_shards`` shards of similar size.

    Documents with the same ``group_col`` value (by default, the same text) share a shard. An oversized group gets its
    own shard. Adds ``size`` (the text's UTF-8 byte length plus ``row_overhead``), ``shard`` and ``slot``, the row's
    zero-based position within its shard in hash order.

    Null texts and groups are treated as empty strings, and ids may be null. Groups of equal size are ordered by hash,
    so the result depends on the data and the number of shuffle partitions, not on input order. Duplicate rows each get
    their own slot. Rows with too many duplicates for one task are numbered across several tasks, and take the last
    slots of their shard in read order. Empty input gives empty output. Input columns named like an output column are
    overwritten; all others pass through.
    """
    if (
        (n_shards is None) == (capacity is None)
        or (n_shards or capacity or 0) < 1
        or row_overhead < 1
    ):
        raise ValueError(
            "Give either n_shards or capacity. That and row_overhead must be at least 1."
        )
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    skew_threshold = get_size_limit(spark, HEAVY_KEY_ROWS)
    group_key = digest(coalesce(col(group_col or text_col).cast("string"), lit("")))
    size = octet_length(text_or_empty(text_col)).cast("long") + row_overhead
    sort_key = xxhash64(id_col, text_col)
    partition = pmod(sort_key, n_partitions)
    member = struct(
        group_key.alias("group"),
        size.alias("size"),
        sort_key.alias("order"),
        partition.alias("part"),
    )
    # Store the whole member struct in ``size`` so Spark can prune the text from the shuffles if it is unused later.
    rows = docs.withColumn("size", member)
    member_col = col("size")

    with workspace(spark, "shards") as persist_result:
        members = checkpoint_to_parquet(rows.select("size.*"), "members")
        if skewed_keys := _find_heavy_order_values(members, skew_threshold):
            # These rows differ only by input position, so salt on that. Persist them to keep the salt stable.
            salted_member = member_col.withField(
                "part",
                expr(
                    f"{n_partitions} + monotonically_increasing_id() div {skew_threshold}"
                ),
            )
            skewed_rows = persist_result(
                rows.where(member_col.order.isin(skewed_keys)).withColumn(
                    "size", salted_member
                )
            )
            rows = rows.where(~member_col.order.isin(skewed_keys)).union(skewed_rows)
            members = members.where(~col("order").isin(skewed_keys)).union(
                skewed_rows.select("size.*")
            )
        members = members.drop("order")
        members = checkpoint_to_parquet(
            members.join(
                checkpoint_to_parquet(
                    _assign_groups_to_shards(members, n_shards, capacity), "shards"
                ),
                "group",
            ),
            "placed",
        )
        offsets = checkpoint_to_parquet(_part_offsets(members, "shard"), "offsets")
        assignments = (
            members.select("group", "part", "shard")
            .distinct()
            .join(offsets, ["shard", "part"])
        )
        assignments = persist_result(
            assignments.select(
                struct("group", "part").alias("member"), "shard", "offset"
            )
        )

    sharded = join_results(
        rows,
        member_col.dropFields("size", "order"),
        assignments,
        lambda result: {"shard": result.shard, "slot": result.offset},
    )
    slot_window = Window.partitionBy("shard", member_col.part).orderBy(member_col.order)
    return sharded.withColumns(
        {
            "size": member_col.size,
            "slot": col("slot") + row_number().over(slot_window) - 1,
        }
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned into ``shard=<n>`` directories and sorted by slot.

    The path must not already exist. A large shard is split into several files, whose names also sort in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
