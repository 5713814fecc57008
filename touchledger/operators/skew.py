"""Heavy (skewed) key detection and salted joins.

A shared kiosk, a bot or a default campaign can account for a third of a table. Classifying a key as heavy only
affects how the work is partitioned: every row is processed either way, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from touchledger.functions.columns import aliased_columns
from touchledger.session import HEAVY_KEY_ROWS, get_shuffle_partitions, get_size_limit
from touchledger.sources.tables import is_small, estimate_task_count

# Expected sample count for a key at the heavy-key threshold, giving an estimation error of about 10%.
_SAMPLES_AT_LIMIT = 100
# Right-side rows multiply a key's join output, so their heavy-key threshold is lower by this factor.
_PARTNER_WEIGHT = 100
# With at most this many right-side rows per key, joining two small tables cannot produce a large result.
_FEW_PARTNERS_THRESHOLD = 8
# Salt buckets are hash-partitioned, so the load is only balanced with several buckets per task.
_SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HeavyKeys:
    """The skewed values of the key ``columns``, identified by hash.

    ``row_parts`` maps each key hash, heaviest first, to its salt bucket count for the left side of a join.
    ``partner_parts`` does the same for the right side, and is empty if the heavy keys have few rows there in total.
    """

    columns: tuple[str, ...]
    row_parts: Mapping[int, int] = field(default_factory=dict)
    partner_parts: Mapping[int, int] = field(default_factory=dict)
    is_complete: bool = True

    def __bool__(self) -> bool:
        return bool(self.row_parts)

    @property
    def has_many_partners(self) -> bool:
        """Whether the heavy keys have too many right-side rows to broadcast."""
        return bool(self.partner_parts)

    @property
    def key_hash(self) -> str:
        """SQL expression for the hash of a row's key."""
        return f"xxhash64({', '.join(self.columns)})"

    @property
    def is_heavy(self) -> str:
        """SQL predicate that matches rows with a heavy key."""
        return (
            f"{self.key_hash} IN ({', '.join(f'{key}L' for key in self.row_parts)})"
            if self
            else "false"
        )

    def light_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not heavy."""
        return df.where(f"NOT {self.is_heavy}") if self else df

    def heavy_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is heavy."""
        return df.where(self.is_heavy)


def _sample_key_load(
    df: DataFrame, key_hash: str, limit: float, side: str
) -> DataFrame:
    """Sample key hashes, weighted so that ``load`` sums to about 1 for a key with ``limit`` rows."""
    fraction = min(1.0, _SAMPLES_AT_LIMIT / limit)
    weighted_keys = df.selectExpr(
        f"{key_hash} AS key_hash",
        f"{1 / (fraction * limit)}D AS load",
        f"'{side}' AS side",
    )
    return weighted_keys.sample(fraction, seed=0)


def _has_high_fanout_key(partners: DataFrame, key_hash: str) -> bool:
    """Check whether any key in a small table has enough rows to cause a join explosion, even with a small input."""
    counts = (
        partners.selectExpr(f"{key_hash} AS key_hash")
        .coalesce(1)
        .groupBy("key_hash")
        .count()
    )
    return not counts.where(f"count > {_FEW_PARTNERS_THRESHOLD}").isEmpty()


def find_heavy_keys(
    df: DataFrame, *columns: str, partners: DataFrame | None = None
) -> HeavyKeys:
    """Estimate which keys have too many rows for one task in ``df``, in ``partners`` or in their join.

    This scans the key columns once and shuffles only a small sample. Small inputs skip sampling unless a key has
    high join fan-out. At most one key per shuffle partition is reported, so an omitted key is no larger than an
    average partition.
    """
    no_heavy_keys = HeavyKeys(columns)
    if is_small(df) and (
        partners is None
        or is_small(partners)
        and not _has_high_fanout_key(partners, no_heavy_keys.key_hash)
    ):
        return no_heavy_keys
    limit = get_size_limit(df.sparkSession, HEAVY_KEY_ROWS)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    samples = _sample_key_load(df, no_heavy_keys.key_hash, limit, "row")
    partner_limit = max(limit / _PARTNER_WEIGHT, 2)
    if partners is not None:
        samples = samples.union(
            _sample_key_load(partners, no_heavy_keys.key_hash, partner_limit, "partner")
        )
    row_load, partner_load = (
        f"sum(if(side = '{side}', load, 0))" for side in ("row", "partner")
    )
    pair_load = f"{row_load} * greatest({partner_load} * {partner_limit}D, 1)"
    loads = samples.groupBy("key_hash").agg(
        *aliased_columns(pair_load=pair_load, partner_load=partner_load)
    )
    top_keys = (
        loads.where("pair_load + partner_load >= 1")
        .orderBy(expr("-pair_load - partner_load"))
        .take(num_partitions)
    )

    def get_bucket_counts(load_col: str) -> dict[int, int]:
        tasks_per_key = {
            key.key_hash: min(num_partitions, math.ceil(key[load_col]))
            for key in top_keys
        }
        return {
            key: count * _SALT_BUCKETS_PER_TASK if count > 1 else 1
            for key, count in tasks_per_key.items()
        }

    has_many_partners = sum(key.partner_load for key in top_keys) > 1
    partner_buckets = get_bucket_counts("partner_load") if has_many_partners else {}
    return HeavyKeys(
        columns,
        get_bucket_counts("pair_load"),
        partner_buckets,
        is_complete=len(top_keys) < num_partitions,
    )


def join_on(
    df: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on identically named keys, without duplicating the key columns."""
    key_aliases = {key: f"_partner_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(
            f"{key} {'<=>' if null_safe else '='} {alias}"
            for key, alias in key_aliases.items()
        )
    )
    joined = df.join(
        partners.withColumnsRenamed(key_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(*key_aliases.values())


def _salt_count_sql(heavy_keys: HeavyKeys, bucket_counts: Mapping[int, int]) -> str:
    """Build the SQL for the salt bucket count of a row's key, which is 1 for light keys."""
    map_entries = ", ".join(f"{key}L, {count}" for key, count in bucket_counts.items())
    return (
        f"if({heavy_keys.is_heavy}, map({map_entries})[{heavy_keys.key_hash}], 1)"
        if bucket_counts
        else "1"
    )


def _deterministic_salt(df: DataFrame, num_buckets: str) -> Column:
    """Derive a salt from the row's values and its input partition ID, which also spreads duplicate rows.

    Unlike a random salt, it is stable across task retries. Timestamps are preferred as the cheapest values to read.
    Doubles are excluded because the last digit of a floating-point sum can differ between attempts.
    """
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    hash_columns = timestamp_columns or [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "bigint", "int", "date")
    ]
    return expr(
        f"pmod(bigint(hash({', '.join(hash_columns) or 0})) + spark_partition_id(), {num_buckets})"
    )


def _explode_salts(num_buckets: str) -> Column:
    return expr(f"explode(sequence(0, {num_buckets} - 1))")


def repartition_by_input_size(df: DataFrame) -> DataFrame:
    """Repartition rows regardless of key, scaling the partition count with the input size."""
    num_partitions = estimate_task_count(df)
    return df.repartitionById(
        num_partitions, _deterministic_salt(df, str(num_partitions)).cast("int")
    )


def salted_join(
    df: DataFrame,
    partners: DataFrame,
    heavy_keys: HeavyKeys,
    how: str = "inner",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``heavy_keys.columns``, salting the heavy keys. Falls back to a plain join if there are none.

    Each heavy-key row in ``df`` is assigned one salt bucket, and matching rows in ``partners`` are replicated to all
    buckets. An inner join with many right-side rows salts both sides, so each pair matches on exactly one salt
    combination. Other join types cannot do this, since each left row must see all of its matches.
    """
    salt_columns = []
    if heavy_keys:
        num_buckets = _salt_count_sql(heavy_keys, heavy_keys.row_parts)
        df = df.withColumn("_row_part", _deterministic_salt(df, num_buckets))
        partners = partners.withColumn("_row_part", _explode_salts(num_buckets))
        salt_columns.append("_row_part")
    if heavy_keys.has_many_partners and how == "inner":
        num_buckets = _salt_count_sql(heavy_keys, heavy_keys.partner_parts)
        partners = partners.withColumn(
            "_partner_part", _deterministic_salt(partners, num_buckets)
        )
        df = df.withColumn("_partner_part", _explode_salts(num_buckets))
        salt_columns.append("_partner_part")
    return join_on(
        df, partners, (*heavy_keys.columns, *salt_columns), how, condition, null_safe
    ).drop(*salt_columns)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Run a null-safe join to a materialized ``lookup_df`` with few rows per key: broadcast if small, else salted."""
    if is_small(lookup_df):
        return join_on(df, broadcast(lookup_df), keys, how, condition, null_safe=True)
    return salted_join(
        df, lookup_df, find_heavy_keys(df, *keys), how, condition, null_safe=True
    )
