"""Bloom filtering to drop rows with no join match before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Filter size in 64-bit words. Gives a false positive rate of about 10% at 13 million keys.
_FILTER_WORDS = 1 << 20


def apply_bloom_filter(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key appears in ``partners`` (null-safe), plus some false positives. Key types must match.

    Builds a blocked Bloom filter from ``partners`` and broadcasts it as a table of at most ``_FILTER_WORDS`` rows,
    regardless of input size. More keys only increase the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"{key_hash} & {_FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = partners.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"({word_index}) = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )
