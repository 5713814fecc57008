"""Approximate corpus-wide counts of high-cardinality keys (roughly one key per word, nearly all unique).

Emitting one row per key would shuffle several times the size of the corpus. Instead, each block of texts
pre-aggregates its keys and emits one row of partial counts per hash bucket. Each bucket sums the partial counts and
returns totals only for keys that occur more than once. Even a hot key is sent to its bucket only once per block.

Keys are shuffled as a bucket id and a 32-bit fingerprint (tag). Keys that collide on both are counted together, so
counts are consistent across blocks and never underestimated. About three keys in ten thousand are overestimated,
regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from touchledger.llm.arrays import (
    flatten_list_array,
    to_list_array,
    run_offsets,
    from_utf8_buffer,
    to_utf8_buffer,
)
from touchledger.llm.frames import checkpoint_to_parquet
from touchledger.session import get_shuffle_partitions

BYTES_PER_WORD = 6
_BLOCK_KEYS = 600_000
_KEYS_PER_BUCKET = 1_200_000
_PARTIAL_COUNTS_SCHEMA = "block long, bucket long, tags binary, repeated_tags array<int>, repeats array<long>"
_TOTAL_COUNTS_SCHEMA = "block long, bucket long, tags array<int>, counts array<long>"

CountLookup = Callable[[np.ndarray], np.ndarray]


def _pack_bucket_tags(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each key's bucket id into the upper 32 bits of an int64, and its tag into the lower 32 bits."""
    return (((keys >> 32) * np.uint64(buckets) >> 32 << 32) | (keys & 0xFFFFFFFF)).view(
        np.int64
    )


def _search_sorted(
    values: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in the sorted ``known`` array, and return the indices of the matches in each array.

    Matches are rare, so values are prefiltered with a lookup table on their low bits before the binary search.
    """
    mask = (1 << (16 * len(known)).bit_length()) - 1
    is_candidate = np.zeros(mask + 1, bool)
    is_candidate[known & mask] = True
    positions = np.flatnonzero(is_candidate[values & mask])
    known_indices = np.searchsorted(known, values[positions]).clip(max=len(known) - 1)
    is_match = known[known_indices] == values[positions]
    return positions[is_match], known_indices[is_match]


def _compute_partial_counts(block: int, packed_keys: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket: the block's distinct ``tags`` as raw bytes, and each duplicate's extra occurrences."""
    packed_keys = np.sort(packed_keys)
    key_offsets = run_offsets(packed_keys)
    packed_keys = packed_keys[key_offsets[:-1]]
    repeats = np.diff(key_offsets) - 1
    tags = packed_keys.astype(np.int32)
    bucket_offsets = run_offsets(packed_keys >> 32)
    repeated_indices = np.flatnonzero(repeats)
    n_repeated = np.diff(np.searchsorted(repeated_indices, bucket_offsets))
    return pa.record_batch(
        {
            "block": np.full(len(n_repeated), block),
            "bucket": packed_keys[bucket_offsets[:-1]] >> 32,
            "tags": from_utf8_buffer(
                tags.view(np.uint8), bucket_offsets * tags.itemsize
            ).view(pa.binary()),
            "repeated_tags": to_list_array(tags[repeated_indices], n_repeated),
            "repeats": to_list_array(repeats[repeated_indices], n_repeated),
        }
    )


def _sum_duplicate_counts(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts. For each block, return the totals of its tags that occur more than once overall."""
    data, offsets = to_utf8_buffer(tallies["tags"].combine_chunks())
    tags = data.view(np.int32)
    sorted_tags = np.sort(tags)
    cross_block_repeats = sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1]]
    duplicate_tags, inverse = np.unique(
        np.append(cross_block_repeats, flatten_list_array(tallies["repeated_tags"])[0]),
        return_inverse=True,
    )
    totals = 1 + np.bincount(
        inverse,
        np.append(
            np.ones(len(cross_block_repeats)), flatten_list_array(tallies["repeats"])[0]
        ),
    ).astype(np.int64)
    positions, match_indices = _search_sorted(tags, duplicate_tags)
    sizes = np.diff(np.searchsorted(positions, offsets // tags.itemsize))
    result_cols = {
        "tags": to_list_array(tags[positions], sizes),
        "counts": to_list_array(totals[match_indices], sizes),
    }
    return pa.table(
        {"block": tallies["block"], "bucket": tallies["bucket"], **result_cols}
    ).filter(sizes > 0)


def _build_count_lookup(total_counts: pa.Table, buckets: int) -> CountLookup:
    tags, sizes = flatten_list_array(total_counts["tags"])
    packed_keys = (
        np.repeat(total_counts["bucket"].to_numpy(), sizes) << 32
    ) | tags.view(np.uint32)
    packed_keys, first_indices = np.unique(packed_keys, return_index=True)
    totals = flatten_list_array(total_counts["counts"])[0][first_indices]

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        counts, (positions, match_indices) = np.ones(
            len(keys), np.int64
        ), _search_sorted(_pack_bucket_tags(keys, buckets), packed_keys)
        counts[positions] = totals[match_indices]
        return counts

    return lookup_counts


def map_with_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    map_block: Callable[[pa.RecordBatch, CountLookup], pa.Table],
    schema: str,
    expected_keys: Column | None = None,
) -> DataFrame:
    """Count the 64-bit keys from ``extract_keys`` across all texts, then map each block to rows of ``schema``.

    ``texts`` is the output of ``deduplicate_texts``. ``map_block`` receives a block's rows and a function that looks
    up the corpus-wide counts of that block's keys. Blocks and buckets are sized from ``expected_keys``, the estimated
    number of keys per text (one per word by default), so a larger corpus increases their number but not their size.
    """
    expected_keys = (
        col("size") / BYTES_PER_WORD if expected_keys is None else expected_keys
    )
    n_texts, n_keys = texts.agg(
        count("*"), coalesce(F.sum(expected_keys + 1), lit(1))
    ).first()
    buckets = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(n_keys / _KEYS_PER_BUCKET)
    )
    blocks = texts.withColumn(
        "block", expr(f"text_id div {int(_BLOCK_KEYS * n_texts / n_keys) + 1}")
    )

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise(run_offsets(block_ids).tolist()):
                yield _compute_partial_counts(
                    block_ids[start],
                    _pack_bucket_tags(extract_keys(batch["text"][start:end]), buckets),
                )

    def process_block(rows: pa.Table, block_totals: pa.Table) -> pa.Table:
        return map_block(
            pa.concat_batches(rows.to_batches()),
            _build_count_lookup(block_totals, buckets),
        )

    partial_counts = blocks.select("block", "text").mapInArrow(
        count_block_keys, _PARTIAL_COUNTS_SCHEMA
    )
    total_counts = checkpoint_to_parquet(
        partial_counts.groupBy("bucket").applyInArrow(
            _sum_duplicate_counts, _TOTAL_COUNTS_SCHEMA
        ),
        "counts",
    )
    return (
        blocks.groupBy("block")
        .cogroup(total_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
