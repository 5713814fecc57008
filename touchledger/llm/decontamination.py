"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are normalized to templates and joined on the hashes of their token windows. Windows that align
an item to the same offset in a document form a match. A match is valid only if its slot substitutions are
consistent: each item value maps to exactly one document value, and no two names map to the same name.

The corpus is scanned once and never shuffled. A size-capped Bloom filter drops nearly all non-benchmark windows
before the join; an oversized benchmark raises the false positive rate but does not change the result. Documents with
identical benchmark overlap are deduplicated into one excerpt, so an instruction that prefixes thousands of items and
appears in millions of documents is compared with each item only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)

from touchledger.llm.arrays import (
    counts_to_offsets,
    iter_chunks,
    hash_windows,
    to_list_array,
    concat_ranges,
)
from touchledger.llm.frames import (
    join_results,
    digest,
    checkpoint_to_parquet,
    text_or_empty,
    workspace,
)
from touchledger.llm.templates import FIXED, NAME, NUMBER, UNIT, Tokens

# Slot types for each template view of a text. Views with fewer slot types catch copies whose case was changed, which
# breaks name detection, and verbatim copies of items that consist almost entirely of slots.
_TEMPLATE_SLOT_TYPES = ((NUMBER, UNIT, NAME), (NUMBER, UNIT), ())
_MIN_ITEM_TOKENS = 5
_MAX_FILTER_WORDS = 1 << 22
_BLOOM_SHIFTS = (46, 52, 58)
_WINDOWS_SCHEMA = "digest binary, view long, window long, position long, n_tokens long, slots array<byte>, values array<long>"


def _build_window_batch(
    digests: pa.Array,
    view: int,
    template: Tokens,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of the windows at ``starts``, dropping any that extend past the end of their text."""
    text_indices = np.searchsorted(template.bounds, starts, side="right") - 1
    in_bounds = starts + width <= template.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    widths = np.full(len(starts), width)
    token_indices = concat_ranges(starts, widths)
    return pa.record_batch(
        {
            "digest": digests.take(text_indices),
            "view": np.full(len(starts), view),
            "window": hashes[starts].view(np.int64),
            "position": starts - template.bounds[text_indices],
            "n_tokens": np.diff(template.bounds)[text_indices],
            "slots": to_list_array(template.slots[token_indices], widths),
            "values": to_list_array(
                template.values[token_indices].view(np.int64), widths
            ),
        }
    )


def _iter_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, int, Tokens]]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        for view, slot_types in enumerate(_TEMPLATE_SLOT_TYPES):
            yield chunk["digest"], view, tokens.template(slot_types)


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield item windows in which at least half the tokens are fixed. An item shorter than ``window`` is one window."""
    for digests, view, template in _iter_templates(batches):
        lengths = np.diff(template.bounds)
        fixed_cumsum = counts_to_offsets(template.slots == FIXED)
        for width in range(_MIN_ITEM_TOKENS, window + 1):
            window_counts = np.where(
                np.minimum(lengths, window) == width, lengths - width + 1, 0
            )
            starts = concat_ranges(template.bounds[:-1], window_counts)
            starts = starts[
                2 * (fixed_cumsum[starts + width] - fixed_cumsum[starts]) >= width
            ]
            yield _build_window_batch(
                digests,
                view,
                template,
                width,
                starts,
                hash_windows(template.symbols, width),
            )


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB. A hash's low bits select a word; its high bits set three bits in it."""
    n_words = min(1 << (4 * count).bit_length(), _MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(window, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    word_masks = (
        windows.groupBy(expr(f"window & {n_words - 1} AS word"))
        .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: list[int], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass the Bloom filter."""
    for digests, view, template in _iter_templates(batches):
        for width in widths:
            hashes = hash_windows(template.symbols, width)
            words = bloom.value[hashes.view(np.int64) & (len(bloom.value) - 1)]
            starts = np.flatnonzero(words)
            for shift in _BLOOM_SHIFTS:
                starts = starts[
                    words[starts] >> (hashes[starts] >> shift & 63) & 1 == 1
                ]
            yield _build_window_batch(digests, view, template, width, starts, hashes)


def _build_excerpts(
    candidate_windows: DataFrame, benchmark_hashes: DataFrame
) -> DataFrame:
    """Return the windows each text shares with the benchmark, with positions relative to the first one.

    These windows determine which items the text contains. ``excerpt`` is a 128-bit hash of all its shared windows.
    """
    by_digest = Window.partitionBy("digest")
    window_cols = ("view", "window", "position", "values")
    matched = (
        candidate_windows.join(benchmark_hashes, ["view", "window"], "left_semi")
        .select("digest", *window_cols)
        .distinct()
    )
    aligned = matched.withColumn(
        "position", col("position") - F.min("position").over(by_digest)
    )
    hash_parts = (
        bit_xor(xxhash64(lit(part), *window_cols)).over(by_digest).alias(part)
        for part in ("high", "low")
    )
    return aligned.withColumn("excerpt", struct(*hash_parts))


def _consistent_matches(
    excerpt_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return excerpt-item matches with consistent slot substitutions. ``covered`` lists the matched item positions."""
    items = item_windows.selectExpr(
        "view",
        "window",
        "digest AS item",
        "position AS item_position",
        "n_tokens",
        "slots",
        "values AS item_values",
    )
    hits = excerpt_windows.join(items, ["view", "window"])
    matches = hits.groupBy(
        "excerpt", "item", "view", "n_tokens", expr("position - item_position AS shift")
    ).agg(
        expr(
            "array_distinct(flatten(collect_set(sequence(item_position, item_position + size(slots) - 1))))"
        ).alias("covered"),
        expr(
            "array_distinct(flatten(collect_set(arrays_zip(slots, item_values, values))))"
        ).alias("fills"),
    )
    matches = matches.withColumns(
        {
            "fills": F.filter(
                "fills", lambda substitution: substitution.slots != FIXED
            ),
            "names": F.filter("fills", lambda substitution: substitution.slots == NAME),
        }
    )
    return matches.where(
        "size(array_distinct(fills.item_values)) = size(fills) AND size(array_distinct(names.values)) = size(names)"
    ).withColumn("is_changed", expr("fills.item_values <> fills.values"))


def _select_text_with_digest(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(
        digest(text_or_empty(column)).alias("digest"),
        make_valid_utf8(text_or_empty(column)).alias("text"),
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
    text_col: str = "text",
) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item (``item_id``, ``text``), verbatim or with substituted values.

    Matching ignores case, punctuation and whitespace. A document contains an item if consistent matches of ``window``
    tokens cover at least ``min_coverage`` of the item or at least ``min_tokens`` of its tokens. Adds ``contaminated``,
    ``n_items`` (the number of distinct item texts matched) and, for the item with the highest coverage, ``item_id``,
    ``coverage`` and ``is_reparameterised``. Ties are broken by preferring unchanged items, then the lowest id. Clean
    documents have a null ``item_id`` and a ``coverage`` of 0.

    Null and empty texts are clean, and long texts are never truncated. Items that are null or shorter than five tokens
    never match. Duplicate items count once, and duplicate documents get identical results. If the benchmark is empty,
    all documents are clean. Empty input returns an empty DataFrame. Input columns with the same name as an output
    column are overwritten; all others pass through.
    """
    if window < _MIN_ITEM_TOKENS:
        raise ValueError(f"A window needs at least {_MIN_ITEM_TOKENS} tokens.")
    spark = docs.sparkSession
    with workspace(spark, "contamination") as persist_result:
        items = benchmark.groupBy(text_or_empty("text").alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        item_windows = checkpoint_to_parquet(
            _select_text_with_digest(items, "text").mapInArrow(
                partial(_extract_item_windows, window=window), _WINDOWS_SCHEMA
            ),
            "items",
        )
        benchmark_hashes = checkpoint_to_parquet(
            item_windows.select(
                "view", "window", size("slots").alias("width")
            ).distinct(),
            "known",
        )
        counts_by_width = dict(benchmark_hashes.groupBy("width").count().collect())
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(benchmark_hashes, sum(counts_by_width.values()))
        )
        extract_candidates = partial(
            _extract_candidate_windows, widths=sorted(counts_by_width), bloom=bloom
        )
        excerpts = checkpoint_to_parquet(
            _build_excerpts(
                _select_text_with_digest(docs, text_col).mapInArrow(
                    extract_candidates, _WINDOWS_SCHEMA
                ),
                benchmark_hashes,
            ),
            "excerpts",
        )
        matches = _consistent_matches(
            checkpoint_to_parquet(
                excerpts.drop("digest").distinct(), "distinct_excerpts"
            ),
            item_windows,
        )

        matched_items = matches.groupBy("excerpt", "item", "view", "n_tokens").agg(
            expr("size(array_distinct(flatten(collect_set(covered)))) AS n_covered"),
            bool_or("is_changed").alias("is_changed"),
        )
        matched_items = matched_items.where(
            (col("n_covered") >= min_tokens)
            | (col("n_covered") >= min_coverage * col("n_tokens"))
        )
        matched_items = checkpoint_to_parquet(matched_items, "held").join(
            items.select(digest("text").alias("item"), "item_id"), "item"
        )
        excerpt_results = matched_items.groupBy("excerpt").agg(
            count_distinct("item").alias("n_items"),
            expr(
                "min(struct(-n_covered / n_tokens AS lead, is_changed, item_id)) AS best"
            ),
        )
        text_results = excerpts.where("position = 0").join(
            checkpoint_to_parquet(excerpt_results, "outcomes"), "excerpt"
        )
        text_results = persist_result(
            text_results.select("digest", "n_items", "best").distinct()
        )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.n_items.isNotNull(),
            "n_items": coalesce(result.n_items, lit(0)),
            "item_id": result.best.item_id,
            "coverage": coalesce(-result.best.lead, lit(0.0)),
            "is_reparameterised": coalesce(result.best.is_changed, lit(False)),
        }

    return join_results(
        docs, digest(text_or_empty(text_col)), text_results, build_columns
    )
