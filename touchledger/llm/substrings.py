"""Substring deduplication: use recompression to find and remove passages that appear in an earlier document.

Rounds alternate between replacing runs of one symbol and replacing "left"/"right" pairs with new symbols (Jeż,
"Recompression: a simple and powerful technique for word equations", 2016). A new symbol's name is a hash of what it
replaces and also determines its side, so all tasks agree on both without shuffling a dictionary in each round.

Only the ends of a passage can merge with the surrounding text, so its interior gets the same symbols in any context.
Each word window is therefore anchored at the highest level where its interior is still long enough to be selective.
Identical windows have identical anchors, so only windows whose anchor also occurs in another text are compared.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, lit, when

from touchledger.llm.arrays import (
    HASH_MULTIPLIER,
    WordSpans,
    counts_to_offsets,
    distinct_per_group,
    flatten_list_array,
    hash_windows,
    to_list_array,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
    slice_by_bytes,
    from_utf8_buffer,
    to_utf8_buffer,
)
from touchledger.llm.counting import CountLookup, map_with_counts
from touchledger.llm.frames import (
    join_results,
    digest,
    deduplicate_documents,
    checkpoint_to_parquet,
    text_or_empty,
    with_struct_fields,
    workspace,
)

_ANCHOR_WORDS = 6
_SPAN_REMOVAL_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start long, end long>>, kept_text string"

MergeRound = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _merge_runs(names: np.ndarray) -> MergeRound:
    """Merge runs of one symbol. Return new hashes, offsets, and masks of the inputs that could merge left or right."""
    offsets = run_offsets(names)
    lengths = np.diff(offsets).astype(np.uint64)
    can_merge = np.ones(len(names), bool)
    return (
        mix64(names[offsets[:-1]] + lengths * HASH_MULTIPLIER),
        offsets,
        can_merge,
        can_merge,
    )


def _merge_pairs(names: np.ndarray) -> MergeRound:
    """Merge each left symbol with a directly following right symbol. Return the same fields as ``_merge_runs``."""
    is_left = names >> 63 == 1
    is_boundary = np.ones(len(names) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    offsets = np.flatnonzero(is_boundary)
    first = names[offsets[:-1]]
    last = names[offsets[1:] - 1]
    return (
        np.where(np.diff(offsets) == 2, mix64(first * HASH_MULTIPLIER + last), first),
        offsets,
        ~is_left,
        is_left,
    )


def compute_window_anchors(
    names: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a context-independent anchor key for each window at ``starts`` in a sequence of word hashes.

    The key hashes the first interior symbols spanning ``_ANCHOR_WORDS`` words, at the highest level with that many.
    """
    anchor_words = min(_ANCHOR_WORDS, window)
    anchors = np.empty(len(starts), np.uint64)
    active = np.arange(len(starts))
    low = starts
    high = starts + window
    word_offsets = np.arange(len(names) + 1)
    for level in count():
        if not len(active):
            break
        merged, offsets, can_merge_left, can_merge_right = (
            _merge_pairs if level % 2 else _merge_runs
        )(names)
        parent = counts_to_group_ids(np.diff(offsets))
        next_word_offsets = word_offsets[offsets]
        next_low = parent[low] + can_merge_left[low]
        next_high = parent[high - 1] + 1 - can_merge_right[high - 1]
        advances = (
            next_word_offsets[next_high] - next_word_offsets[next_low] >= anchor_words
        )

        first = low[~advances]
        prefix_sums = np.cumulative_sum(names, include_initial=True)
        anchors[active[~advances]] = (
            prefix_sums[
                np.searchsorted(word_offsets, word_offsets[first] + anchor_words)
            ]
            - prefix_sums[first]
        )
        names, word_offsets = merged, next_word_offsets
        active = active[advances]
        low = next_low[advances]
        high = next_high[advances]
    return mix64(anchors)


def _build_word_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word hashes, each window's start index into them, and the number of windows per text."""
    words = WordSpans.of(texts)
    counts = np.maximum(words.counts - window + 1, 0)
    return words.hashes(), concat_ranges(words.bounds[:-1], counts), counts


def _get_distinct_anchors(texts: pa.Array, window: int) -> np.ndarray:
    hashes, starts, counts = _build_word_windows(texts, window)
    return distinct_per_group(compute_window_anchors(hashes, starts, window), counts)[0]


def _find_candidate_windows(
    block: pa.RecordBatch, count_of: CountLookup, window: int
) -> pa.Table:
    """Return windows with a shared anchor, each keyed by 32 bits of the anchor and a 64-bit hash of all its words."""
    hashes, starts, counts = _build_word_windows(block["text"], window)
    anchors = compute_window_anchors(hashes, starts, window)
    candidate_idx = np.flatnonzero(count_of(anchors) > 1)
    text_idx = counts_to_group_ids(counts)[candidate_idx]
    return pa.table(
        {
            "text_id": block["text_id"].take(text_idx),
            "first_id": block["first_id"].take(text_idx),
            "start": (candidate_idx - counts_to_offsets(counts)[text_idx]).astype(
                np.int32
            ),
            "anchor": anchors[candidate_idx].astype(np.int32),
            "name": hash_windows(hashes, window)[starts[candidate_idx]].view(np.int64),
        }
    )


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each text's ``starts`` of windows also found in a text with a smaller id. Texts with none are omitted."""
    id_type = texts.schema["first_id"].dataType.simpleString()
    candidates = map_with_counts(
        texts.select("text_id", "first_id", "size", "text"),
        partial(_get_distinct_anchors, window=window),
        partial(_find_candidate_windows, window=window),
        f"text_id long, first_id {id_type}, start int, anchor int, name long",
    )
    candidates = checkpoint_to_parquet(candidates, "windows")
    id_ranges = candidates.groupBy("anchor", "name").agg(
        F.min("first_id").alias("origin"), F.max("first_id").alias("last")
    )
    origins = checkpoint_to_parquet(
        id_ranges.where("origin < last").drop("last"), "origins"
    )
    duplicates = candidates.join(origins, ["anchor", "name"]).where("origin < first_id")
    return duplicates.groupBy("text_id").agg(collect_list("start").alias("starts"))


def _build_span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a length-``size`` mask of positions covered by any span. ``starts`` and ``ends`` must each be unique."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_duplicate_spans(
    texts: pa.Array, starts: pa.Array, is_exact_duplicate: pa.Array, window: int
) -> pa.StructArray:
    words = WordSpans.of(texts)
    data, text_offsets = to_utf8_buffer(texts)
    word_text_idx = counts_to_group_ids(words.counts)
    positions, counts = flatten_list_array(starts)
    positions = positions + np.repeat(words.bounds[:-1], counts)
    is_removed = _build_span_mask(len(word_text_idx), positions, positions + window)
    is_removed |= (
        is_exact_duplicate.to_numpy(zero_copy_only=False) & (words.counts >= window)
    )[word_text_idx]

    runs = run_offsets(is_removed, word_text_idx)
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_ends = runs[1:][is_removed[runs[:-1]]]
    span_text_idx = word_text_idx[span_starts]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[span_ends], text_offsets[span_text_idx + 1]
    )
    bytes_removed = np.bincount(
        span_text_idx, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[span_text_idx],
            span_ends - words.bounds[span_text_idx],
        ],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "n_removed": np.bincount(word_text_idx[is_removed], minlength=len(texts)),
            "removed_spans": to_list_array(
                spans, np.bincount(span_text_idx, minlength=len(texts))
            ),
            "kept_text": from_utf8_buffer(
                data[~_build_span_mask(len(data), byte_starts, byte_ends)],
                text_offsets - counts_to_offsets(bytes_removed),
            ),
        }
    ).to_struct_array()


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, end exclusive) and
    ``kept_text``, which omits the removed words and their trailing whitespace.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are searched in full.
    Documents with the same id, including duplicate rows, are not deduplicated against each other. Documents with a
    null id are unchanged and excluded from matching. Empty input produces empty output. Input columns that share a
    name with an output column are overwritten; all others pass through.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    doc_id = col(id_col)
    text = text_or_empty(text_col)
    with workspace(docs.sparkSession, "repeats") as persist_result:
        texts = deduplicate_documents(docs.where(doc_id.isNotNull()), id_col, text_col)
        duplicate_windows = persist_result(
            texts.join(
                _find_duplicate_windows(texts, window), "text_id", "left"
            ).select("digest", "first_id", "starts")
        )

    @arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans(
        texts: pa.Array, starts: pa.Array, is_exact_duplicate: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(
                    texts[chunk], starts[chunk], is_exact_duplicate[chunk], window
                )
                for chunk in slice_by_bytes(texts)
            ]
        )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        is_exact_duplicate = coalesce(doc_id > matched.first_id, lit(False))
        return {
            "kept_text": remove_spans(
                text,
                when(doc_id == matched.first_id, matched.starts),
                is_exact_duplicate,
            )
        }

    results = join_results(docs, digest(text), duplicate_windows, build_output_columns)
    return with_struct_fields(
        results, col("kept_text"), "n_words", "n_removed", "removed_spans", "kept_text"
    )
