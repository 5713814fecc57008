"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within ``k`` word edits become equal after deleting at most ``k`` words from each (Bocek et al., "Fast
similarity search in large dictionaries", 2007). Each distinct line therefore emits a hash for every deletion variant.
Lines are joined on that hash, and the candidate pairs are verified by edit distance.

Lines that produce the same variant by deleting at the same positions differ only at those positions, so they are
interchangeable as match candidates. The earliest one represents the group, so a million instances of one template
produce a million pairs instead of a quadratic number.
"""

from __future__ import annotations

import math
import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    isnull,
    lit,
    ltrim,
    posexplode,
    split,
    struct,
    xxhash64,
)

from touchledger.llm.arrays import (
    HASH_MULTIPLIER,
    WordSpans,
    iter_chunks,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
    slice_by_bytes,
)
from touchledger.llm.counting import BYTES_PER_WORD, CountLookup, map_with_counts
from touchledger.llm.frames import (
    join_results,
    deduplicate_texts,
    checkpoint_to_parquet,
    with_struct_fields,
    workspace,
)

_POSTINGS_SCHEMA = "text_id long, variant long, pattern long, deletions long, first_gap long, last_gap long"
_RESULT_COLUMNS = ("n_lines", "removed_lines", "kept_text")


class _DeletionLevel(NamedTuple):
    """Variants formed by deleting the word at position ``gap`` from a ``parent`` variant in the previous level."""

    line: np.ndarray
    parent: np.ndarray
    gap: np.ndarray
    polynomial: np.ndarray


def _build_deletion_levels(
    lines: pa.Array, max_edits: int, min_words: int
) -> list[_DeletionLevel]:
    """Enumerate each line's variants with up to ``max_edits`` words deleted, grouped by number of deletions.

    Lines use a polynomial hash over their word hashes. Deleting a word lowers the exponent of every later word, so
    each variant is hashed in constant time regardless of line length.
    """
    words = WordSpans.of(lines)
    starts, counts = words.bounds[:-1], words.counts
    powers = np.cumprod(np.full(counts.max(initial=0), HASH_MULTIPLIER))
    prefix_sums = np.cumulative_sum(
        words.hashes() * powers[concat_ranges(0, counts)], include_initial=True
    )
    levels = [
        _DeletionLevel(
            *[np.arange(len(lines))] * 2,
            np.zeros(len(lines), np.int64),
            np.diff(prefix_sums[words.bounds]),
        )
    ]
    for n_deleted in range(max_edits):
        prev_level = levels[-1]
        child_counts = (
            np.where(counts >= min_words, counts - n_deleted, 0)[prev_level.line]
            - prev_level.gap
        )
        parent = counts_to_group_ids(child_counts)
        gap = concat_ranges(prev_level.gap, child_counts)
        old_scale, new_scale = (
            np.uint64(pow(int(HASH_MULTIPLIER), -shift, 1 << 64))
            for shift in (n_deleted, n_deleted + 1)
        )
        end_sums = prefix_sums[words.bounds[1:]][prev_level.line]
        parent_terms = (
            prev_level.polynomial - end_sums * old_scale + end_sums * new_scale
        )
        word_terms = prefix_sums[:-1] * old_scale - prefix_sums[1:] * new_scale
        word_indices = (starts[prev_level.line] + n_deleted)[parent] + gap
        levels.append(
            _DeletionLevel(
                prev_level.line[parent],
                parent,
                gap,
                parent_terms[parent] + word_terms[word_indices],
            )
        )
    return levels


def _variant_keys(lines: pa.Array, max_edits: int, min_words: int) -> np.ndarray:
    levels = (
        level
        for chunk in slice_by_bytes(lines)
        for level in _build_deletion_levels(lines[chunk], max_edits, min_words)
    )
    return np.concatenate([mix64(level.polynomial) for level in levels])


def _build_postings(
    ids: pa.Array, levels: list[_DeletionLevel], count_of: CountLookup
) -> pa.RecordBatch:
    """Build one posting per line and non-unique last-level variant. ``pattern`` hashes its deletion positions."""
    line_indices = levels[-1].line
    keys = mix64(levels[-1].polynomial)
    shared_indices = np.flatnonzero(count_of(keys) > 1)
    shared_indices = shared_indices[
        np.lexsort((keys[shared_indices], line_indices[shared_indices]))
    ]
    run_starts = run_offsets(line_indices[shared_indices], keys[shared_indices])[:-1]
    ancestors = shared_indices
    gaps = levels[-1].gap[shared_indices]
    gaps_hash = np.zeros(len(shared_indices), np.uint64)
    for level in reversed(levels[1:]):
        ancestors, gaps = level.parent[ancestors], level.gap[ancestors]
        gaps_hash = mix64(gaps_hash + (gaps + 1).astype(np.uint64))
    return pa.record_batch(
        {
            "text_id": ids.take(line_indices[shared_indices[run_starts]]),
            "variant": keys[shared_indices[run_starts]].view(np.int64),
            "pattern": np.add.reduceat(gaps_hash, run_starts).view(np.int64),
            "deletions": np.full(len(run_starts), len(levels) - 1),
            "first_gap": np.minimum.reduceat(gaps, run_starts),
            "last_gap": np.maximum.reduceat(levels[-1].gap[shared_indices], run_starts),
        }
    )


def _find_shared_variants(
    block: pa.RecordBatch, count_of: CountLookup, max_edits: int, min_words: int
) -> pa.Table:
    batches = []
    for lines in iter_chunks([block]):
        levels = _build_deletion_levels(lines["text"], max_edits, min_words)
        batches += [
            _build_postings(lines["text_id"], levels[: n_deleted + 1], count_of)
            for n_deleted in range(len(levels))
        ]
    return pa.Table.from_batches(batches)


def _within_edit_distance(one: list[bytes], other: list[bytes], max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two word lists is at most ``max_edits``."""
    if max_edits == 0 or one == other:
        return one == other
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b),
        min(len(one), len(other)),
    )
    return any(
        _within_edit_distance(
            one[prefix_len + a :], other[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _candidates(postings: DataFrame, max_edits: int) -> DataFrame:
    """Generate candidate pairs of lines that share a variant.

    Each line is paired with its pattern's representative (the earliest line), and each representative with the
    earlier representatives of the variant's other patterns.
    """
    representatives = postings.groupBy(
        "variant", "pattern", "deletions", "first_gap", "last_gap"
    ).agg(F.min(struct("place", "text_id")).alias("head"))
    representatives = checkpoint_to_parquet(representatives, "heads")
    same_pattern = postings.join(representatives, ["variant", "pattern"]).select(
        "text_id", "head.text_id"
    )
    # A deletion from each line counts as a single edit (a substitution) only if both are at the same position.
    cross_pattern = (
        representatives.alias("late")
        .join(representatives.alias("early"), "variant")
        .where("early.head < late.head")
    )
    cross_pattern = cross_pattern.where(
        f"late.deletions + early.deletions <= {max_edits} "
        "OR late.first_gap <= early.last_gap AND early.first_gap <= late.last_gap"
    )
    pairs = same_pattern.union(
        cross_pattern.select("late.head.text_id", "early.head.text_id")
    ).toDF("later", "earlier")
    return pairs.where("later <> earlier").distinct()


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the ``text_id`` of each distinct line within ``max_edits`` of an earlier line."""
    postings = map_with_counts(
        lines.select("text_id", "size", "text"),
        partial(_variant_keys, max_edits=max_edits, min_words=min_words),
        partial(_find_shared_variants, max_edits=max_edits, min_words=min_words),
        _POSTINGS_SCHEMA,
        expected_keys=F.pow(col("size") / BYTES_PER_WORD, max(max_edits, 1))
        / math.factorial(max_edits),
    )
    postings = checkpoint_to_parquet(
        postings.join(lines.select("text_id", "place"), "text_id"), "postings"
    )
    pairs = checkpoint_to_parquet(_candidates(postings, max_edits), "pairs")
    for side in ("later", "earlier"):
        pairs = pairs.join(
            lines.select("text_id", "text").toDF(side, f"{side}_text"), side
        )

    @arrow_udf("boolean")
    def is_near_duplicate(later: pa.Array, earlier: pa.Array) -> pa.Array:
        text_pairs = zip(
            *(
                column.cast(pa.large_binary()).to_pylist()
                for column in (later, earlier)
            ),
            strict=True,
        )
        return pa.array(
            [
                _within_edit_distance(left.split(), right.split(), max_edits)
                for left, right in text_pairs
            ],
            pa.bool_(),
        )

    return pairs.where(is_near_duplicate("later_text", "earlier_text")).select(
        col("later").alias("text_id")
    )


def _filter_lines(texts: pa.Array, kept_line_numbers: pa.Array) -> pa.StructArray:
    """Filter each text to its blank lines and the lines listed in ``kept_line_numbers``."""
    line_counts = []
    removed_lines = []
    kept_texts = []
    for text, line_numbers in zip(
        texts.cast(pa.large_binary()).to_pylist(),
        kept_line_numbers.to_pylist(),
        strict=True,
    ):
        lines, kept_indices = [] if text is None else text.split(b"\n"), set(
            line_numbers or ()
        )
        removed_indices = {
            i for i, line in enumerate(lines) if i not in kept_indices and line.strip()
        }
        line_counts.append(len(lines))
        removed_lines.append(sorted(removed_indices))
        kept_texts.append(
            b"\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
            if removed_indices
            else text
        )
    columns = (
        pa.array(line_counts, pa.int32()),
        pa.array(removed_lines, pa.list_(pa.int32())),
        pa.array(kept_texts, pa.binary()),
    )
    return pa.StructArray.from_arrays(
        [*columns[:2], columns[2].view(pa.string())], _RESULT_COLUMNS
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines within ``max_edits`` word insertions, deletions or substitutions of an earlier input line.

    Lines are split on line feeds and ordered by document id, then position; duplicates within a document also count.
    Words are split on ASCII whitespace. A line with fewer than ``min_words`` words must appear in full in the line it
    matches, since even one word is too large a fraction of it. Blank lines are always kept. A line of ``n`` words has
    about ``n ** max_edits`` variants, so more than one edit is practical only for short lines.

    Adds ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``kept_text``. A null text has no lines and stays
    null. Lines and texts are never truncated. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get identical results. Empty input gives
    empty output. Input columns named like an output column are overwritten; all others pass through.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words.")
    doc_key = struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
    with workspace(docs.sparkSession, "lines") as persist_result:
        lines = docs.select(doc_key.alias("document"), col(text_col).alias("whole"))
        lines = lines.select(
            "document", posexplode(split("whole", "\n")).alias("number", "text")
        )
        lines = lines.where(ltrim("text", lit(string.whitespace)) != "")
        lines = deduplicate_texts(
            lines, F.min(struct("document", "number")).alias("place")
        )
        deduplicated = lines.join(
            _find_near_duplicates(lines, max_edits, min_words), "text_id", "left_anti"
        )
        kept_lines_by_doc = persist_result(
            deduplicated.groupBy("place.document").agg(
                collect_list("place.number").alias("originals")
            )
        )

    @arrow_udf("n_lines int, removed_lines array<int>, kept_text string")
    def filter_lines_udf(texts: pa.Array, kept_line_numbers: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _filter_lines(texts[chunk], kept_line_numbers[chunk])
                for chunk in slice_by_bytes(texts)
            ]
        )

    # Spark would inline a deterministic UDF into a downstream filter and run it twice, in two Python workers per task.
    nondeterministic_udf = filter_lines_udf.asNondeterministic()
    results = join_results(
        docs,
        doc_key,
        kept_lines_by_doc,
        lambda result: {"kept_text": nondeterministic_udf(text_col, result.originals)},
    )
    return with_struct_fields(results, col("kept_text"), *_RESULT_COLUMNS)
