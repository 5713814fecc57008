"""Exact Jaccard similarity self-join on word n-grams, with matches grouped into connected components.

Each document's shingles are sorted by ascending corpus frequency. Two documents that meet the threshold must share a
shingle in their prefixes, so only the prefixes are joined. Length, positional and suffix filters then prune candidate
pairs before their full sets are fetched (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

Thousands of near duplicates would still produce millions of matching pairs. To avoid this, documents that share a
prefix shingle are first compared with a single hub document, and the join then runs only between documents that are
still in different components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from touchledger.llm.arrays import (
    HASH_MULTIPLIER,
    WordSpans,
    counts_to_offsets,
    distinct_per_group,
    hash_windows,
    to_list_array,
    concat_ranges,
)
from touchledger.llm.components import connected_components, relabel_nodes
from touchledger.llm.counting import CountLookup, map_with_counts
from touchledger.llm.frames import (
    join_results,
    digest,
    deduplicate_documents,
    checkpoint_to_parquet,
    text_or_empty,
    workspace,
)

_SUFFIX_PARTS = 8
_SLICE_ROWS = 256
_SHINGLE_SETS_SCHEMA = (
    "text_id long, n_shingles long, shared array<long>, "
    "prefix array<struct<shingle long, remaining long, suffix array<int>>>"
)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the text index of each hash."""
    words = WordSpans.of(texts, lower=True)
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = counts_to_offsets(padded_counts)
    padded = np.full(offsets[-1], HASH_MULTIPLIER)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_counts - width + 1, 0)
    return distinct_per_group(
        hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)], counts
    )


def _build_ordered_sets(
    block: pa.RecordBatch, count_of: CountLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Return each text's set size, the shingles it shares with other texts, and the shared shingles in its prefix.

    Each prefix entry includes the number of shingles ``remaining`` (itself included) and a histogram of the subsequent
    shingles over fixed hash buckets. Both lists are empty if the text's prefix contains no shared shingles.
    """
    shingles, text_indices = _hash_shingles(block["text"], width)
    frequency = count_of(shingles)
    sizes = np.bincount(text_indices, minlength=len(block))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(text_indices[frequency > 1], minlength=len(block))
    n_shared[n_shared < min_overlap] = 0

    shared_indices = np.flatnonzero((frequency > 1) & (n_shared > 0)[text_indices])
    shared_indices = shared_indices[
        np.lexsort((frequency[shared_indices], text_indices[shared_indices]))
    ]
    shingles, text_indices = shingles[shared_indices], text_indices[shared_indices]
    ends = counts_to_offsets(n_shared)[1:][text_indices]
    remaining = ends - np.arange(len(shingles))
    prefix_indices = np.flatnonzero(remaining >= min_overlap[text_indices])
    bucket_cumsums = (
        counts_to_offsets(shingles % _SUFFIX_PARTS == bucket)
        for bucket in range(_SUFFIX_PARTS)
    )
    suffix_counts = np.column_stack(
        [
            cumsum[ends[prefix_indices]] - cumsum[prefix_indices + 1]
            for cumsum in bucket_cumsums
        ]
    ).astype(np.int32)
    prefix = pa.StructArray.from_arrays(
        [
            shingles[prefix_indices].view(np.int64),
            remaining[prefix_indices],
            to_list_array(
                suffix_counts.ravel(), np.full(len(prefix_indices), _SUFFIX_PARTS)
            ),
        ],
        ["shingle", "remaining", "suffix"],
    )
    return pa.table(
        {
            "text_id": block["text_id"],
            "n_shingles": sizes,
            "shared": to_list_array(shingles.view(np.int64), n_shared),
            "prefix": to_list_array(
                prefix, np.bincount(text_indices[prefix_indices], minlength=len(block))
            ),
        }
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given two sets' overlap and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _passes_filters(threshold: Fraction) -> Column:
    """Check whether postings ``one`` and ``other`` pass the length, positional and suffix filters.

    Assumes the postings are for the first shingle that the two sets share.
    """
    left, right = col("one"), col("other")
    total_size = left.n_shingles + right.n_shingles
    length_bound = least(left.n_shingles, right.n_shingles)
    position_bound = least(left.remaining, right.remaining)
    suffix_bound = sum(
        (least(left.suffix[i], right.suffix[i]) for i in range(_SUFFIX_PARTS)),
        lit(1).cast("long"),
    )
    length_ok, position_ok, suffix_ok = (
        _meets_threshold(bound, total_size, threshold)
        for bound in (length_bound, position_bound, suffix_bound)
    )
    return length_ok & position_ok & suffix_ok


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index: one row per text and prefix shingle, with the shingle's ``hub`` and posting counts.

    In the smaller set of a matching pair, the first shared shingle occurs early enough to also match a set of equal
    size. ``leads`` flags these postings. Shingles with no leading posting cannot generate a pair and are dropped.
    """
    postings = sets.select("text_id", "n_shingles", inline("prefix")).select(
        "shingle",
        _meets_threshold(col("remaining"), 2 * col("n_shingles"), threshold).alias(
            "leads"
        ),
        struct(
            (col("n_shingles") - col("remaining")).alias("position"),
            "n_shingles",
            "text_id",
            "remaining",
            "suffix",
        ).alias("posting"),
    )
    hubs = postings.groupBy("shingle").agg(
        F.min(when(col("leads"), col("posting"))).alias("hub"),
        count_if("leads").alias("n_leading"),
        count_if(~col("leads")).alias("n_trailing"),
    )
    hubs = checkpoint_to_parquet(
        hubs.where("n_leading > 0 AND n_leading + n_trailing > 1"), "hubs"
    )
    return checkpoint_to_parquet(postings.join(hubs, "shingle"), "postings")


def _candidates(posting_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    id_cols = ("one.text_id", "other.text_id")
    pairs = posting_pairs.where(_passes_filters(threshold))
    return (
        pairs.select(least(*id_cols).alias("one"), greatest(*id_cols).alias("other"))
        .where("one < other")
        .distinct()
    )


def _cross_component_candidates(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return posting pairs that share a shingle, are in different components and include a leading posting.

    At least one posting in each pair is outside the hub's component, so the left side of the join is limited to those.
    The join key is salted with ``slice`` to spread frequent shingles across tasks.
    """
    labelled = postings.withColumns(
        {"component": col("posting.text_id"), "hub": col("hub.text_id")}
    )
    labelled = checkpoint_to_parquet(
        relabel_nodes(labelled, components, "component", "hub"), "postings"
    )
    n_slices = ceil(
        when(col("leads"), col("n_leading")).otherwise(col("n_trailing")) / _SLICE_ROWS
    )
    leads_to_match = when(col("leads"), lit([True, False])).otherwise(lit([True]))
    outside_hub_component = (
        labelled.where("component <> hub")
        .withColumn("leads", explode(leads_to_match))
        .where(n_slices > 0)
    )
    left = outside_hub_component.select(
        "shingle",
        "leads",
        explode(sequence(lit(0), n_slices - 1)).alias("slice"),
        col("component").alias("own_component"),
        col("posting").alias("one"),
    )
    right = labelled.select(
        "shingle",
        "leads",
        pmod(xxhash64("posting.text_id"), n_slices).alias("slice"),
        "component",
        col("posting").alias("other"),
    )
    return left.join(right, ["shingle", "leads", "slice"]).where(
        "own_component <> component"
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(
            sets.select("text_id", "n_shingles", "shared").toDF(
                side, f"{side}_size", f"{side}_set"
            ),
            side,
        )
    overlap = size(array_intersect("one_set", "other_set")).cast("long")
    return pairs.where(
        _meets_threshold(overlap, col("one_size") + col("other_size"), threshold)
    ).select("one", "other")


def _assign_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    postings = _build_postings(sets, threshold)
    hub_pairs = checkpoint_to_parquet(
        _candidates(postings.selectExpr("posting AS one", "hub AS other"), threshold),
        "pairs",
    )
    hub_components = connected_components(_verified(hub_pairs, sets, threshold))
    remaining_pairs = _candidates(
        _cross_component_candidates(postings, hub_components), threshold
    ).join(hub_pairs, ["one", "other"], "left_anti")
    merged_components = connected_components(
        relabel_nodes(
            _verified(remaining_pairs, sets, threshold), hub_components, "one", "other"
        )
    )
    members = sets.select("text_id", "n_shingles", col("text_id").alias("component"))
    return relabel_nodes(
        relabel_nodes(members, hub_components, "component"),
        merged_components,
        "component",
    )


def group_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by 64-bit hash. Adds
    ``n_shingles``, ``component_id`` (the minimum id in the document's component) and ``kept``, which flags the
    component's representative document.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank texts have no shingles, match
    nothing and are kept. Texts are never truncated. Null ids sort last, so ``component_id`` is null only if every id in
    the component is null. Ties on id are broken by the smallest digest. Rows with the same id and text get identical
    results, and empty input returns an empty DataFrame. Result columns overwrite input columns of the same name; all
    other columns are preserved.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
    doc_id = col(id_col)
    with workspace(docs.sparkSession, "similar") as persist_result:
        texts = deduplicate_documents(docs, id_col, text_col)
        sets = map_with_counts(
            texts.select("text_id", "size", "text"),
            lambda block: _hash_shingles(block, shingle_words)[0],
            partial(
                _build_ordered_sets, width=shingle_words, threshold=threshold_fraction
            ),
            _SHINGLE_SETS_SCHEMA,
        )
        members = _assign_components(
            checkpoint_to_parquet(sets, "sets"), threshold_fraction
        )
        members = checkpoint_to_parquet(
            members.join(texts.select("text_id", "digest", "first_id"), "text_id"),
            "members",
        )
        representatives = members.groupBy("component").agg(
            F.min(
                struct(isnull("first_id").alias("lacks_id"), "first_id", "digest")
            ).alias("leader")
        )
        groups = persist_result(
            members.join(
                checkpoint_to_parquet(representatives, "leaders"), "component"
            ).selectExpr(
                "digest",
                "n_shingles",
                "leader.first_id AS component_id",
                "digest = leader.digest AS is_leader",
            )
        )

    def build_result_columns(group: Column) -> dict[str, Column]:
        is_blank = group.n_shingles == 0
        return {
            "n_shingles": group.n_shingles,
            "component_id": when(is_blank, doc_id).otherwise(group.component_id),
            "kept": is_blank
            | (group.is_leader & doc_id.eqNullSafe(group.component_id)),
        }

    return join_results(
        docs, digest(text_or_empty(text_col)), groups, build_result_columns
    )
