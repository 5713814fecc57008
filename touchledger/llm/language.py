"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C, 1990).

Training uses Spark to count, per language, the bytes that follow each context of up to ``order`` bytes in the labelled
texts. The counts are fixed after training. Each byte is encoded in the longest context in which it was observed, after
escaping from each longer context and excluding the bytes those contexts predict. The predicted language is the one
that encodes the text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from touchledger.llm.arrays import slice_by_bytes, to_utf8_buffer
from touchledger.llm.frames import checkpoint_to_parquet, with_struct_fields
from touchledger.sources.scratch import scratch_scope

UNDETERMINED = "und"
_CHUNK_BYTES = 4 << 20
_MAX_ORDER = 6


class ContextTreeLevel(NamedTuple):
    """One level of a context tree.

    Each n-gram packs a context and its next byte into an integer. ``grams`` and ``contexts`` are both sorted.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * n_bytes) - 1)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes, and the text offsets. Left-pads texts with 0xFF."""
    data, offsets = to_utf8_buffer(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    grams = np.ndarray(len(data), ">i8", padded, strides=1).astype(np.int64)
    for position in range(order):
        grams[offsets[:-1][np.diff(offsets) > position] + position] |= -1 << 8 * (
            position + 1
        )
    return _last_bytes(grams, order + 1), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
                grams, counts = pc.value_counts(
                    _extract_ngrams(texts[chunk], order)[0]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _build_context_tree(
    depths: np.ndarray, grams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextTreeLevel]:
    """Build a tree of code lengths from one language's counts, which must be sorted by n-gram.

    Any byte observed in a context is also observed in that context's suffix. Excluding those bytes from the suffix
    scales all remaining probabilities by the same factor, which is included in the longer context's escape cost.
    """
    tree, suffix_counts, suffix_mass = [], None, None
    for depth in range(order + 1):
        level_grams = grams[depths == depth]
        level_counts = counts[depths == depth].astype(np.float64)
        contexts, context_indices, n_distinct = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        mass = np.bincount(context_indices, level_counts) + n_distinct
        if depth:
            excluded_counts = suffix_counts[
                np.searchsorted(tree[-1].grams, _last_bytes(level_grams, depth))
            ]
            suffix_indices = np.searchsorted(
                tree[-1].contexts, _last_bytes(contexts, depth - 1)
            )
            excluded_prob = (
                np.bincount(context_indices, excluded_counts)
                / suffix_mass[suffix_indices]
            )
        else:
            excluded_prob = np.minimum(n_distinct, 255) / 256
        escape_bits = -np.log2(n_distinct / mass / (1 - excluded_prob))
        tree.append(
            ContextTreeLevel(
                level_grams,
                -np.log2(level_counts / mass[context_indices]),
                contexts,
                escape_bits,
            )
        )
        suffix_counts, suffix_mass = level_counts, mass
    return tree


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted ``keys``, and the indices of the matching keys."""
    indices = np.searchsorted(keys, queries)
    is_found = indices < len(keys)
    is_found[is_found] = keys[indices[is_found]] == queries[is_found]
    return is_found, indices[is_found]


def _ngram_code_lengths(tree: list[ContextTreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte. Unseen bytes fall back to a uniform 1/256 probability."""
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for depth, level in reversed(list(enumerate(tree))):
        is_seen, indices = _search_sorted(
            level.grams, _last_bytes(grams[pending], depth + 1)
        )
        bits[pending[is_seen]] += level.gram_bits[indices]
        pending = pending[~is_seen]
        has_context, indices = _search_sorted(
            level.contexts, _last_bytes(grams[pending] >> 8, depth)
        )
        bits[pending[has_context]] += level.escape_bits[indices]
    bits[pending] += 8
    return bits


def _code_lengths(trees: list[list[ContextTreeLevel]], texts: pa.Array) -> np.ndarray:
    """Return each text's code length in bits under each tree, scoring each distinct n-gram once per tree."""
    grams, offsets = _extract_ngrams(texts, len(trees[0]) - 1)
    encoded = pa.array(grams).dictionary_encode()
    non_empty = np.flatnonzero(np.diff(offsets))
    lengths = np.zeros((len(texts), len(trees)))
    for tree_index, tree in enumerate(trees):
        bits = _ngram_code_lengths(tree, encoded.dictionary.to_numpy()).take(
            encoded.indices.to_numpy()
        )
        lengths[non_empty, tree_index] = np.add.reduceat(bits, offsets[non_empty])
    return lengths


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier with one static context tree per language."""

    trees: dict[str, list[ContextTreeLevel]]

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability across all languages (``score``) and the text's total ``code_bits`` in it.

        Null texts and texts without letters get ``und``, a score of 0 and null ``code_bits``, as do all texts if the
        model has no languages. Ties are broken alphabetically. Duplicate rows get identical results, and empty input
        returns an empty DataFrame. Result columns overwrite input columns of the same name; all other columns are
        preserved.
        """
        result_schema = "lang_pred string, score double, code_bits double"
        default_result = struct(lit(UNDETERMINED), lit(0), lit(None)).cast(
            f"struct<{result_schema}>"
        )
        languages = sorted(self.trees)
        # Broadcast plain tuples so executors can unpickle them without this package installed.
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(
            [list(map(tuple, self.trees[name])) for name in languages]
        )

        @arrow_udf(result_schema)
        def predict_language(texts: pa.Array) -> pa.Array:
            trees = [
                [ContextTreeLevel(*level) for level in tree]
                for tree in broadcast_trees.value
            ]
            bits = np.concatenate(
                [
                    _code_lengths(trees, texts[chunk])
                    for chunk in slice_by_bytes(texts, _CHUNK_BYTES)
                ]
            )
            min_bits = bits.min(1)
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            return pa.record_batch(
                {
                    "lang_pred": pc.if_else(
                        has_letter,
                        pa.array(languages).take(bits.argmin(1)),
                        UNDETERMINED,
                    ),
                    "score": pc.if_else(
                        has_letter, 1 / np.exp2(min_bits[:, None] - bits).sum(1), 0.0
                    ),
                    "code_bits": pc.if_else(has_letter, min_bits, None),
                }
            ).to_struct_array()

        return with_struct_fields(
            docs,
            predict_language(text_col) if languages else default_result,
            "lang_pred",
            "score",
            "code_bits",
        )


def _prune_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Keep at most ``max_nodes`` nodes, preferring those with the highest relative frequency in their language.

    An n-gram is never more frequent than its suffixes, so pruning preserves the tree structure.
    """
    totals = nodes.where("depth = 0").groupBy("lang").agg(F.sum("count").alias("total"))
    if totals.count() > max_nodes // 256:
        raise ValueError("max_nodes must allow at least 256 nodes for each language.")
    scored_nodes = nodes.join(broadcast(totals), "lang").withColumn(
        "rarity", expr("floor(4 * log2(total / count))")
    )
    histogram = (
        scored_nodes.groupBy("rarity")
        .agg(count("*").alias("nodes"))
        .orderBy("rarity")
        .collect()
    )
    cutoff = np.searchsorted(
        np.cumsum([row.nodes for row in histogram]), max_nodes, side="right"
    )
    return scored_nodes.where(
        col("rarity").isin([row.rarity for row in histogram[:cutoff]])
    ).select(*nodes.columns)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_nodes: int = 2_000_000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on the full text of all labelled documents, using contexts of up to ``order`` bytes.

    The model is broadcast, so it is pruned by relative frequency to at most ``max_nodes`` n-grams. Pruned n-grams are
    encoded through escapes, like unseen bytes. Rows with a null language or null or empty text are ignored, and
    duplicate rows are counted each time. Empty input produces a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {_MAX_ORDER}.")
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    ).dropna()
    ngram_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    ngram_counts = ngram_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = ngram_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
    nodes = suffixes.groupBy(
        "lang", "depth", expr("gram & (shiftleft(1L, 8 * depth + 8) - 1) AS gram")
    )
    with scratch_scope(docs.sparkSession):
        counts = _prune_nodes(
            checkpoint_to_parquet(nodes.agg(F.sum("count").alias("count")), "contexts"),
            max_nodes,
        ).toArrow()
    counts = counts.sort_by("gram")
    trees = {}
    for language in counts["lang"].unique():
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        trees[language.as_py()] = _build_context_tree(
            *(language_counts[name].to_numpy() for name in ("depth", "gram", "count")),
            order,
        )
    return LanguageModel(trees)
