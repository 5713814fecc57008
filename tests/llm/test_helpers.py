"""Tests for word hashing, corpus-wide counts and connected components."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    reference_components,
    random_text,
    words_of,
)
from touchledger.llm import counting
from touchledger.llm.arrays import WordSpans, slice_by_bytes
from touchledger.llm.components import connected_components
from touchledger.llm.frames import deduplicate_documents
from touchledger.sources.tables import create_local_df


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab\0é😀\xa0 \t\n\x0b\x1c", max_size=40), max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert spans.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(WordSpans.of(pa.array(variants)).hashes())) == 100


def test_slice_by_bytes_covers_all_texts_without_splitting_them():
    assert slice_by_bytes(pa.array(["aaa", None, "b" * 30, "c", "dd"]), 4) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert slice_by_bytes(pa.array([], pa.string())) == []


def test_counts_are_aggregated_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(counting, "_BLOCK_KEYS", 200)
    texts = [random_text(Random(seed), 30) for seed in range(120)]

    def hash_words(block):
        return WordSpans.of(block).hashes()

    def attach_counts(block, lookup_counts):
        words = [word for text in block["text"].to_pylist() for word in text.split()]
        return pa.table(
            {"word": words, "total": lookup_counts(hash_words(block["text"]))}
        )

    deduped_df = deduplicate_documents(
        create_documents_df(spark, enumerate(texts)), "doc_id", "text"
    )
    totals = (
        counting.map_with_counts(
            deduped_df, hash_words, attach_counts, "word string, total long"
        )
        .distinct()
        .collect()
    )
    assert sorted(totals) == sorted(Counter(" ".join(texts).split()).items())


def test_connected_components_on_chain_star_and_random_graphs(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(700, 999)]
    edges += [
        tuple(pair)
        for pair in np.random.default_rng(0).integers(2000, 2100, (70, 2)).tolist()
    ]
    edges = [(src, dst) for src, dst in edges if src != dst]
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "one long, other long")
        ).collect()
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert len(set(labels.values())) == len(set(expected.values()))
    assert all(expected[label] == expected[node] for node, label in labels.items())
