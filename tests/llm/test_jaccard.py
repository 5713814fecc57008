"""Tests that the filtered Jaccard join produces the same clusters as a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    reference_components,
    random_text,
)
from tests.support import collect_sorted
from touchledger.llm import jaccard
from touchledger.llm.jaccard import group_similar_documents


def shingle_set(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "_SLICE_ROWS", 3)
    rng = Random(width)
    texts = [random_text(rng, rng.choice((2, 5, 30, 60, 120))) for _ in range(25)]
    texts += [random_text(rng, rng.randint(1, 12), "a") for _ in range(40)]
    for _ in range(350):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice((0, 1, 1, 2, 3, 9)))
        )
    texts += [text.upper().replace(" ", "\t\n") for text in texts[:20]]
    rng.shuffle(texts)
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    expected = reference_components(range(len(texts)), edges)
    result_df = group_similar_documents(
        create_documents_df(spark, enumerate(texts)), width, percent / 100
    )
    assert collect_sorted(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (n, len(shingle_sets[n]), expected[n], expected[n] == n)
        for n in range(len(texts))
    ]


def test_inclusive_threshold_and_edge_case_rows(spark):
    def numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = [
        (1, numbered_words("a", 20)),
        (2, numbered_words("a", 17)),
        (3, numbered_words("b", 20)),
        (4, numbered_words("b", 16)),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    rows += [
        (None, numbered_words("a", 20)),
        (None, "alone"),
        (8, "twice"),
        (8, "twice"),
        (9, "one id"),
        (9, "ONE ID"),
    ]
    result_df = group_similar_documents(create_documents_df(spark, rows), 1, 0.85)
    assert collect_sorted(result_df, "doc_id", "component_id", "kept") == [
        *[(None, None, True), (None, 1, False), (1, 1, True), (2, 1, False)],
        *[(n, n, True) for n in (3, 4, 5, 6, 7, 8, 8)],
        *[(9, 9, False), (9, 9, True)],
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_verification(spark, monkeypatch):
    original_verify = jaccard._verified
    verified_pairs = []

    def verify_spy(pairs_df, *args):
        verified_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rng = Random(1)
    base_text = random_text(rng, 300)
    rows_by_id = collect_by_id(
        group_similar_documents(
            create_documents_df(
                spark, [(n, apply_random_edits(rng, base_text, 1)) for n in range(500)]
            )
        )
    )
    assert {row.component_id for row in rows_by_id.values()} == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * 500
