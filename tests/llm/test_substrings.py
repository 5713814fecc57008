"""Test that recompression finds the same repeated windows as a brute-force lookup of all windows."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    words_of,
)
from tests.support import collect_sorted
from touchledger.llm.arrays import mix64
from touchledger.llm.substrings import remove_repeated_passages, compute_window_anchors


@pytest.mark.parametrize("window", [1, 4, 7, 13, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 1000])
def test_window_anchor_is_independent_of_context(window, alphabet):
    rng = np.random.default_rng(window)
    passages = rng.integers(0, alphabet, (500, window))

    def compute_padded_anchors():
        gap = rng.integers(0, 9)
        words = np.hstack([passages, rng.integers(0, alphabet, (500, gap))]).ravel()
        return compute_window_anchors(
            mix64(words.astype(np.uint64) + 1), np.arange(500) * (window + gap), window
        )

    assert (
        compute_padded_anchors().tolist()
        == compute_padded_anchors().tolist()
        == compute_padded_anchors().tolist()
    )


def test_long_windows_map_to_few_distinct_anchors():
    anchors = compute_window_anchors(
        mix64(np.arange(1, 20_000, dtype=np.uint64)), np.arange(19_000), 50
    )
    assert len(set(anchors.tolist())) < 0.5 * len(anchors)


@pytest.mark.parametrize("window", [13, 50])
def test_removed_words_match_brute_force_reference(spark, window):
    rng = Random(window)
    texts = (
        [random_text(rng, 200) for _ in range(8)]
        + ["la " * n for n in (12, 13, 70, 49, 50)]
        + ["ab c " * 40] * 2
    )
    texts += [" ".join(rng.choices("xy", k=150)) for _ in range(20)]
    for _ in range(200):
        words = rng.choice(texts).split(" ")
        excerpt = " ".join(
            words[rng.randrange(len(words)) :][
                : rng.choice((12, 13, 14, 49, 50, 51, 120))
            ]
        )
        texts.append(
            f"{random_text(rng, rng.randrange(9))} {apply_random_edits(rng, excerpt, rng.randrange(2))}\n{random_text(rng, 3)}"
        )
    rng.shuffle(texts)

    results = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)), window)
    )
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + n
            for start, key in enumerate(windows)
            if key in seen
            for n in range(window)
        }
        seen.update(windows)
        row = results[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [n for span in row.removed_spans for n in range(*span)] == sorted(
            removed
        )
        assert words_of(row.kept_text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
    assert sum(row.n_removed > 0 for row in results.values()) > 10


def test_preserves_whitespace_and_handles_edge_cases(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (2, " x\ta b\nc  y\n"),
        (3, None),
        (None, "a b c"),
    ]
    rows += [(None, "p q r"), (4, "p q r p q r"), (5, "a b"), (6, "a b")]
    assert collect_sorted(
        remove_repeated_passages(create_documents_df(spark, rows), 3),
        "doc_id",
        "kept_text",
    ) == [
        *[
            (None, "a b c"),
            (None, "p q r"),
            (1, "a b c"),
            (1, "a b c"),
            (1, "a b c d"),
            (2, " x\ty\n"),
            (3, ""),
        ],
        *[(4, "p q r p q r"), (5, "a b"), (6, "a b")],
    ]
