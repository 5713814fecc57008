"""Tests that the deletion-neighbourhood join removes the same lines as a brute-force scan of all earlier lines."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    words_of,
)
from tests.support import collect_sorted
from touchledger.llm import lines
from touchledger.llm.lines import remove_repeated_lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, max_edits):
    rng = Random(max_edits)
    all_lines = [random_text(rng, rng.randint(8, 12)) for _ in range(15)]
    all_lines += [" ".join(rng.choices("aab", k=rng.randint(6, 9))) for _ in range(120)]
    all_lines += [
        apply_random_edits(rng, rng.choice(all_lines), rng.randrange(4))
        for _ in range(165)
    ]
    rng.shuffle(all_lines)
    texts = [
        "\n".join(all_lines[start : start + 5]) for start in range(0, len(all_lines), 5)
    ]

    rows_by_id = collect_by_id(
        remove_repeated_lines(
            create_documents_df(spark, enumerate(texts)), max_edits, min_words=3
        )
    )
    seen_lines = []
    for doc_id, text in enumerate(texts):
        expected_removed = []
        for line_index, words in enumerate(map(words_of, text.split("\n"))):
            if any(
                edit_distance(words, seen_words) <= max_edits
                for seen_words in seen_lines
            ):
                expected_removed.append(line_index)
            seen_lines.append(words)
        expected_text = "\n".join(
            line
            for line_index, line in enumerate(text.split("\n"))
            if line_index not in expected_removed
        )
        assert (rows_by_id[doc_id].removed_lines, rows_by_id[doc_id].kept_text) == (
            expected_removed,
            expected_text,
        )


def test_short_line_exact_matching_and_edge_case_rows(spark):
    rows = [
        (None, "Yes it is\nmine"),
        *[(1, "Yes it is\n\nNo it is\n\n Yes  it is\r\n")] * 2,
        (2, None),
        (3, ""),
    ]
    rows += [(4, "tied\none"), (4, "tied\nother")]
    actual = collect_sorted(
        remove_repeated_lines(create_documents_df(spark, rows)),
        "doc_id",
        "n_lines",
        "removed_lines",
        "kept_text",
    )
    assert actual[:-2] == [
        (None, 2, [0], "mine"),
        *[(1, 6, [4], "Yes it is\n\nNo it is\n\n")] * 2,
        (2, 0, [], None),
        (3, 1, [], ""),
    ]
    assert [row[2] for row in actual[-2:]] == [[], [0]]


def test_templated_lines_generate_one_candidate_pair_each(spark, monkeypatch):
    original_candidates = lines._candidates
    candidate_dfs = []

    def candidates_spy(*args):
        candidate_dfs.append(original_candidates(*args))
        assert candidate_dfs[-1].count() == 999
        return candidate_dfs[-1]

    monkeypatch.setattr(lines, "_candidates", candidates_spy)
    rows = [
        (n, f"You are visitor number {n} of this very fine site") for n in range(1000)
    ]
    assert collect_sorted(
        remove_repeated_lines(create_documents_df(spark, rows)).where(
            "kept_text <> ''"
        ),
        "doc_id",
    ) == [(0,)]
    assert candidate_dfs
