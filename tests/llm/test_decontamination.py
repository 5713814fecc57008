"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import collect_by_id, create_documents_df, random_text
from touchledger.llm import decontamination
from touchledger.llm.decontamination import flag_contamination
from touchledger.sources.tables import create_local_df

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {b} walks {y} {unit} to the river. "
    "If {c} then gives {z} apples to {d}, how much further has {e} walked than {f}?"
)
ARITHMETIC_TEXT = "12 + 30 + 7 + 41 makes 90 and 5 + 6 makes 11"
CHINESE_TEXT = "一艘船从港口出发向东航行了很久才看见灯塔"


def make_question(a="Alice", b="Bob", x=3, y=7, unit="miles", **overrides):
    values = {
        "a": a,
        "b": b,
        "c": a,
        "d": b,
        "e": b,
        "f": a,
        "x": x,
        "y": y,
        "z": x,
        "unit": unit,
    }
    return QUESTION_TEMPLATE.format(**values | overrides)


BENCHMARK_ITEMS = [
    (5, make_question()),
    (4, make_question()),
    (6, "Which river runs through the capital?"),
    (7, "Why not?"),
    (8, None),
]
BENCHMARK_ITEMS += [
    (9, ARITHMETIC_TEXT),
    (10, CHINESE_TEXT),
    (None, "an item that nobody has given any id so far"),
]
CASES = {
    "verbatim": (make_question(), 4, False),
    "upper case": (make_question().upper(), 4, False),
    "other spacing and punctuation": (
        make_question().replace(" ", " \n").replace(",", " —"),
        4,
        False,
    ),
    "other numbers": (make_question(x="12.5", y="forty"), 4, True),
    "other names and units": (make_question("Mary Jane", "Özlem", unit="km"), 4, True),
    "lower case with other numbers": (make_question(x=8, y=9).lower(), 4, True),
    "one word changed": (make_question().replace("river", "lake"), 4, False),
    "a short item": ("which river runs through the capital", 6, False),
    "an item of little but numbers": (ARITHMETIC_TEXT, 9, False),
    "a script without spaces": (f"他说{CHINESE_TEXT}然后", 10, False),
    "one name in place of two": (
        make_question("Carol", "Carol", 4, 5, "km"),
        None,
        False,
    ),
    "a name that changes halfway": (
        make_question("Carol", "Dave", 4, 5, "km", c="Erin"),
        None,
        False,
    ),
    "a number that changes halfway": (
        make_question("Carol", "Dave", 4, 5, "km", z=6),
        None,
        False,
    ),
    "a few words of an item": (" ".join(make_question().split()[:9]), None, False),
    "an item too short to tell": ("Why not?", None, False),
    "nothing": ("", None, False),
}


def run_flag_contamination(spark, items):
    rng = Random(0)
    texts = [
        f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}"
        for passage, *_ in CASES.values()
    ]
    texts += [
        f"{make_question()} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[-1][1]}",
        "Which river runs",
        "through the capital?",
    ]
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    return collect_by_id(
        flag_contamination(create_documents_df(spark, enumerate(texts)), benchmark_df)
    )


@pytest.fixture(scope="module")
def findings(spark):
    return run_flag_contamination(spark, BENCHMARK_ITEMS)


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags_for_injected_passage(findings, case):
    row, (_, item_id, is_reparameterised) = (
        findings[list(CASES).index(case)],
        CASES[case],
    )
    assert (row.contaminated, row.item_id, row.is_reparameterised) == (
        item_id is not None,
        item_id,
        is_reparameterised,
    )


def test_counts_distinct_items_and_does_not_match_across_documents(findings):
    assert [
        (row.n_items, row.coverage) for _, row in sorted(findings.items())[-3:]
    ] == [(3, 1), (0, 0), (0, 0)]


def test_saturated_bloom_filter_does_not_change_results(spark, findings, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    assert run_flag_contamination(spark, BENCHMARK_ITEMS) == findings


def test_empty_benchmark_flags_no_documents(spark):
    assert not any(
        row.contaminated for row in run_flag_contamination(spark, []).values()
    )


def test_passage_shared_across_items_and_documents_is_matched_once(spark, monkeypatch):
    original_match = decontamination._consistent_matches
    excerpts = set()

    def match_spy(excerpt_windows, item_windows):
        excerpts.update(row.excerpt for row in excerpt_windows.collect())
        return original_match(excerpt_windows, item_windows)

    monkeypatch.setattr(decontamination, "_consistent_matches", match_spy)
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    rng = Random(3)
    shared_prefix = "read the passage below with care and choose the best answer"
    items = [
        (n, f"{shared_prefix} {'q' * (n + 1)} {random_text(rng, 30)}")
        for n in range(60)
    ]
    texts = [
        f"{random_text(rng, n)} {shared_prefix} elsewhere {random_text(rng, 20)}"
        for n in range(150)
    ] + [items[17][1]]
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    rows_by_id = collect_by_id(
        flag_contamination(create_documents_df(spark, enumerate(texts)), benchmark_df)
    )
    assert {
        n: (row.item_id, row.n_items)
        for n, row in rows_by_id.items()
        if row.contaminated
    } == {150: (17, 1)}
    assert len(excerpts) == 2
