"""Tests that every known license template is detected within surrounding text and matches only its own license."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import collect_by_id, create_documents_df, random_text
from touchledger.llm import licenses
from touchledger.llm.license_templates import common_licenses
from touchledger.llm.licenses import required_bands, scan_licenses

MIT = max((text for name, text in common_licenses() if name == "MIT"), key=len)
CASES = {
    "comment marks": (MIT.upper().replace("\n", "\n * "), ["MIT"]),
    "a few words changed": (
        MIT.replace("merge,", "").replace("any person", "anyone at all"),
        ["MIT"],
    ),
    "only its first half": (MIT[: len(MIT) // 2], []),
    "its words in another order": (" ".join(sorted(MIT.split())), []),
    "two notices": (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
    ),
    "a version": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    "a mere mention": ("They studied at MIT and lost their driving license.", []),
    "pairs far apart": (f"under the {random_text(Random(1), 60)} the MIT License", []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rng = Random(0)
    passages = [text for text, _ in CASES.values()] + [
        text for _, text in common_licenses() for _ in range(4)
    ]
    texts = [
        f"{random_text(rng, n % 4 * 7)} {passage} {random_text(rng, n % 3 * 11)}"
        for n, passage in enumerate(passages)
    ]
    return [
        row
        for _, row in sorted(
            collect_by_id(
                scan_licenses(create_documents_df(spark, enumerate(texts)))
            ).items()
        )
    ]


@pytest.mark.parametrize("case", CASES)
def test_detected_licenses_for_injected_passage(scanned, case):
    row = scanned[list(CASES).index(case)]
    assert (row.licenses, row.has_license) == (CASES[case][1], bool(CASES[case][1]))


def test_every_template_matches_once_at_every_offset(scanned):
    actual = [
        [(match.license, match.containment) for match in row.license_matches]
        for row in scanned[len(CASES) :]
    ]
    assert actual == [[(name, 1.0)] for name, _ in common_licenses() for _ in range(4)]


def test_containment_and_offsets_are_exact_for_custom_templates(spark):
    template = "a b c d e f g h i j k"
    templates = [
        ("own", template),
        ("own", template),
        ("twin", template),
        ("short", "a b"),
        ("null", None),
        (None, template),
    ]
    rows = [
        (1, f"x y z {template} x"),
        (2, template.replace("f", "x")),
        (3, template.replace("e f", "x y")),
    ]
    rows_by_id = collect_by_id(
        scan_licenses(create_documents_df(spark, rows), templates)
    )
    assert rows_by_id[1].license_matches == [(3, 14, "own", 1.0), (3, 14, "twin", 1.0)]
    assert rows_by_id[2].license_matches == [(0, 11, "own", 0.8), (0, 11, "twin", 0.8)]
    assert rows_by_id[3].license_matches == []


def test_required_bands_is_minimal_for_target_false_negative_rate():
    band_miss_prob = (
        1 - (licenses.SHORTEST_TEMPLATE / licenses.WINDOW) ** licenses.ROWS_PER_BAND
    )
    assert (
        band_miss_prob ** required_bands(1e-4)
        <= 1e-4
        < band_miss_prob ** (required_bands(1e-4) - 1)
    )
