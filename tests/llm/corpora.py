"""Helpers for small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession

from touchledger.sources.tables import create_local_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "ni", "pal")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_local_df(spark, rows, "doc_id long, text string")


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def random_text(rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of ``n_words`` random words, each with one to three syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice(((0, 1), (1, 0), (1, 1)))
        words[position : position + n_removed] = [random_text(rng, 1)] * n_added
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
