"""Tests that code lengths match a byte-by-byte reference coder and distinguish synthetic languages."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import SYLLABLES, collect_by_id, create_documents_df, random_text
from tests.support import collect_sorted
from touchledger.llm import language
from touchledger.llm.language import train_language_model
from touchledger.sources.tables import create_local_df

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ak", "ol", "im", "ner", "ut", "as", "ka"),
    "cc": ("да", "ни", "ро", "ka"),
}
TRAINING_ROWS = [
    (lang, random_text(Random(n), 40, syllables))
    for lang, syllables in LANGUAGES.items()
    for n in range(30)
]


def train_model(spark, rows, **options):
    return train_language_model(
        create_local_df(spark, rows, "lang string, text string"), **options
    )


def iter_contexts(text, order):
    data = b"\xff" * order + text.encode()
    for end in range(order, len(data)):
        yield [data[end - depth : end] for depth in range(order, -1, -1)], data[end]


def reference_code_length(training_texts, text, order):
    next_byte_counts, bits = defaultdict(Counter), 0.0
    for example in training_texts:
        for contexts, byte in iter_contexts(example, order):
            for context in contexts:
                next_byte_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [
        "k",
        "ka",
        "never seen: 中文 😀",
        "kalo ним akol",
        *(text for _, text in TRAINING_ROWS[::30]),
    ]
    rows_by_id = collect_by_id(
        train_model(spark, TRAINING_ROWS, order=order).identify(
            create_documents_df(spark, enumerate(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        bits = {
            lang: reference_code_length(
                [example for label, example in TRAINING_ROWS if label == lang],
                text,
                order,
            )
            for lang in LANGUAGES
        }
        best_lang, row = min(bits, key=bits.get), rows_by_id[doc_id]
        assert (row.lang_pred, row.code_bits) == (
            best_lang,
            pytest.approx(bits[best_lang]),
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - length) for length in bits.values())
        )


def test_pruned_model_stays_normalized_and_classifies_unseen_texts(spark):
    model = train_model(spark, TRAINING_ROWS, order=4, max_nodes=1500)
    assert (
        500
        < sum(len(level.grams) for tree in model.trees.values() for level in tree)
        <= 1500
    )
    for context in (b"kalo", b"o ka", b"????"):
        bits = language._ngram_code_lengths(
            model.trees["aa"], (int.from_bytes(context) << 8) + np.arange(256)
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)
    langs = list(LANGUAGES) * 40
    docs = create_documents_df(
        spark,
        [
            (n, random_text(Random(100 + n), 8, LANGUAGES[lang]))
            for n, lang in enumerate(langs)
        ],
    )
    assert collect_sorted(model.identify(docs), "doc_id", "lang_pred") == list(
        enumerate(langs)
    )


def test_handles_ties_and_texts_without_letters(spark):
    model = train_model(
        spark, [("z", "same"), ("y", "same"), (None, "other"), ("x", None), ("w", "")]
    )
    docs = create_documents_df(spark, enumerate(["same", None, "", "12 + 3 😀"]))
    assert collect_sorted(model.identify(docs), "doc_id", "lang_pred", "score") == [
        (0, "y", 0.5),
        *[(n, "und", 0) for n in (1, 2, 3)],
    ]
    assert set(
        collect_sorted(
            train_model(spark, []).identify(docs), "lang_pred", "score", "code_bits"
        )
    ) == {("und", 0, None)}
