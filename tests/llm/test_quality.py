"""Tests that the quality classifier separates clean from corrupted synthetic text on held-out data."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, create_documents_df, random_text
from touchledger.llm import quality
from touchledger.llm.quality import TrainingConfig, train_quality_model
from touchledger.sources.tables import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(count):
    rng = Random(0)
    corruptions = (
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper(),
        lambda text: " ".join(word for word in text.split()[:10] for _ in range(9)),
    )
    texts = [random_text(rng, rng.randint(30, 120)) for _ in range(count)]
    return [
        (text, 1) if rng.random() < 0.7 else (rng.choice(corruptions)(text), 0)
        for text in texts
    ]


def test_classifies_held_out_texts_using_mean_embeddings(spark):
    texts, labels = zip(*generate_labelled_texts(600), strict=True)
    docs = create_documents_df(spark, enumerate([*texts, None, ""]))
    training_labels = [
        *enumerate(labels[:400]),
        (None, 1),
        (450, None),
        (451, 7),
        (9999, 1),
        (0, labels[0]),
    ]
    model = train_quality_model(
        docs, create_local_df(spark, training_labels, LABELS_SCHEMA)
    )
    scores = [row.score for _, row in sorted(collect_by_id(model.score(docs)).items())]
    assert np.mean((np.array(scores[400:600]) >= 0.5) == labels[400:]) >= 0.98
    assert 0 <= scores[-1] == scores[-2] <= 1

    mean_embeddings = [
        weights @ model.vectors[indices]
        for indices, weights in quality._build_ngram_bags(
            pa.array(texts), len(model.vectors)
        )
    ]
    assert scores[:600] == pytest.approx(
        [quality._softmax(model.weights @ m + model.bias)[1] for m in mean_embeddings],
        abs=1e-4,
    )


def test_training_sample_respects_limits_and_deduplicates_texts(spark):
    docs = create_documents_df(spark, [(n, f"text {n % 50:05d}") for n in range(200)])
    labels_df = create_local_df(
        spark, [(n, 1) for n in range(200)], "id long, label int"
    )
    configs = (
        TrainingConfig(),
        TrainingConfig(max_examples=20),
        TrainingConfig(max_bytes=95),
    )
    assert [
        len(quality._sample_training_data(docs, labels_df, config, "doc_id", "text"))
        for config in configs
    ] == [50, 20, 9]


def test_scores_default_to_half_without_labels(spark):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]
