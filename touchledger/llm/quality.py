"""A fastText-style classifier using supervised subword embeddings (Joulin et al., "Bag of tricks for efficient text
classification", 2017).

Word and character n-grams are hashed into an embedding table. A document is represented by the mean of its n-gram
embeddings and classified by a softmax layer. Both are trained with stochastic gradient descent on a bounded sample of
the labelled documents. Scoring is a single pass over the corpus with no shuffle.

A word n-gram already seen in the same document maps to a reserved embedding, so the model can detect repetitive text
regardless of its vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
)

from touchledger.llm.arrays import (
    HASH_MULTIPLIER,
    WordSpans,
    hash_windows,
    counts_to_group_ids,
    slice_by_bytes,
    to_utf8_buffer,
)
from touchledger.llm.frames import digest, text_or_empty
from touchledger.sources.tables import create_local_df

WORD_NGRAM_SIZES = (1, 2, 3)
CHAR_NGRAM_SIZES = (2, 3, 4)
# The first feature ids are reserved: padding, end of text, and one repeat marker per word n-gram size.
_NOTHING = 0
_END = 1
_RESERVED = 2 + len(WORD_NGRAM_SIZES)
_STEPS_AHEAD = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Labelled texts are sampled in ascending digest order, up to ``max_examples`` texts and ``max_bytes`` in total.
    Training runs for ``epochs`` epochs, or more if needed to reach ``min_steps`` updates.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    learning_rate: float = 1.0
    epochs: int = 3
    min_steps: int = 4_000
    max_examples: int = 6_000
    max_bytes: int = 24 << 20
    seed: int = 0


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature id at each start position and the offsets that delimit the texts."""

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(buckets - _RESERVED) >> 32).view(
            np.int64
        ) + _RESERVED

    def mask_cross_text_ngrams(
        feature_ids: np.ndarray, bounds: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_ids = np.append(
            feature_ids, np.full(bounds[-1] - len(feature_ids), _NOTHING)
        )
        for offset in range(1, width):
            feature_ids[bounds[bounds >= offset] - offset] = _NOTHING
        return feature_ids, bounds

    yield np.full(len(texts), _END), np.arange(len(texts) + 1)
    words = WordSpans.of(texts)
    hashes = words.hashes()
    text_indices = counts_to_group_ids(words.counts).astype(np.uint64)
    for size_index, width in enumerate(WORD_NGRAM_SIZES):
        ngrams = hash_windows(hashes, width)
        codes = (
            pa.array(ngrams + text_indices[: len(ngrams)])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        yield mask_cross_text_ngrams(
            np.where(is_new, to_feature_ids(ngrams), _END + 1 + size_index),
            words.bounds,
            width,
        )

    data, byte_bounds = to_utf8_buffer(texts)
    characters = (
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        + 1
    )
    bounds = np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), byte_bounds)
    ngrams = characters * HASH_MULTIPLIER
    for width in range(2, max(CHAR_NGRAM_SIZES) + 1):
        ngrams = (ngrams[:-1] + characters[width - 1 :]) * HASH_MULTIPLIER
        if width in CHAR_NGRAM_SIZES:
            yield mask_cross_text_ngrams(to_feature_ids(ngrams), bounds, width)


def _build_ngram_bags(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature ids and their relative frequencies."""
    for chunk in slice_by_bytes(texts):
        features_by_type = list(_hash_ngram_features(texts[chunk], buckets))
        for i in range(chunk.stop - chunk.start):
            feature_ids = np.concatenate(
                [ids[bounds[i] : bounds[i + 1]] for ids, bounds in features_by_type]
            ).astype(np.int32)
            feature_ids, counts = np.unique(
                feature_ids[feature_ids != _NOTHING], return_counts=True
            )
            yield feature_ids, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier made of n-gram embeddings (``vectors``) and a softmax layer (``weights`` and ``bias``)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, computed solely from each document's full text.

        A null text is scored as an empty string, whose only feature is the end-of-text marker. Duplicate rows get
        identical scores, and empty input gives empty output. An existing ``score`` column is overwritten; all other
        columns pass through.
        """
        # Mean pooling and the logits are both linear, so precompute each embedding's contribution to the log-odds.
        log_odds = self.vectors.astype(np.float64) @ (self.weights[1] - self.weights[0])
        log_odds[_NOTHING] = 0
        broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(log_odds)
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> np.ndarray:
            total = np.zeros(len(texts))
            count = np.zeros(len(texts))
            for feature_ids, bounds in _hash_ngram_features(
                texts, len(broadcast_log_odds.value)
            ):
                non_empty = np.flatnonzero(np.diff(bounds))
                total[non_empty] += np.add.reduceat(
                    broadcast_log_odds.value[feature_ids], bounds[non_empty]
                )
                count[non_empty] += np.add.reduceat(
                    feature_ids != _NOTHING, bounds[non_empty]
                )
            return np.exp(-np.logaddexp(0, -total / count - bias))

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [predict_proba(texts[chunk]) for chunk in slice_by_bytes(texts)]
                )
            )

        return docs.withColumn("score", score(make_valid_utf8(text_col)))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig,
    id_col: str,
    text_col: str,
) -> pa.Table:
    """Collect a bounded sample of distinct (text, label) pairs. Selection shuffles digests instead of full texts."""
    texts = docs.select(
        col(id_col).alias("id"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    texts = texts.withColumns({"digest": digest("text"), "size": octet_length("text")})
    labelled = (
        texts.drop("text")
        .join(labels, "id")
        .select("digest", "label", "size")
        .distinct()
    )
    sample_keys = []
    remaining_bytes = training.max_bytes
    for example in labelled.orderBy("digest", "label").take(training.max_examples):
        if example.size <= remaining_bytes:
            sample_keys.append((example.digest, example.label))
            remaining_bytes -= example.size
    sample_keys_df = broadcast(
        create_local_df(docs.sparkSession, sample_keys, "digest binary, label int")
    )
    sample = (
        texts.join(sample_keys_df, "digest")
        .select("digest", "label", "text")
        .distinct()
    )
    return sample.toArrow().sort_by([("digest", "ascending"), ("label", "ascending")])


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    init_range = 1 / training.dimensions
    vectors = rng.uniform(
        -init_range, init_range, (training.buckets, training.dimensions)
    ).astype(np.float32)
    weights = np.zeros((2, training.dimensions), np.float32)
    bias = np.zeros(2, np.float32)
    if not len(texts):
        return QualityModel(vectors, weights, bias)

    epochs = max(training.epochs, math.ceil(training.min_steps / len(texts)))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    # N-gram features use several times the memory of their texts, so recompute them a few steps at a time.
    chunks = np.array_split(order, math.ceil(len(order) / _STEPS_AHEAD))
    bags = (
        bag
        for indices in chunks
        for bag in _build_ngram_bags(texts.take(indices), training.buckets)
    )
    learning_rates = np.linspace(training.learning_rate, 0, len(order)).tolist()
    for example_index, (feature_ids, frequencies), lr in zip(
        order, bags, learning_rates, strict=True
    ):
        embeddings = vectors.take(feature_ids, axis=0)
        doc_embedding = frequencies @ embeddings
        error = _softmax(weights @ doc_embedding + bias)
        error[labels[example_index]] -= 1
        # Scale up the embedding update; otherwise the mean of thousands of embeddings would barely change per step.
        vectors[feature_ids] = embeddings - np.outer(
            frequencies, lr / (frequencies @ frequencies) * (error @ weights)
        )
        weights -= lr * np.outer(error, doc_embedding)
        bias -= lr * error
    return QualityModel(vectors, weights, bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a binary classifier on documents joined to ``labels`` by id, using a sample bounded by ``training``.

    Labels with a null id or a value other than 0 or 1 are ignored. Duplicate texts count once, or once per class if
    their labels conflict. Null texts are treated as empty. With no training examples, every text scores 0.5.
    """
    training = training or TrainingConfig()
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.where("label IN (0, 1)")
        .selectExpr("id", "int(label) AS label")
        .distinct()
    )
    sample = _sample_training_data(docs, valid_labels, training, id_col, text_col)
    return _fit_sgd(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), training
    )
