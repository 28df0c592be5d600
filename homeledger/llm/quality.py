"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). One model
is trained per shard of examples, in parallel, and the weights are averaged.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.arrays import (
    flatten_to_bytes,
    offsets_to_run_ids,
    splitmix64_mix,
    sliced_udf,
)
from homeledger.llm.frames import scratch_tables
from homeledger.llm.words import TokenizedTexts, ngram_hashes, split_words

FEATURE_BITS = 20
_INTERCEPT_INDEX = 1 << FEATURE_BITS
_SHARD_BYTES = 4 << 20
_SCORE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing term ``beta``, L1 and L2 penalties, and epochs."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight for each of the ``2 ** FEATURE_BITS`` features, followed by the intercept."""

    weights: np.ndarray

    @classmethod
    def from_frame(cls, weights_df: DataFrame) -> Self:
        """Build a model from ``feature`` and ``weight`` rows. Missing features get weight 0."""
        sparse_weights = weights_df.toArrow()
        dense_weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        dense_weights[sparse_weights["feature"].to_numpy()] = sparse_weights[
            "weight"
        ].to_numpy()
        return cls(dense_weights)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the nonzero weights as a DataFrame for storage."""
        nonzero_features = np.flatnonzero(self.weights)
        return spark.createDataFrame(
            pa.table(
                {"feature": nonzero_features, "weight": self.weights[nonzero_features]}
            )
        )


def _compute_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape: first and last byte class, length bucket, and whether it repeats the previous word."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last, byte_class in (b"090", b"AZA", b"aza", b"\x80\xffa"):
        byte_classes[first : last + 1] = byte_class
    data, offsets = flatten_to_bytes(words.vocabulary)
    length_bucket = np.log2(np.diff(offsets)).astype(np.uint64) // 2
    shapes = (
        byte_classes[data[offsets[:-1]]] << 24
        | byte_classes[data[offsets[1:] - 1]] << 16
        | length_bucket << 8
        | 2
    )[words.codes]
    is_repeat = np.zeros(len(shapes) + 1, bool)
    is_repeat[1:-1] = words.codes[1:] == words.codes[:-1]
    is_repeat[words.edges] = False
    return splitmix64_mix(shapes | is_repeat[:-1])


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``(4, n_words)`` matrix of feature indices and the column offsets of the texts.

    The features are the unigram and bigram starting at each word, hashed by both spelling and word shape.
    Shapes generalize to words not seen in training. A feature's value is its count divided by the text's word count.
    """
    words = split_words(texts)
    ngrams = [
        ngram_hashes(hashes, words.edges, n)
        for hashes in (words.hashes(), _compute_word_shapes(words))
        for n in (1, 2)
    ]
    return (
        np.stack([(ngram >> (64 - FEATURE_BITS)).astype(np.int32) for ngram in ngrams]),
        words.edges,
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _to_sparse_vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    features, offsets = extract_hashed_features(texts)
    vectors = []
    for start, stop in zip(offsets, offsets[1:]):
        indices, counts = np.unique(features[:, start:stop], return_counts=True)
        vectors.append(
            (
                np.append(indices, _INTERCEPT_INDEX),
                np.append(counts / max(stop - start, 1), 1.0),
            )
        )
    return vectors


def fit_shard(examples: pa.Table, settings: FtrlSettings) -> pa.Table:
    """Run FTRL-Proximal over the examples, ordered by ``turn``, and return the nonzero weights."""
    examples = examples.sort_by([("turn", "ascending"), ("label", "ascending")])
    vectors = _to_sparse_vectors(examples["text"])
    labels = examples["label"].to_pylist()
    z = np.zeros(_INTERCEPT_INDEX + 1)
    squared_grad_sums = np.zeros(_INTERCEPT_INDEX + 1)

    def compute_weights(features: np.ndarray) -> np.ndarray:
        thresholded_z = z[features] - z[features].clip(-settings.l1, settings.l1)
        return -thresholded_z / (
            (settings.beta + np.sqrt(squared_grad_sums[features])) / settings.alpha
            + settings.l2
        )

    for _ in range(settings.epochs):
        for (features, values), label in zip(vectors, labels):
            weights = compute_weights(features)
            old_sums = squared_grad_sums[features]
            gradient = (_logistic(weights @ values) - label) * values
            squared_grad_sums[features] = new_sums = old_sums + gradient**2
            z[features] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / settings.alpha * weights
            )
    nonzero_features = np.flatnonzero(np.abs(z) > settings.l1)
    return pa.table(
        {"feature": nonzero_features, "weight": compute_weights(nonzero_features)}
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from the ``text`` of ``documents``.

    Training uses the ``max_examples`` labelled documents with the smallest id hashes, which also bounds the size
    of the only broadcast. Null, non-binary and unmatched labels are ignored, and duplicate labels count once.
    With no examples, all weights are 0. The result does not depend on partitioning.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_tables(documents.sparkSession) as scratch:
        saved_examples = scratch.save(
            examples.select(
                F.xxhash64("doc_id", "text").alias("turn"), "text", "label"
            ),
            bytes=F.sum(F.octet_length("text")),
        )
        n_shards = max(
            1, math.ceil((saved_examples.measured["bytes"] or 0) / _SHARD_BYTES)
        )
        examples_by_shard = (
            saved_examples.frame.distinct()
            .withColumn("shard", F.pmod("turn", F.lit(n_shards)))
            .groupBy("shard")
        )
        shard_weights = examples_by_shard.applyInArrow(
            lambda shard: fit_shard(shard, settings), "feature bigint, weight double"
        )
        return QualityModel.from_frame(
            shard_weights.groupBy("feature").agg(
                (F.sum("weight") / n_shards).alias("weight")
            )
        )


def score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Apply the logistic function to the dot product of each text's sparse feature vector and ``weights``."""
    features, offsets = extract_hashed_features(texts)
    weight_sums = np.bincount(
        offsets_to_run_ids(offsets),
        weights[features].sum(axis=0, dtype=np.float64),
        len(texts),
    )
    return pa.array(
        _logistic(
            weight_sums / np.maximum(np.diff(offsets), 1) + weights[_INTERCEPT_INDEX]
        )
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability that the full ``text`` has quality 1. Requires no shuffle.

    Null texts and texts without words are scored using only the intercept. All rows are preserved, including
    duplicates, and an existing ``score`` column is replaced.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    score_udf = sliced_udf(
        lambda texts: score_texts(texts, broadcast_weights.value),
        "double",
        _SCORE_BATCH_BYTES,
    )
    return documents.withColumn("score", score_udf(F.col("text")))
