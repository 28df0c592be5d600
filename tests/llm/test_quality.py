"""Tests for the quality classifier's FTRL updates and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from homeledger.llm import quality
from homeledger.llm.queries import quality_scores, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_prose,
    with_colliding_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    """Generate synthetic texts and labels. Every third text is deliberately corrupted and labelled 0."""
    rng = random.Random(1)
    corruptions = [lambda word: word.upper() + "??", lambda word: f"{word} " * 6]

    def corrupt(text: str) -> str:
        return " ".join(map(rng.choice(corruptions), text.split()))

    labels = [int(i % 3 > 0) for i in range(count)]
    return [
        random_prose(rng, 40) if label else corrupt(random_prose(rng, 40))
        for label in labels
    ], labels


def test_weight_updates_match_reference_ftrl():
    (texts, labels), settings = make_labelled_texts(12), quality.FtrlSettings(epochs=2)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(feature: int) -> float:
        thresholded_z = math.copysign(max(abs(z[feature]) - settings.l1, 0), z[feature])
        return -thresholded_z / (
            (settings.beta + math.sqrt(n[feature])) / settings.alpha + settings.l2
        )

    for text, label in list(zip(texts, labels)) * 2:
        counts = Counter(
            quality.extract_hashed_features(pa.array([text]))[0].ravel().tolist()
        )
        values = {
            feature: count / len(text.split()) for feature, count in counts.items()
        }
        values[1 << quality.FEATURE_BITS] = 1
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(feature) * value
                        for feature, value in values.items()
                    )
                )
            )
            - label
        )
        for feature, value in values.items():
            gradient = error * value
            sigma = (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) / settings.alpha
            z[feature] += gradient - sigma * compute_weight(feature)
            n[feature] += gradient**2
    fitted = quality.fit_shard(
        pa.table({"turn": range(12), "text": texts, "label": labels}), settings
    )
    assert dict(zip(*fitted.to_pydict().values())) == pytest.approx(
        {key: compute_weight(key) for key in z if compute_weight(key)}
    )


def test_trains_on_capped_sample_and_ignores_duplicate_and_invalid_labels(
    spark, tmp_path
):
    texts, labels = make_labelled_texts(300)
    docs_df = make_documents(spark, texts)
    train_labels = list(enumerate(labels[:200]))
    model = quality.train_quality_model(
        docs_df, spark.createDataFrame(train_labels, LABELS_SCHEMA), max_examples=120
    )
    dirty_labels_df = spark.createDataFrame(
        train_labels * 2 + [(None, 0), (250, None), (251, 7), (999, 0)], LABELS_SCHEMA
    )
    retrained_model = quality.train_quality_model(
        with_colliding_columns(docs_df.union(docs_df).repartition(3)),
        dirty_labels_df,
        max_examples=120,
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    model.to_frame(spark).write.parquet(str(tmp_path / "model"))
    loaded_model = quality.QualityModel.from_frame(
        spark.read.parquet(str(tmp_path / "model"))
    )
    scored_df = quality.score_quality(
        with_colliding_columns(
            make_documents(spark, [*texts, *EDGE_CASE_TEXTS, texts[1] * 20_000])
        ),
        loaded_model,
    )
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert [int(score >= 0.5) for score in scores[200:300]] == labels[200:]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[300] == scores[301] == scores[302]
        and scores[-1] > 0.5
    )
    assert_colliding_columns_preserved(scored_df, "score")


def test_empty_training_set_yields_scores_of_one_half(spark):
    empty_df = make_documents(spark, [])
    model = quality.train_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows(
        quality.score_quality(make_documents(spark, ["some text", None]), model),
        "score",
    ) == [(0.5,), (0.5,)]
    assert quality.score_quality(empty_df, model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(
        rows(read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    scored_rows = rows(quality_scores(spark, sample_dir))
    assert {doc_id for doc_id, is_held_out, *_ in scored_rows if is_held_out} & set(
        labels
    ) == held_out_ids
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, *_, predicted in scored_rows
                if doc_id in held_out_ids
            ]
        )
        > 0.97
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == scored_rows
