"""Tests for source mixing: target sizes, inclusion probabilities and sampling."""

import random
from collections import Counter

import pytest

from homeledger.llm.mixing import mix_sources, plan_mix
from homeledger.llm.queries import read_corpus_table, source_mix
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)
from tests.support import get_physical_plan, rows


def expected_redistributed_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {
        source: budget * weights[source] / sum(weights[other] for other in sizes)
        for source in sizes
    }
    capped = {
        source: 2 * size for source, size in sizes.items() if targets[source] > 2 * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped
        | expected_redistributed_targets(
            uncapped, weights, budget - sum(capped.values())
        )
        if capped
        else targets
    )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    docs_pdf = (
        read_corpus_table(spark, sample_dir, "documents").toPandas().set_index("doc_id")
    )
    plan_pdf = source_mix(spark, sample_dir).toPandas().set_index("doc_id")
    assert plan_pdf["size"].to_dict() == {
        doc_id: len(text.encode().split()) for doc_id, text in docs_pdf.text.items()
    }
    sizes = plan_pdf["size"].groupby(docs_pdf.source).sum().to_dict()
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in expected_redistributed_targets(
        sizes, weights, 1.5 * sum(sizes.values())
    ).items():
        source_pdf = plan_pdf[plan_pdf.source == source]
        assert set(source_pdf.source_size) == {
            sizes[source]
        } and source_pdf.target.to_numpy() == pytest.approx(target)
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2
        assert (
            set(source_pdf.copies - target // sizes[source]) <= {0, 1}
            and source_pdf.copies.max() <= 2
        )


def test_sampling_rates_match_unequal_inclusion_probabilities(spark, any_limits):
    sizes = [1] * 2000 + [4] * 2000 + [100] * 20
    docs_df = make_documents(spark, ["w " * size for size in sizes])
    plan_pdf = plan_mix(
        docs_df, [1], volume=5400 / sum(sizes), length_bias=1.0
    ).toPandas()
    assert plan_pdf.groupby("size").inclusion.mean().to_dict() == pytest.approx(
        {1: 0.1, 4: 0.4, 100: 1.0}
    )
    assert plan_pdf.groupby("size").copies.mean().to_dict() == pytest.approx(
        {1: 0.1, 4: 0.4, 100: 1.0}, abs=0.025
    )
    assert abs(plan_pdf.taken.sum() - 5400) <= 2


def test_sample_depends_on_seed_not_partitioning(spark):
    rng = random.Random(1)
    docs_df = make_documents(
        spark,
        ["w " * rng.randrange(9) for _ in range(200)],
        sources=rng.choices("ab", k=200),
    )
    baseline = rows(plan_mix(docs_df, [1, 2]))
    assert (
        baseline
        == rows(plan_mix(docs_df.repartition(5), [1, 2]))
        != rows(plan_mix(docs_df, [1, 2], seed=1))
    )


def test_null_source_sorts_last_and_empty_source_gets_zero_target(spark):
    docs_df = make_documents(
        spark,
        ["w " * 10, "w " * 100, "w " * 90, None, " \n"],
        sources=["B", "a", None, "é", "B"],
    )
    plan_df = plan_mix(docs_df, (3, 1, 2), volume=1.5)
    assert rows(plan_df, "doc_id", "size", "source_size", "target", "taken") == [
        (0, 10, 10, 20, 20),
        (1, 100, 100, 100, 100),
        (2, 90, 90, 180, 180),
        (3, 0, 0, 0, 0),
        (4, 0, 10, 20, 0),
    ]


def test_samples_duplicate_rows_individually_and_preserves_columns(spark):
    texts = ["one two"] * 20 + ["w " * 300_000]
    ids = [1] * 10 + [None] * 10 + [2]
    docs_df = with_colliding_columns(
        make_documents(spark, texts, ids, ["a"] * 10 + [None] * 10 + ["unlisted"])
    )
    mixed_df = mix_sources(docs_df, {"a": 13, None: 4}, volume=34 / 300_040)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 13, None: 4}
    assert mixed_df.columns == docs_df.columns
    assert_colliding_columns_preserved(mixed_df)


def test_mix_matches_plan_without_shuffling_text(spark):
    rng = random.Random(2)
    docs_df = make_documents(
        spark,
        ["w " * rng.randrange(40) for _ in range(400)],
        sources=rng.choices(["a", None], k=400),
    )
    mixed_df = mix_sources(docs_df, [3, 1], volume=1.2)
    planned_copies = Counter(
        dict(rows(plan_mix(docs_df, [3, 1], volume=1.2), "doc_id", "copies"))
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert ") Exchange" not in get_physical_plan(mixed_df)


def test_mix_matches_plan_with_heavily_duplicated_row(spark, tight_limits):
    ids = [7] * 100 + list(range(100, 300))
    docs_df = make_documents(spark, ["w " * (doc_id % 5 + 1) for doc_id in ids], ids)
    plan_rows = plan_mix(docs_df, [1], volume=1.4).collect()
    assert abs(sum(row.taken for row in plan_rows) - plan_rows[0].target) <= 2.5
    mixed_df = mix_sources(docs_df.repartition(3), [1], volume=1.4)
    assert rows(mixed_df, "doc_id") == sorted(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )


def test_empty_input_returns_empty_plan_and_negative_weight_raises(spark):
    assert plan_mix(make_documents(spark, []), [1]).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents(spark, []), [-1])
