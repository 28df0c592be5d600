"""Tests for min-max signatures, connected components and near-duplicate clusters against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from homeledger.llm.components import find_component_roots
from homeledger.llm.frames import scratch_tables
from homeledger.llm.minhash import (
    MinMaxSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from homeledger.llm.queries import near_duplicate_documents
from homeledger.llm.shingles import (
    compute_min_max_signatures,
    pack_sets,
    compute_shingle_sets,
    find_similar_pairs_in_tile,
)
from homeledger.llm.statements import duckdb_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    connect_duckdb_to_corpus,
    random_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, rows, find_connected_components


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def expected_similar_pairs(texts: list) -> list[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_prose(rng, 1)
    return " ".join(words)


def make_edge_case_corpus() -> list:
    """Build a corpus with duplicates, an edit chain, a common passage and pairs around and exactly at the threshold."""
    rng = random.Random(5)
    base_text = random_prose(rng, 100)
    passage = random_prose(rng, 60)
    boundary_words = random_prose(rng, 8).split()
    long_text = random_prose(rng, 40_000)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(1, 4)) for _ in range(70)
    ] + [random_prose(rng, 30)] * 30
    texts += itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=random_prose(rng, 100),
    )
    texts += [
        f"{passage} {random_prose(rng, rng.choice([5, 12, 30]))}" for _ in range(60)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:7]),
        " ".join(boundary_words[:6]),
        long_text,
        apply_random_edits(rng, long_text, 500),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["A b", "a\tB\n", "a b c", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    words = random_prose(random.Random(1), 24).split()
    shingle_sets = compute_shingle_sets(
        pa.array([" ".join(words), " ".join(words[:19])]), 5
    )
    left, right = compute_min_max_signatures(*shingle_sets, permutations=8000, seed=1).T
    min_matches, max_matches = (left == right).reshape(2, -1)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.75, 0.75), abs=0.02
    )
    assert np.cov(min_matches, max_matches)[0, 1] < 0


def test_similar_pairs_in_tile_match_brute_force():
    texts = make_edge_case_corpus()
    left, right = find_similar_pairs_in_tile(
        pack_sets(*compute_shingle_sets(pa.array(texts), 5)), 75
    )
    assert list(zip(left.tolist(), right.tolist())) == expected_similar_pairs(texts)


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(100, 399)),
        (7, 7),
        (-5, 400),
        (400, -5),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(55)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as scratch:
        actual = rows(
            find_component_roots(
                spark.createDataFrame(edges, "a long, b long"), scratch
            )
        )
    assert actual == sorted(pair for pair in expected.items() if pair[0] != pair[1])


@pytest.mark.parametrize("block_shingles", [1 << 19, 600])
def test_near_duplicate_clusters_match_brute_force(spark, block_shingles):
    texts = make_edge_case_corpus()
    roots = find_connected_components(range(len(texts)), expected_similar_pairs(texts))
    result_df = find_near_duplicates(
        make_documents(spark, texts), MinMaxSettings(block_shingles=block_shingles)
    )
    assert rows(result_df) == [
        (i, len(shingles(text)), roots[i], roots[i] == i)
        for i, text in enumerate(texts)
    ]


def test_handles_duplicate_rows_null_ids_and_colliding_columns(spark, any_limits):
    texts = ["a b", "a b", "c", "C", "a b", None, "", "d"]
    ids = [1, 1, 1, 4, None, 5, 6, 0]
    docs_df = with_colliding_columns(make_documents(spark, texts, ids))
    assert rows(find_near_duplicates(docs_df), "doc_id", "component_id", "kept") == [
        (0, 0, True),
        *[(1, 1, True)] * 3,
        (4, 1, False),
        (5, 5, True),
        (6, 6, True),
        (None, None, True),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert rows(deduped_df, "doc_id") == [(0,), (1,), (5,), (6,), (None,)]
    assert_colliding_columns_preserved(deduped_df)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    expected = connect_duckdb_to_corpus(sample_dir).sql(
        duckdb_statement("near_duplicate_documents")
    )
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)
