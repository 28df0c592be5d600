"""Tests for near-duplicate embedding detection and top-k search against brute-force references."""

import math

import numpy as np
import pytest

from homeledger.llm import queries
from homeledger.llm.embedding_dedup import Hyperplanes, find_similar_embeddings
from homeledger.llm.kd_tree import NO_SCORE, KdTree, Leaders
from homeledger.llm.statements import duckdb_statement
from homeledger.llm.top_k import top_inner_products
from tests.llm.support import (
    connect_duckdb_to_corpus,
    make_embeddings,
    with_colliding_columns,
)
from tests.support import assert_same_rows, rows, find_connected_components

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


@pytest.mark.parametrize("vectors", [1000, 10**6])
def test_lsh_meets_target_recall_at_similarity_threshold(vectors):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(4000, 32, 2))).Q
    left = bases[:, :, 0]
    right = bases @ [0.9, math.sqrt(1 - 0.9**2)]
    lsh = Hyperplanes.sized_for(vectors, 0.9, 0.999)
    assert (lsh.codes(left) == lsh.codes(right)).any(axis=1).mean() > 0.996


def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    bases = np.linalg.qr(np.random.default_rng(5).normal(size=(1000, 64, 2))).Q
    left = bases[:, :, 0]
    right = bases @ [0.9, math.sqrt(1 - 0.9**2)]
    lsh = Hyperplanes.sized_for(10**6, 0.9, 0.999)
    is_candidate = lsh.are_close(lsh.sketches(np.vstack([left, right])))[:1000, 1000:]
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1010


@pytest.mark.parametrize("block_rows", [768, 25])
def test_neighbour_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16))
    points = centroids[
        np.append(np.zeros(120, int), rng.integers(40, size=150))
    ] + 0.3 * rng.normal(size=(270, 16))
    points = rng.permutation(
        np.vstack([points, points[[0] * 30 + [200] * 3], 3 * points[[201]]])
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    result_df = find_similar_embeddings(
        make_embeddings(spark, points.tolist()), recall=1 - 1e-9, block_rows=block_rows
    )
    assert rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(points))
    ]


def test_find_similar_embeddings_handles_edge_cases(spark):
    isolated_vectors = [*INVALID_VECTORS, [0.0, -0.0], [0.0, 0.0], []]
    vectors = [
        *isolated_vectors,
        [1e300, 0.0],
        [1e-300],
        [0.0, 1.0],
        [0.0, 1.0],
        [0.0, 1.0],
    ]
    result_df = find_similar_embeddings(
        with_colliding_columns(
            make_embeddings(spark, vectors, [*range(7), 7, 8, 9, 9, None])
        )
    )
    assert rows(result_df) == [
        *((n, 0, n, True) for n in range(7)),
        (7, 1, 7, True),
        (8, 1, 7, False),
        *[(9, 1, 9, True)] * 2,
        (None, 0, None, True),
    ]


def expected_top_k(
    ids: list[int], vectors: list[list[int]], query_ids: range, k: int
) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vector)), n)
            for n, vector in zip(ids, vectors)
            if n != query_id
        ]
        matches += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


def test_kd_tree_prunes_by_bounding_boxes_and_score_lower_bound():
    vectors = np.random.default_rng(3).integers(-1000, 1000, (5000, 3))
    tree = KdTree(np.arange(5000), vectors, leaf_size=16)
    query_ids = np.arange(20)
    top_k = Leaders(np.full(20, NO_SCORE), 5)
    num_scored = tree.search(query_ids, vectors[query_ids], top_k)
    expected = expected_top_k(list(range(5000)), vectors.tolist(), range(20), 5)
    assert list(zip(top_k.ids.ravel(), top_k.scores.ravel())) == [
        match[2:] for match in expected
    ]
    assert (
        tree.search(query_ids, vectors[query_ids], Leaders(top_k.kth, 5))
        < num_scored
        < 20 * 5000 / 4
    )


@pytest.mark.parametrize(("reach", "shard_rows"), [(2, 16_384), (2, 20), (2**29, 150)])
def test_top_k_matches_brute_force_with_ties_and_large_values(spark, reach, shard_rows):
    quantized = np.random.default_rng(4).integers(-reach, reach, (400, 4))
    embeddings_df = make_embeddings(spark, ((quantized + 0.5) / 256).tolist())
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        shard_rows=shard_rows,
        block_rows=16,
    )
    assert rows(result_df) == expected_top_k(
        list(range(400)), quantized.tolist(), range(0, 400, 10), 5
    )


def test_top_k_handles_edge_cases(spark):
    vectors = [
        [1.0, 1.0],
        [1.0, 1.0],
        [-0.001],
        [-0.001],
        [],
        [2.0, 2.0],
        [1e30, 0.0],
        *INVALID_VECTORS,
    ]
    embeddings_df = with_colliding_columns(
        make_embeddings(spark, vectors, [0, 0, 1, 1, 2, None, 3, 4, 5, 6, 7])
    )
    result_df = top_inner_products(
        embeddings_df.filter("vec_id = 0 OR vec_id > 2"), embeddings_df
    )
    assert rows(result_df) == [(0, 1, 2, 0), (0, 2, 1, -256), (0, 3, 1, -256)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    assert find_similar_embeddings(empty_df).collect() == []
    assert top_inner_products(make_embeddings(spark, [[1.0]]), empty_df).collect() == []
    assert top_inner_products(empty_df, empty_df).collect() == []


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.nearest_embeddings]
)
def test_embedding_queries_match_duckdb_on_sample_corpus(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir),
        connect_duckdb_to_corpus(sample_dir).sql(duckdb_statement(query.__name__)),
    )
