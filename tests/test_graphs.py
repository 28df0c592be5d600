"""Tests for connected components, edit-distance matching and PageRank against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from homeledger.operators.components import add_component_labels
from homeledger.operators.pagerank import page_rank
from homeledger.operators.spelling import link_by_single_edit
from homeledger.plans.market.network import agent_network_rank
from tests.support import rows, select, find_connected_components


def compute_exact_page_rank(edges: list[tuple]) -> dict:
    nodes = {
        node: index
        for index, node in enumerate(
            sorted({node for edge in edges for node in edge[:2]})
        )
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes[source], nodes[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def test_connected_components_of_chain_star_and_random_graphs(spark, any_limits):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(300)] + list(
        itertools.pairwise(rng.sample(range(1000, 1200), 200))
    )
    edges += [(2100, node) for node in range(2000, 2200)] + [(-(2**63), 2**63 - 1)] * 3
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    nodes = {node for edge in edges for node in edge} | {9999}
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "id long")
    labelled_df = add_component_labels(
        nodes_df, "id", spark.createDataFrame(edges, "a long, b long"), "group"
    )
    assert rows(labelled_df) == sorted(find_connected_components(nodes, edges).items())


def test_single_edit_components_match_brute_force(spark):
    rng = random.Random(6)
    texts = {
        "".join(rng.choices("abc\U0001f3e0", k=rng.randrange(5, 9))) for _ in range(500)
    }
    texts = sorted(
        texts
        | {"x" * 20_000, "x" * 9_000 + "y" + "x" * 11_000, "z" + "x" * 19_998 + "z"}
    )
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if is_within_one_edit(texts[a], texts[b])
    ]
    edges = rows(
        link_by_single_edit(
            spark.createDataFrame(enumerate(texts), "id long, text string"),
            "id",
            "text",
        )
    )
    assert len(expected_edges) > 50
    assert find_connected_components(
        range(len(texts)), edges
    ) == find_connected_components(range(len(texts)), expected_edges)


def test_page_rank_with_hubs_cycles_chains_and_dangling_nodes(spark, any_limits):
    edges = [("hub", f"spoke {n}", n + 1) for n in range(60)] + [
        (f"spoke {n}", "hub", 1) for n in range(30)
    ]
    edges += [("a", "b", 1), ("b", "a", 5), ("spoke 1", "a", 2)]
    edges += [(f"step {n}", f"step {n + 1}", 1) for n in range(12)]
    ranked_df = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight long")
    )
    assert dict(rows(ranked_df, "name", "score")) == pytest.approx(
        compute_exact_page_rank(edges), rel=2e-9, abs=0
    )


def test_agent_network_rank(spark, sample_dir):
    agent_filter = "buyer_agent <> listing_agent AND 'Unknown Unknown' NOT IN (buyer_agent, listing_agent)"
    edges = [
        tuple(sale.values())
        for sale in select(
            sample_dir,
            f"SELECT buyer_agent, listing_agent, 1 FROM home_sales WHERE {agent_filter}",
        )
    ]
    ranked_rows = agent_network_rank(spark, sample_dir).collect()
    assert {row.agent: row.score for row in ranked_rows} == pytest.approx(
        compute_exact_page_rank(edges), rel=2e-9, abs=0
    )
    buyer_agents, listing_agents, _ = zip(*edges)
    assert all(
        (row.sales_listed, row.sales_bought)
        == (listing_agents.count(row.agent), buyer_agents.count(row.agent))
        for row in ranked_rows
    )
