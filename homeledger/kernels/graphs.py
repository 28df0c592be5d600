"""In-memory algorithms for small graphs."""

import numpy as np
import pyarrow as pa


def find_component_labels(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each zero-based node with the smallest node in its component, given edges ``left[i]``-``right[i]``."""
    root = np.arange(node_count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((ancestor := root[root]) != root).any():
            root = ancestor
    return root


def label_components(edges: pa.Table) -> pa.Table:
    """Label each ``node`` of the edges ``a``-``b`` with the smallest node in its connected ``component``."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    root = find_component_labels(len(nodes), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[root]})


def fit_month_levels(links: pa.Table) -> pa.Table:
    """Fit one county's monthly index levels by least squares, from resales aggregated by month pair.

    The first month is fixed at level 0. Months not connected to it by a chain of resales get a null level.
    """
    endpoint_months = np.concatenate(
        [links["earlier"].to_numpy(), links["later"].to_numpy()]
    )
    months, endpoints = np.unique(endpoint_months, return_inverse=True)
    earlier, later = endpoints.reshape(2, -1)
    pairs = links["pairs"].to_numpy()
    growth = links["growth"].to_numpy()

    pair_count = np.bincount(endpoints, np.tile(pairs, 2))
    normal_matrix = np.diag(pair_count)
    normal_matrix[earlier, later] = normal_matrix[later, earlier] = -pairs
    net_growth = np.bincount(endpoints, np.concatenate([-growth, growth]))

    is_connected = find_component_labels(len(months), earlier, later) == 0
    free_idx = np.flatnonzero(is_connected)[1:]
    level = np.zeros(len(months))
    level[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)], net_growth[free_idx]
    )
    return pa.table(
        {
            "county": pa.repeat(links["county"][0], len(months)),
            "month": months,
            "pair_count": pair_count.astype(np.int64),
            "level": pa.array(level, mask=~is_connected),
        }
    )
