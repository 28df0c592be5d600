"""Fixed-radius neighbour search from one leaf's query points to nearby candidates. ``limit`` is the squared radius."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeledger.kernels.graphs import find_component_labels

PAIR_BATCH_SIZE = 32_768


def _split_queries_and_candidates(points: pa.Table) -> tuple[pa.Table, pa.Table]:
    return points.filter(points["is_seeker"]), points.filter(
        pc.invert(points["is_seeker"])
    ).sort_by("square")


def _iter_neighbour_blocks(
    queries: pa.Table, candidates: pa.Table, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield query indices, candidate indices and a mask of the pairs within the radius (None if all are).

    Each pair within the radius is yielded exactly once. Queries are bisected repeatedly, and only candidates
    within the radius of part, but not all, of their bounding box are passed on to each half.
    """
    positions = [
        np.array([table[axis].to_numpy() for axis in "xyz"])
        for table in (queries, candidates)
    ]
    stack = [(np.arange(len(queries)), np.arange(len(candidates)))]
    while stack:
        query_idx, candidate_idx = stack.pop()
        query_xyz, candidate_xyz = positions[0].take(query_idx, axis=1), positions[
            1
        ].take(candidate_idx, axis=1)
        low = query_xyz.min(axis=1, keepdims=True)
        high = query_xyz.max(axis=1, keepdims=True)
        intersects_box = ((candidate_xyz - candidate_xyz.clip(low, high)) ** 2).sum(
            axis=0
        ) <= limit
        covers_box = (np.maximum(candidate_xyz - low, high - candidate_xyz) ** 2).sum(
            axis=0
        ) <= limit
        if covers_box.any():
            yield query_idx, candidate_idx[covers_box], None
        boundary = np.flatnonzero(intersects_box & ~covers_box)
        if len(query_idx) * len(boundary) > PAIR_BATCH_SIZE:
            halves = np.array_split(
                query_idx[query_xyz[np.argmax(high - low)].argsort()], 2
            )
            stack += [(half, candidate_idx[boundary]) for half in halves]
        elif len(boundary):
            yield query_idx, candidate_idx[boundary], sum(
                (p[:, None] - q[boundary]) ** 2
                for p, q in zip(query_xyz, candidate_xyz)
            ) <= limit


def weigh_neighbours(points: pa.Table, limit: float) -> pa.Table:
    """Return each query ``point`` with the total ``weight`` of the candidates within the radius."""
    queries, candidates = _split_queries_and_candidates(points)
    weights = candidates["weight"].to_numpy()
    totals = np.zeros(len(queries), np.int64)
    for query_idx, candidate_idx, in_radius in _iter_neighbour_blocks(
        queries, candidates, limit
    ):
        totals[query_idx] += (
            weights[candidate_idx].sum()
            if in_radius is None
            else in_radius @ weights[candidate_idx]
        )
    return pa.table({"point": queries["point"], "weight": totals})


def link_to_cores(points: pa.Table, limit: float) -> pa.Table:
    """Link each query (``seeker``) to one grid cell (``square``) per connected component of core points in range.

    Queries with ``is_core`` are identified by grid cell and merge their neighbours' components, so each cell
    needs only one row. Non-core queries are identified by point and never merge components.
    """
    queries, cores = _split_queries_and_candidates(points)
    cells = np.unique(points["square"].to_numpy())
    query_cell, core_cell = (
        np.searchsorted(cells, table["square"].to_numpy()) for table in (queries, cores)
    )
    node_ids = np.concatenate([cells, queries["point"].to_numpy()])
    query_node = np.where(
        queries["is_core"].to_numpy(), query_cell, np.arange(len(cells), len(node_ids))
    )

    edges = [np.empty(0, np.int64)]
    for query_idx, core_idx, in_radius in _iter_neighbour_blocks(queries, cores, limit):
        candidate_cells, starts = np.unique(core_cell[core_idx], return_index=True)
        pairs = np.add.outer(query_node[query_idx] * len(cells), candidate_cells)
        edges.append(
            np.unique(
                pairs
                if in_radius is None
                else pairs[np.logical_or.reduceat(in_radius, starts, axis=1)]
            )
        )
    left, right = np.divmod(np.concatenate(edges), len(cells))

    from_core = left < len(cells)
    root = find_component_labels(len(cells), left[from_core], right[from_core])
    merged = np.flatnonzero(root != np.arange(len(cells)))
    border_edges = np.unique([left[~from_core], root[right[~from_core]]], axis=1)
    src, dst = np.hstack([[merged, root[merged]], border_edges])
    return pa.table(
        {"is_core": src < len(cells), "seeker": node_ids[src], "square": cells[dst]}
    )
