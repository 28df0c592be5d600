"""Nearest-neighbour search for comparables within one block of sales.

Sales, k-d tree nodes and each subject's query range are all represented as bounding boxes in the same
six dimensions. A node is pruned unless it could improve on the subject's current worst match, so the
search stays fast even with thousands of sales at one address.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = slice(0, 3)
RECENCY = 3
AREA = 4
SUBTYPE = 5
LEAF_SIZE = 16
SUBJECT_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ComparableCriteria:
    """Thresholds for matching earlier sales of the same subtype, and the maximum number of matches."""

    count: int = 5
    within_m: int = 1000
    within_days: int = 180
    smallest_area: float = 0.75
    largest_area: float = 1.25
    earth_radius_m: float = 6_371_000.0


class _KdTree:
    """A balanced k-d tree in heap order: node 1 is the root and node n has children 2n and 2n + 1."""

    def __init__(
        self, points: np.ndarray, days: np.ndarray, criteria: ComparableCriteria
    ):
        self.size = size = points.shape[1]
        self.depth = ((size - 1) // LEAF_SIZE).bit_length()
        self.leaf_count = 1 << self.depth
        points = np.pad(
            points, ((0, 0), (0, -size % self.leaf_count)), constant_values=np.nan
        )
        lows, highs = [points[:, :1]], [points[:, :1]]
        for level in range(self.depth + 1):
            points = points.reshape(len(points), 1 << level, -1)
            lows.append(np.fmin.reduce(points, axis=2))
            highs.append(np.fmax.reduce(points, axis=2))
            split_values = points[
                _choose_split_dimension(lows[-1], highs[-1], days, criteria),
                np.arange(1 << level),
            ]
            points = np.take_along_axis(points, np.argsort(split_values)[None], axis=2)
        self.leaves = points
        self.low = np.hstack(lows)
        self.high = np.hstack(highs)


def _choose_split_dimension(
    low: np.ndarray, high: np.ndarray, days: np.ndarray, criteria: ComparableCriteria
) -> np.ndarray:
    """Choose the dimension that most exceeds the query range; if none does, split spatially down to one metre."""
    low, high = np.nan_to_num(low, nan=1.0), np.nan_to_num(high, nan=1.0)
    priority = high - low
    extent = priority[SPACE] / (2 * criteria.within_m)
    priority[SPACE] = np.where(
        priority[SPACE] > 1, np.maximum(extent, 1 + extent / 100), 0
    )
    newest, oldest = (
        days.take(bound[RECENCY].astype(int), mode="clip") for bound in (low, high)
    )
    priority[RECENCY] = (newest - oldest + 1e-9) / criteria.within_days
    priority[AREA] = (np.log(high[AREA]) - np.log(low[AREA])) / np.log(
        criteria.largest_area / criteria.smallest_area
    )
    priority[SUBTYPE] = np.where(priority[SUBTYPE] > 0, np.inf, 0)
    return priority.argmax(axis=0)


def _find_best_scores(
    tree: _KdTree,
    low: np.ndarray,
    high: np.ndarray,
    radius_m: np.ndarray,
    criteria: ComparableCriteria,
) -> np.ndarray:
    """Return each subject's lowest scores, ``metres * size + recency``. Traversal is vectorized across subjects."""

    def compute_min_score(
        subject: np.ndarray, box_low: np.ndarray, box_high: np.ndarray
    ) -> np.ndarray:
        query_low = low[:, subject, None]
        query_high = high[:, subject, None]
        gap = np.maximum(np.maximum(box_low - query_high, query_low - box_high), 0)
        diameter = 2 * criteria.earth_radius_m
        chord = np.sqrt(np.square(gap[SPACE]).sum(axis=0))
        metres = np.floor(diameter * np.arcsin(np.minimum(chord / diameter, 1)) + 0.5)
        score = metres * tree.size + np.maximum(box_low[RECENCY], query_low[RECENCY])
        return np.where(gap[RECENCY:].any(axis=0), np.inf, score)

    count = low.shape[1]
    top_k = np.repeat((radius_m[:, None] + 1.0) * tree.size, criteria.count, axis=1)
    node_stack = np.ones((count, tree.depth + 2), dtype=int)
    bound_stack = np.zeros((count, tree.depth + 2))
    stack_size = (low[RECENCY] <= high[RECENCY]).astype(int)
    while (subject := np.flatnonzero(stack_size)).size:
        stack_size[subject] -= 1
        subject = subject[
            bound_stack[subject, stack_size[subject]] < top_k[subject, -1]
        ]
        node = node_stack[subject, stack_size[subject]]

        at_leaf = node >= tree.leaf_count
        leaf_subject = subject[at_leaf]
        sales = tree.leaves[:, node[at_leaf] - tree.leaf_count]
        top_k[leaf_subject] = np.sort(
            np.hstack(
                [top_k[leaf_subject], compute_min_score(leaf_subject, sales, sales)]
            )
        )[:, : criteria.count]

        subject, children = subject[~at_leaf], 2 * node[~at_leaf, None] + [0, 1]
        scores = compute_min_score(
            subject, tree.low[:, children], tree.high[:, children]
        )
        row_idx = np.arange(len(subject))
        worse_child = scores.argmax(axis=1)
        for child in (worse_child, 1 - worse_child):
            node_stack[subject, stack_size[subject]] = children[row_idx, child]
            bound_stack[subject, stack_size[subject]] = scores[row_idx, child]
            stack_size[subject] += scores[row_idx, child] < top_k[subject, -1]
    return top_k


def add_matches(
    subjects: pa.Table, candidates: pa.Table, criteria: ComparableCriteria
) -> pa.Table:
    """Append a ``matches`` list column with each subject's best candidates within its ``reach_m`` radius.

    Candidates are ranked by distance in whole metres, then most recent date, then smallest listing key.
    """
    candidates = candidates.sort_by(
        [("day", "descending"), ("listingkey", "ascending")]
    )
    size = len(candidates)
    days = candidates["day"].to_numpy()
    subtypes = candidates["subtype"].unique()

    def to_points(
        sales: pa.Table, recency: np.ndarray, area_factor: float
    ) -> np.ndarray:
        subtype = pc.index_in(sales["subtype"], subtypes).fill_null(-1).to_numpy()
        coords = [sales[axis].to_numpy() for axis in "xyz"]
        return np.array(
            [*coords, recency, sales["area"].to_numpy() * area_factor, subtype],
            dtype=float,
        )

    tree = _KdTree(to_points(candidates, np.arange(size), 1.0), days, criteria)
    age = -subjects["day"].to_numpy()
    radius_m = subjects["reach_m"].to_numpy()
    low = to_points(
        subjects, np.searchsorted(-days, age, "right"), criteria.smallest_area
    )
    high = to_points(
        subjects,
        np.searchsorted(-days, age + criteria.within_days, "right") - 1,
        criteria.largest_area,
    )
    batches = (
        slice(start, start + SUBJECT_BATCH_SIZE)
        for start in range(0, len(subjects) + 1, SUBJECT_BATCH_SIZE)
    )
    scores = np.vstack(
        [
            _find_best_scores(
                tree, low[:, batch], high[:, batch], radius_m[batch], criteria
            )
            for batch in batches
        ]
    )

    metres, recency = np.divmod(scores.astype(np.int64), size)
    is_match = metres <= radius_m[:, None]
    matches = candidates.select(["day", "listingkey", "price_per_sqft"]).take(
        recency[is_match]
    )
    matches = matches.add_column(
        0, "distance_m", pa.array(metres[is_match], pa.int32())
    )
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matches.columns], matches.column_names
    )
    offsets = pa.array(np.append(0, is_match.sum(axis=1).cumsum()), pa.int32())
    return subjects.append_column("matches", pa.ListArray.from_arrays(offsets, entries))
