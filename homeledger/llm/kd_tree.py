"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_MAX_EXACT_DOUBLE_INT = 2.0**53


class Leaders:
    """Running top-``k`` scores and IDs for each query. Ties are broken by the smaller ID."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.kth = min_scores.copy()

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a score matrix into the buffer, with one row per entry of ``queries`` and one column per ID."""
        can_improve = scores.max(axis=1) >= self.kth[queries]
        queries = queries[can_improve]
        scores = scores[can_improve]
        all_ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack(
            [
                self.scores[queries],
                np.where(scores >= self.kth[queries, None], scores, NO_SCORE),
            ]
        )
        top_idx = np.lexsort((all_ids, ~all_scores))[:, : self.scores.shape[1]]
        self.scores[queries], self.ids[queries] = (
            np.take_along_axis(arr, top_idx, 1) for arr in (all_scores, all_ids)
        )
        self.kth[queries] = np.maximum(self.kth[queries], self.scores[queries, -1])


class KdTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node.

    Node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        self._boxes, self._leaves = {}, {}
        self._reach = np.abs(vectors).max(axis=0).astype(np.float64)
        stack = [(1, np.arange(len(ids)))]
        while stack:
            node, rows = stack.pop()
            points = vectors[rows]
            low, high = points.min(axis=0), points.max(axis=0)
            self._boxes[node] = np.concatenate([high, low]).astype(np.float64)
            if len(rows) <= leaf_size:
                self._leaves[node] = ids[rows], points
            else:
                mid = len(rows) // 2
                rows = rows[np.argpartition(points[:, np.argmax(high - low)], mid)]
                stack += [(2 * node, rows[:mid]), (2 * node + 1, rows[mid:])]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top_k: Leaders) -> int:
        """Update ``top_k`` with all qualifying vectors except self-matches, and return the number of scores computed.

        A node's scores are bounded above by the corner of its bounding box in the query's direction. The
        queries traverse the tree as a batch in best-first order, and a subtree is pruned for a query when
        its upper bound is below that query's k-th score.
        """
        max_abs_scores = np.abs(queries) @ self._reach
        exact_queries = (
            queries.astype(np.float64)
            if max_abs_scores.max() < _MAX_EXACT_DOUBLE_INT
            else queries
        )
        tolerance = max_abs_scores * queries.shape[1] * 4 / _MAX_EXACT_DOUBLE_INT
        signed_parts = np.hstack(
            [np.maximum(queries, 0), np.minimum(queries, 0)]
        ).astype(np.float64)

        frontier = [
            (0.0, 1, np.arange(len(queries)), signed_parts @ self._boxes[1] + tolerance)
        ]
        num_scored = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.kth[active]]
            if len(active) and node in self._leaves:
                ids, points = self._leaves[node]
                scores = (
                    exact_queries[active] @ points.T.astype(exact_queries.dtype)
                ).astype(np.int64)
                scores[query_ids[active, None] == ids] = NO_SCORE
                top_k.offer(active, scores, ids)
                num_scored += scores.size
            elif len(active):
                for child in (2 * node, 2 * node + 1):
                    bounds = (
                        signed_parts[active] @ self._boxes[child] + tolerance[active]
                    )
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
        return num_scored
