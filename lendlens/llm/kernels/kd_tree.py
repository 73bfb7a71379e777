"""A KD-tree for maximum inner product search over integer vectors."""

from __future__ import annotations

import heapq

import numpy as np

LEAF_ROWS = 128

# Sentinel score and id for unfilled top-k entries.
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1


class KDTree:
    """A KD-tree where node ``n`` has children ``2 n`` and ``2 n + 1`` and a tight bounding box."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self.width = vectors.shape[1]
        self._boxes: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._largest = int(np.abs(vectors).max())
        downcast_vectors = vectors.astype(np.min_scalar_type(-self._largest - 1))
        self._grow(1, ids, downcast_vectors, leaf_rows)

    def _grow(
        self, node: int, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> None:
        """Build a subtree by splitting recursively at the median of the widest dimension."""
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        self._boxes[node] = low, high, ids.min()
        if len(ids) <= leaf_rows:
            self._leaves[node] = ids, vectors
            return
        split_dim = np.argmax(high.astype(np.int64) - low)
        for side, rows in enumerate(
            np.array_split(np.lexsort((ids, vectors[:, split_dim])), 2)
        ):
            self._grow(2 * node + side, ids[rows], vectors[rows], leaf_rows)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update the top-k ``scores`` and ``ids`` in place and return the inner product count.

        All queries share one best-first traversal, visiting the node with the highest upper bound
        next. A query prunes a node if nothing in it can outrank the query's current k-th result.
        """
        # Floating point is faster, and exact as long as no sum exceeds 2 ** 53.
        fits_double = int(np.abs(queries).max()) * self._largest * self.width < 2**53
        queries = queries.astype(np.float64 if fits_double else np.int64)
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        heap, n_products = [], 0

        def enqueue(node: int, active: np.ndarray) -> None:
            low, high, _ = self._boxes[node]
            upper_bounds = (positive[active] @ high + negative[active] @ low).astype(
                np.int64
            )
            heapq.heappush(heap, (-upper_bounds.max(), node, active, upper_bounds))

        enqueue(1, np.arange(len(queries)))
        while heap:
            _, node, active, upper_bounds = heapq.heappop(heap)
            wins_ties = self._boxes[node][2] < ids[active, -1]
            active = active[upper_bounds + wins_ties > scores[active, -1]]
            if not len(active):
                continue
            if node not in self._leaves:
                enqueue(2 * node, active)
                enqueue(2 * node + 1, active)
                continue
            leaf_ids, vectors = self._leaves[node]
            products = (queries[active] @ vectors.T).astype(np.int64)
            products[query_ids[active, None] == leaf_ids] = NO_SCORE
            n_products += products.size
            can_improve = products.max(axis=1) >= scores[active, -1]
            _update_top_k(
                scores, ids, active[can_improve], products[can_improve], leaf_ids
            )
        return n_products


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    products: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    all_scores = np.hstack([scores[rows], products])
    all_ids = np.hstack([ids[rows], np.broadcast_to(new_ids, products.shape)])
    top_k = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
    ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
