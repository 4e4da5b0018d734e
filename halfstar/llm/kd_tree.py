"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
EXACT_IN_DOUBLE = 2**53
# Upper bounds are padded by this fraction of their maximum magnitude to absorb rounding error.
BOUND_SLACK = 1e-12


class KdTree:
    """A KD-tree with median splits along the widest axis and a tight bounding box per node.

    The tree is complete: node ``i`` has children ``2i + 1`` and ``2i + 2``. Points are indexed in
    id order, and ties go to the smaller index. Duplicate points are split by index and ``first``
    holds each node's smallest index, so a search visits only the start of a group of duplicates.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.points = points[id_order]
        self.first_leaf = (1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()) - 1
        self.members = [np.arange(len(ids))]
        self.low = np.empty((2 * self.first_leaf + 1, points.shape[1]))
        self.high = np.empty_like(self.low)
        for node in range(len(self.low)):
            node_points = self.points[self.members[node]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                axis = (self.high[node] - self.low[node]).argmax()
                mid = len(node_points) // 2
                ordered = self.members[node][
                    np.lexsort((self.members[node], node_points[:, axis]))
                ]
                self.members += [ordered[:mid], ordered[mid:]]
        self.first = np.array([members.min() for members in self.members])

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        max_tie_ids: np.ndarray | int = HIGHEST,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and scores of each query's top ``k`` points.

        The search is best-first: each query has a priority queue of nodes (a row of ``queue``) and
        always expands the node with the highest upper bound. It stops once that bound is below its
        current kth score, which starts at its ``min_scores`` entry.

        A point is excluded if it has the query's own id, scores below ``min_scores``, or ties with
        ``min_scores`` and has an id greater than ``max_tie_ids``.
        """
        tie_cutoffs = np.searchsorted(self.ids, max_tie_ids, "right").reshape(-1, 1)
        scores = np.full((len(queries), k), min_scores[:, None])
        best = np.full((len(queries), k), tie_cutoffs)
        float_queries = queries.astype(np.float64)
        max_abs_scores = np.abs(float_queries) @ np.maximum(
            np.abs(self.low[0]), np.abs(self.high[0])
        )
        queue = np.full((len(queries), len(self.low)), -np.inf)
        queue[:, 0] = np.inf
        active = np.arange(len(queries))
        while len(active):
            nodes = queue[active].argmax(axis=1)
            max_bounds = queue[active, nodes]
            kth_scores = scores[active, -1]
            queue[active, nodes] = -np.inf
            can_improve = _ranks_higher(
                max_bounds, self.first[nodes], kth_scores, best[active, -1]
            )
            expanding = active[can_improve]
            nodes = nodes[can_improve]
            active = active[max_bounds >= kth_scores]
            is_internal = nodes < self.first_leaf
            rows = expanding[is_internal]
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                corners = np.where(
                    float_queries[rows] > 0, self.high[children], self.low[children]
                )
                bounds = (
                    np.einsum("ij,ij->i", float_queries[rows], corners)
                    + BOUND_SLACK * max_abs_scores[rows]
                )
                queue[rows, children] = np.maximum(np.floor(bounds), LOWEST)
            for leaf in np.unique(nodes[~is_internal]):
                rows = expanding[nodes == leaf]
                members = self.members[leaf]
                products = _products(
                    queries[rows], self.points[members], max_abs_scores[rows].max()
                )
                eligible = query_ids[rows, None] != self.ids[members]
                merged = _merge_top_k(
                    scores[rows], best[rows], products, members, eligible
                )
                scores[rows], best[rows] = merged
        rows, ranks = np.nonzero(
            _ranks_higher(scores, best, min_scores[:, None], tie_cutoffs)
        )
        return query_ids[rows], self.ids[best[rows, ranks]], scores[rows, ranks]


def _ranks_higher(
    scores: np.ndarray,
    numbers: np.ndarray,
    other_scores: np.ndarray,
    other_numbers: np.ndarray,
) -> np.ndarray:
    return (scores > other_scores) | (scores == other_scores) & (
        numbers < other_numbers
    )


def _products(
    queries: np.ndarray, points: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range."""
    if max_abs_score < EXACT_IN_DOUBLE:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(
            np.int64
        )
    return (
        (queries.astype(object) @ points.astype(object).T)
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )


def _merge_top_k(
    scores: np.ndarray,
    best: np.ndarray,
    products: np.ndarray,
    members: np.ndarray,
    eligible: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one leaf's candidates into each query's top-k scores and point indices."""
    n_rows, k = scores.shape
    rows, columns = np.nonzero(
        eligible & _ranks_higher(products, members, scores[:, -1:], best[:, -1:])
    )
    scores = np.append(scores, products[rows, columns])
    best = np.append(best, members[columns])
    rows = np.append(np.repeat(np.arange(n_rows), k), rows)
    order = np.lexsort((best, ~scores, rows))
    top_k = order[
        np.searchsorted(rows[order], np.arange(n_rows))[:, None] + np.arange(k)
    ]
    return scores[top_k], best[top_k]
