"""Set-similarity join within a shard: filter with an R-tree of count vectors, then verify exactly.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The
sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The
same bound, computed against a bounding box's upper corner, holds for every set inside the box.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from halfstar.llm.batches import lengths_to_offsets, concat_ranges

FANOUT = 48
# With about two tokens per bucket, the overlap bound for unrelated sets is 60% of their size.
TOKENS_PER_GROUP = 2
GROUP_RANGE = (32, 4096)

# Whether an overlap meets the similarity threshold for two set sizes. Must be monotonic:
# for a fixed overlap, increasing a size never turns a non-match into a match.
CanLink = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Node:
    """R-tree node covering positions ``start`` to ``end`` in tree order. A leaf holds one point."""

    start: int
    end: int
    corner: np.ndarray
    least_size: int
    children: Sequence["_Node"] = ()
    child_corners: np.ndarray | None = None
    child_sizes: np.ndarray | None = None

    def passing(self, point: np.ndarray, size: int, can_link: CanLink) -> np.ndarray:
        """Return the indices of children whose overlap bound with the query meets the threshold."""
        bounds = np.minimum(self.child_corners, point).sum(axis=1)
        return np.flatnonzero(can_link(bounds, size, self.child_sizes))


def link_sets(
    sets: Sequence[np.ndarray], sizes: np.ndarray, labels: np.ndarray, can_link: CanLink
) -> np.ndarray:
    """Return the smallest label in each set's connected component.

    Sets with the same label start out connected. ``sets`` holds the distinct token hashes that may
    be shared, and ``sizes`` the full set sizes. Subtrees already connected to the query set are
    skipped, so a group of near-duplicates costs one verification per member rather than per pair.
    """
    points = _count_vectors(sets)
    order = np.arange(len(sets))
    root = _bulk_load(points, sizes, order, 0, len(order))
    components = labels[order]
    for pos, query in enumerate(order):
        for candidate in _iter_unlinked_candidates(
            root, pos, points[query], sizes[query], components, can_link
        ):
            overlap = len(
                np.intersect1d(sets[query], sets[order[candidate]], assume_unique=True)
            )
            if can_link(overlap, sizes[query], sizes[order[candidate]]):
                low, high = sorted((components[pos], components[candidate]))
                components[components == high] = low
    return components[np.argsort(order)]


def find_linked_pairs(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    pair_mask: np.ndarray,
    can_link: CanLink,
) -> np.ndarray:
    """Return the adjacency matrix of all pairs in ``pair_mask`` that meet the threshold."""
    points = _count_vectors(sets)
    order = np.arange(len(sets))
    root = _bulk_load(points, sizes, order, 0, len(order))
    lengths = np.array([len(hashes) for hashes in sets])
    offsets = lengths_to_offsets(lengths)
    tokens, codes = np.unique_inverse(np.concatenate(sets))
    links = np.zeros_like(pair_mask)
    last_query = np.full(len(tokens), -1, np.int32)
    for query in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = order[
            _find_within_bound(root, points[query], sizes[query], can_link)
        ]
        candidates = candidates[pair_mask[query, candidates]]
        last_query[codes[offsets[query] : offsets[query + 1]]] = query
        is_shared = (
            last_query[codes[concat_ranges(offsets[candidates], lengths[candidates])]]
            == query
        )
        overlaps = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(lengths[candidates])]
        )
        links[query, candidates] = can_link(overlaps, sizes[query], sizes[candidates])
    return links


def _count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    n_buckets = int(
        np.clip(
            np.mean([len(hashes) for hashes in sets]) / TOKENS_PER_GROUP, *GROUP_RANGE
        )
    )
    return np.array(
        [np.bincount(hashes % n_buckets, minlength=n_buckets) for hashes in sets],
        np.int32,
    )


def _bulk_load(
    points: np.ndarray, sizes: np.ndarray, order: np.ndarray, start: int, end: int
) -> _Node:
    """Sort ``order[start:end]`` in place by its widest dimension and split into packed subtrees."""
    members = order[start:end]
    if len(members) == 1:
        return _Node(start, end, points[members[0]], sizes[members[0]])
    capacity = 1
    while capacity * FANOUT < len(members):
        capacity *= FANOUT
    if capacity > 1:
        coordinates = np.column_stack([sizes[members], points[members]])
        members[:] = members[
            np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()])
        ]
    children = [
        _bulk_load(points, sizes, order, child_start, min(child_start + capacity, end))
        for child_start in range(start, end, capacity)
    ]
    corners = np.array([child.corner for child in children])
    min_sizes = np.array([child.least_size for child in children])
    return _Node(
        start, end, corners.max(axis=0), min_sizes.min(), children, corners, min_sizes
    )


def _iter_unlinked_candidates(
    root: _Node,
    pos: int,
    point: np.ndarray,
    size: int,
    components: np.ndarray,
    can_link: CanLink,
) -> Iterator[int]:
    """Yield positions before ``pos`` that pass the overlap bound and are in another component."""
    stack = [root]
    while stack:
        node = stack.pop()
        if (components[node.start : min(node.end, pos)] == components[pos]).all():
            continue
        if not node.children:
            yield node.start
            continue
        candidates = node.passing(point, size, can_link)
        stack.extend(
            node.children[i] for i in candidates if node.children[i].start < pos
        )


def _find_within_bound(
    node: _Node, point: np.ndarray, size: int, can_link: CanLink
) -> np.ndarray:
    """Return all positions under ``node`` that pass the overlap bound."""
    if not node.children:
        return np.array([node.start])
    candidates = node.passing(point, size, can_link)
    if len(node.children) == node.end - node.start or not len(candidates):
        return node.start + candidates
    return np.concatenate(
        [
            _find_within_bound(node.children[i], point, size, can_link)
            for i in candidates
        ]
    )
