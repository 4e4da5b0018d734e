"""A flat proximity graph over one shard of unit vectors (Subramanya et al., 2019)."""

import numpy as np

from halfstar.llm.batches import run_starts

FLOATS_PER_CHUNK = 1 << 15


def pruned_neighbours(
    points: np.ndarray, n_nearest: int, n_random: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and target indices of the edges kept by robust pruning, sorted by source.

    A point's candidates are its nearest neighbours plus a random sample that provides long-range
    edges. Candidates are processed by increasing distance, and each retained candidate prunes any
    other that is at least ``alpha`` times closer to it than to the source point.
    """
    n_points = len(points)
    sq_distances = np.maximum(2 - 2 * points @ points.T, 0)
    np.fill_diagonal(sq_distances, 0)
    nearest = np.argpartition(sq_distances, min(n_nearest, n_points - 1), axis=1)[
        :, : n_nearest + 1
    ]
    candidates = np.hstack(
        [
            nearest,
            np.random.default_rng(0).integers(n_points, size=(n_points, n_random)),
        ]
    )
    candidates = np.take_along_axis(
        candidates,
        np.argsort(np.take_along_axis(sq_distances, candidates, 1), axis=1),
        1,
    )
    # Transpose to one row per candidate rank so that each iteration reads contiguous memory.
    prune_thresholds = (
        np.take_along_axis(sq_distances, candidates, 1).T.copy() / alpha**2
    )
    candidates = candidates.T.copy()
    keep_mask = candidates != np.arange(n_points)
    for rank in range(len(candidates) - 1):
        candidate_sq_distances = sq_distances.take(
            candidates[rank] * n_points + candidates[rank + 1 :]
        )
        keep_mask[rank + 1 :] &= ~keep_mask[rank] | (
            candidate_sq_distances > prune_thresholds[rank + 1 :]
        )
    return np.nonzero(keep_mask.T)[0], candidates.T[keep_mask.T]


def medoid(points: np.ndarray) -> int:
    """Return the index of the point closest to the centroid."""
    return int((points @ points.mean(axis=0)).argmax())


def range_search(
    adjacency: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a mask per query of the points beam search finds with cosine >= ``threshold``.

    ``adjacency`` and ``entry_points`` are boolean matrices with one row per point and per query,
    respectively. The search greedily expands the most similar unexpanded point while it ranks in
    the top ``beam_width``. In-range points do not count towards the beam width, so all of them are
    expanded. Pruning only replaces an edge with a short alternative path, so once a query has a
    match, its search is limited to twice the range radius.
    """
    min_expand_cosine = 1 - 4 * (1 - threshold)
    has_match = np.zeros(len(queries), bool)
    unvisited = np.ones(entry_points.shape, bool)
    matches = np.zeros(entry_points.shape, bool)
    # Cosine similarities of out-of-range points: the unexpanded frontier and the best expanded ones.
    frontier = np.full(entry_points.shape, -np.inf, np.float32)
    expanded = np.full((len(queries), beam_width), -np.inf, np.float32)
    edge_bits = np.packbits(adjacency, axis=1)
    active = np.arange(len(queries))
    to_visit = entry_points
    while len(active):
        to_visit = to_visit & unvisited[active]
        unvisited[active] ^= to_visit
        pairs = np.flatnonzero(to_visit)
        rows = pairs // len(points)
        query_ids = active[rows]
        point_ids = pairs - rows * len(points)
        dots = paired_dots(queries, points, query_ids, point_ids)
        in_range = np.flatnonzero(dots >= threshold)
        matches[query_ids[in_range], point_ids[in_range]] = has_match[
            query_ids[in_range]
        ] = True
        dots[in_range] = -np.inf
        frontier.put(query_ids * len(points) + point_ids, dots)

        best = frontier[active].argmax(axis=1)
        worst = expanded[active].argmin(axis=1)
        cosines, frontier[active, best] = frontier[active, best], -np.inf
        is_too_far = has_match[active] & (cosines < min_expand_cosine)
        should_expand = (cosines > expanded[active, worst]) & ~is_too_far
        expanded[active[should_expand], worst[should_expand]] = cosines[should_expand]
        to_visit = adjacency[best]
        to_visit[~should_expand] = False
        group_starts = run_starts(rows[in_range])
        neighbour_bits = np.bitwise_or.reduceat(
            edge_bits[point_ids[in_range]], group_starts
        )
        to_visit[rows[in_range[group_starts]]] |= np.unpackbits(
            neighbour_bits, 1, len(points)
        ).view(bool)
        still_active = to_visit.any(axis=1)
        active = active[still_active]
        to_visit = to_visit[still_active]
    return matches


def paired_dots(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the dot products of ``left[i]`` and ``right[j]``, in chunks to limit memory usage."""
    dots = np.empty(len(i), left.dtype)
    chunk_size = max(1, FLOATS_PER_CHUNK // left.shape[1])
    for start in range(0, len(i), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.vecdot(left.take(i[chunk], 0), right.take(j[chunk], 0))
    return dots


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. Rows must be non-zero."""
    vectors = vectors.astype(float)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
