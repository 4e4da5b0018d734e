"""Bin packing within one task: best-fit decreasing, and lower bounds on the number of bins."""

from collections import defaultdict

import numpy as np

# Orders of the Fekete-Schepers dual-feasible functions to evaluate.
ROUNDING_ORDERS = range(1, 21)


class FreeSpaceTree:
    """Index of open bins by free space, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self.n_leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.n_leaves)
        self.bins = defaultdict(list)

    def put(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with the given free space."""
        self.bins[free_space].append(bin_id)
        if len(self.bins[free_space]) == 1:
            self._set(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(free_space, bin_id)``, or None if no bin fits."""
        if self.most[1] < size:
            return None
        node = 1
        while node < self.n_leaves:
            node = 2 * node + (self.most[2 * node] < size)
        free_space = node - self.n_leaves
        bin_id = self.bins[free_space].pop()
        if not self.bins[free_space]:
            self._set(free_space, 0)
        return free_space, bin_id

    def _set(self, free_space: int, value: int) -> None:
        node = self.n_leaves + free_space
        while node and self.most[node] != value:
            self.most[node] = value
            value = max(value, self.most[node ^ 1])
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Items of equal size are placed in input order."""
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Every length must lie from 1 to {capacity}")
    order = np.argsort(-sizes, kind="stable")
    open_bins = FreeSpaceTree(capacity)
    n_bins = 0
    bin_ids = np.empty(len(sizes), np.int64)
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = open_bins.take(size) or (capacity, n_bins)
        bin_ids[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if free_space > size:
            open_bins.put(free_space - size, bin_id)
    return bin_ids


def offsets_in_bins(sizes: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items laid out contiguously."""
    order = np.argsort(bin_ids, kind="stable")
    prefix_sums = np.cumsum(sizes[order]) - sizes[order]
    offsets = np.empty(len(sizes), np.int64)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(bin_ids[order], bin_ids[order])]
    )
    return offsets


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions.

    A dual-feasible function maps sizes so that any items that fit in a bin still fit, so the total
    mapped size gives a bound. This evaluates the identity and the Fekete-Schepers functions, each
    composed with every threshold function. A threshold function drops items below the threshold
    and rounds an item up to a full bin if it leaves less free space than the threshold.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size_range = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    size_mappings = [size_range]
    for order in ROUNDING_ORDERS:
        quotient, remainder = np.divmod(size_range * (order + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, quotient * order, quotient * (order + 1))
        )
    n_large_items = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for mapped_sizes in size_mappings:
        prefix_sums = np.append(0, np.cumsum(counts * mapped_sizes))
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound,
            int((n_large_items - (-medium_totals // mapped_sizes[capacity])).max()),
        )
    return best_bound
