"""Best-fit bin packing with logarithmic-time bin lookup (Ding et al., 2024)."""

from collections.abc import Iterable


class CapacityTree:
    """Segment tree that indexes open bins by remaining capacity.

    Each node counts the bins whose remaining capacity falls in its range. The tree size depends on the bin capacity,
    not on the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._n_leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._count(remaining, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its id and remaining capacity, or None if no bin fits."""
        node = self._n_leaves + size
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._n_leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._n_leaves
        self._count(remaining, -1)
        return self._bins[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._n_leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item to the fullest bin it fits in. Return each item's zero-based bin id and offset in that bin."""
    tree = CapacityTree(capacity)
    n_bins = 0
    assignments = []
    for size in sizes:
        bin_id, remaining = tree.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        assignments.append((bin_id, capacity - remaining))
        if remaining > size:
            tree.put(bin_id, remaining - size)
    return assignments
