"""Best-fit-decreasing packing (Ding et al., "Fewer truncations improve language modeling", 2024).

Remaining capacity is an integer below the bin size. A segment tree indexed by capacity rather than
by bin finds the best fit in time independent of the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


class CapacityTree:
    """Segment tree of open bins by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, bin_size: int):
        self._first_leaf = 2 ** bin_size.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_index: int, capacity: int) -> None:
        """Add a bin with the given remaining ``capacity``."""
        self._bins[capacity].append(bin_index)
        self._refresh(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``. Return its index and remaining capacity, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._first_leaf
        bin_index = self._bins[capacity].pop()
        self._refresh(capacity)
        return bin_index, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._largest[node] = capacity if self._bins[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], bin_size: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin.

    Sizes must be between 1 and ``bin_size``. Items of equal size are packed in input order.
    """
    bins: list[list[int]] = []
    tree = CapacityTree(bin_size)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, capacity = tree.take(sizes[item_index]) or (len(bins), bin_size)
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        if capacity > sizes[item_index]:
            tree.put(bin_index, capacity - sizes[item_index])
    return bins
