"""Bin packing on a histogram of item sizes, using dominance reduction followed by best-fit decreasing.

Items of the same size are interchangeable, so a packing is a list of *patterns*, each representing
any number of identical bins. Runtime and output size scale with bin capacity rather than item count.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, islice, repeat, takewhile
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of identical bins: ``items`` holds each bin's (size, count) pairs and ``bins`` is the bin count."""

    items: tuple[tuple[int, int], ...]
    bins: int

    @property
    def load(self) -> int:
        return sum(size * n for size, n in self.items)


class _UnpackedItems:
    """Items not yet assigned to a bin. Searches exclude the items ``reserved`` by a candidate bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.sizes = sorted(self.counts)

    def largest(self, max_size: int, reserved: tuple[int, ...]) -> int:
        """Return the largest available size up to ``max_size``, or 0 if there is none."""
        descending = (
            self.sizes[i] for i in reversed(range(bisect_right(self.sizes, max_size)))
        )
        return next(
            (size for size in descending if self.counts[size] > reserved.count(size)), 0
        )

    def above(self, threshold: int, reserved: tuple[int, ...]) -> Iterator[int]:
        ascending = (
            self.sizes[i]
            for i in range(bisect_right(self.sizes, threshold), len(self.sizes))
        )
        return (size for size in ascending if self.counts[size] > reserved.count(size))

    def fit(
        self, n: int, threshold: int, residual: int, reserved: tuple[int, ...]
    ) -> bool:
        """Return whether any ``n`` items larger than ``threshold`` fit together in the residual capacity."""
        size_groups = (
            repeat(size, self.counts[size] - reserved.count(size))
            for size in self.above(threshold, reserved)
        )
        smallest = list(islice((size for group in size_groups for size in group), n))
        return len(smallest) == n and sum(smallest) <= residual

    def fix(self, sizes: tuple[int, ...]) -> BinPattern:
        """Pack as many bins as possible with this set of sizes and remove the items used.

        Repeating the set is safe because it remains dominant as items are removed.
        """
        required_counts = Counter(sizes)
        n_bins = min(self.counts[size] // n for size, n in required_counts.items())
        for size, n in required_counts.items():
            self.counts[size] -= n * n_bins
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
        return BinPattern(tuple(sorted(required_counts.items(), reverse=True)), n_bins)


def _find_dominant_set(
    unpacked: _UnpackedItems, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Find a set of up to three items that dominates every other feasible set containing ``size``.

    Set A dominates set B if B can be partitioned into subsets that are each no larger than a
    corresponding item of A. Some optimal packing then contains A as a bin (Martello and Toth, 1990).
    Returns None if no such set is found.
    """
    residual, singleton = capacity - size, (size,)
    second = unpacked.largest(residual, singleton)
    if second in (0, residual):
        return (size, second) if second else singleton
    if unpacked.fit(3, 0, residual, singleton):
        return None
    small_sizes = takewhile(
        lambda small: 2 * small <= residual, unpacked.above(0, singleton)
    )
    if all(
        small + unpacked.largest(residual - small, (size, small)) <= second
        for small in small_sizes
    ):
        return size, second
    third = unpacked.largest(residual - second, (size, second))
    return (
        (size, second, third)
        if third and not unpacked.fit(2, third, residual, singleton)
        else None
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Pack dominant sets, largest item first, until none is found. Return the patterns and remaining counts."""
    unpacked = _UnpackedItems(counts)
    patterns = []
    prev_n_patterns = None
    while prev_n_patterns != len(patterns):
        prev_n_patterns = len(patterns)
        for size in unpacked.sizes[::-1]:
            while unpacked.counts[size] and (
                dominant_set := _find_dominant_set(unpacked, size, capacity)
            ):
                patterns.append(unpacked.fix(dominant_set))
    return patterns, dict(+unpacked.counts)


def _fill_bins(
    pattern: BinPattern, size: int, n_items: int, capacity: int
) -> list[BinPattern]:
    """Fill a pattern's bins sequentially until the items or bins run out, and return the resulting patterns."""
    items_per_bin = (capacity - pattern.load) // size
    n_full_bins = min(n_items // items_per_bin, pattern.bins)
    remainder = (
        n_items - n_full_bins * items_per_bin if n_full_bins < pattern.bins else 0
    )
    new_patterns = (
        BinPattern((*pattern.items, (size, items_per_bin)), n_full_bins),
        BinPattern((*pattern.items, (size, remainder)), min(remainder, 1)),
        BinPattern(pattern.items, pattern.bins - n_full_bins - min(remainder, 1)),
    )
    return [new_pattern for new_pattern in new_patterns if new_pattern.bins]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in. Each size adds at most two patterns."""
    patterns_by_load: list[BinPattern] = []
    for size, n_items in sorted(counts.items(), reverse=True):
        while n_items > 0:
            n_feasible = bisect_right(
                patterns_by_load, capacity - size, key=lambda pattern: pattern.load
            )
            best = (
                patterns_by_load.pop(n_feasible - 1)
                if n_feasible
                else BinPattern((), -(-n_items // (capacity // size)))
            )
            for new_pattern in _fill_bins(best, size, n_items, capacity):
                insort(patterns_by_load, new_pattern, key=lambda pattern: pattern.load)
            n_items -= (capacity - best.load) // size * best.bins
    return patterns_by_load


def pack_sizes(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack a histogram of item sizes into bins: dominant sets first, then the rest by best-fit decreasing."""
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"Every size must be from 1 to {capacity}.")
    dominant_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return dominant_patterns + best_fit_decreasing(remaining_counts, capacity)


def bin_count_lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return Martello and Toth's L2 lower bound on the number of bins.

    Each item larger than half the capacity needs its own bin. For any size k up to half the capacity,
    items sized from k to half need extra bins for the load that exceeds the residual capacity of those
    bins, counting only the bins that can still fit an item of size k.
    """
    sizes = sorted(counts)
    cumulative_counts = [0, *accumulate(counts[size] for size in sizes)]
    cumulative_loads = [0, *accumulate(size * counts[size] for size in sizes)]
    large_start = bisect_right(sizes, capacity // 2)
    extra_bins = 0
    for start, size in enumerate(sizes[:large_start]):
        end = bisect_right(sizes, capacity - size)
        excess = (
            cumulative_loads[end]
            - cumulative_loads[start]
            - capacity * (cumulative_counts[end] - cumulative_counts[large_start])
        )
        extra_bins = max(extra_bins, -(-excess // capacity))
    return cumulative_counts[-1] - cumulative_counts[large_start] + extra_bins
