"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

The solver operates on a histogram of item sizes, so its cost depends on the bin capacity, not the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The contents of one bin, as (size, count) pairs in descending order of size.
Pattern = tuple[tuple[int, int], ...]

# The sizes of the parts that an item is split into.
Cut = tuple[int, ...]

_TOLERANCE = 1e-7


def plan_bins(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern so that every item is packed exactly once.

    The LP relaxation is solved to within ``gap`` of its lower bound and the bin counts are rounded down. This leaves
    less than one bin per pattern, and the remaining items are packed greedily, filling each bin as much as possible.
    """
    sizes = np.array(
        sorted((size for size, count in histogram.items() if count), reverse=True),
        np.int64,
    )
    if not len(sizes):
        return {}
    if sizes[0] > capacity or sizes[-1] < 1:
        raise ValueError(f"Sizes must be from 1 to {capacity}.")
    remaining = np.array([histogram[size] for size in sizes], np.int64)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(pattern: np.ndarray, n_bins: int) -> None:
        in_pattern = pattern > 0
        if n_bins := min(
            n_bins, int((remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            plan[
                tuple(zip(sizes[in_pattern].tolist(), pattern[in_pattern].tolist()))
            ] += n_bins
            remaining[:] -= n_bins * pattern

    for pattern, n_bins in zip(*solve_relaxation(sizes, remaining, capacity, gap)):
        allocate_bins(pattern, int(n_bins + _TOLERANCE))
    while remaining.any():
        allocate_bins(
            _find_fullest_bin(sizes, remaining, capacity), int(remaining.max())
        )
    return dict(plan)


def plan_cuts(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> tuple[dict[Cut, int], dict[Pattern, int]]:
    """Split items to reduce waste, and return the item count for each cut and the resulting packing plan.

    Some inputs cannot be packed tightly, such as items that are all just over half a bin. Items are split to fit the
    free space while the number of bins above the lower bound exceeds both one and ``max_waste`` of the total.
    """
    cut_counts = Counter({(size,): count for size, count in histogram.items()})
    min_bins = -(-sum(size * count for size, count in histogram.items()) // capacity)
    plan = plan_bins(histogram, capacity)
    while (n_bins := sum(plan.values())) - min_bins > max(max_waste * n_bins, 1):
        new_cut_counts = _cut_to_fill_gaps(cut_counts, plan, capacity, max_waste)
        part_histogram: Counter[int] = Counter()
        for cut, count in new_cut_counts.items():
            for size in cut:
                part_histogram[size] += count
        new_plan = plan_bins(part_histogram, capacity)
        if sum(new_plan.values()) >= n_bins:
            break
        cut_counts, plan = new_cut_counts, new_plan
    return {cut: count for cut, count in cut_counts.items() if len(cut) > 1}, plan


def _cut_to_fill_gaps(
    cut_counts: Counter[Cut],
    plan: Mapping[Pattern, int],
    capacity: int,
    max_waste: float,
) -> Counter[Cut]:
    """For each underfilled pattern, split the largest part in some of its bins to fill the gaps in the others."""
    cut_counts = cut_counts.copy()
    for pattern, n_bins in plan.items():
        largest, gap = pattern[0][0], capacity - sum(
            size * count for size, count in pattern
        )
        if not max_waste * capacity < gap < largest:
            continue
        n_fillers, remainder = divmod(largest, gap)
        parts = (gap,) * n_fillers + ((remainder,) if remainder else ())
        n_to_cut = n_bins // (n_fillers + 1)
        # Prefer items that are already split, so that more items stay intact.
        for cut in sorted(
            (cut for cut in cut_counts if largest in cut), key=len, reverse=True
        ):
            n_cut = min(n_to_cut, cut_counts[cut])
            idx = cut.index(largest)
            cut_counts.update({cut: -n_cut, cut[:idx] + parts + cut[idx + 1 :]: n_cut})
            n_to_cut -= n_cut
        cut_counts = +cut_counts
    return cut_counts


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (rows of counts per size) and fractional bin counts that meet ``demand`` in the fewest bins.

    Uses the simplex method with column generation: each size is priced at its dual value, and a pattern with a total
    value above one bin improves the solution. Stops when no such pattern exists, or when the dual bound proves that
    the solution is within ``gap`` of the optimum.
    """
    patterns, bin_counts = _first_fit(sizes, demand, capacity)
    # Invert by pivoting: NumPy's inversion can deadlock in a process that has forked, such as one that started Spark.
    basis_inv = np.eye(len(sizes))
    for idx, pattern in enumerate(patterns):
        _pivot(basis_inv, _simplex_direction(basis_inv, pattern), idx)
    lower_bound = demand @ sizes / capacity
    while True:
        duals = basis_inv.sum(axis=0)
        candidates = _find_best_patterns(sizes, duals, capacity)
        values = candidates @ duals
        lower_bound = max(lower_bound, bin_counts.sum() / values.max())
        if bin_counts.sum() <= lower_bound * (1 + max(gap, 2 * _TOLERANCE)):
            return patterns, bin_counts
        threshold = 1 + (values.max() - 1) / 4
        while values.max() > threshold:
            entering = candidates[values.argmax()]
            direction = _simplex_direction(basis_inv, entering)
            eligible = np.flatnonzero(direction > _TOLERANCE)
            # The tolerance breaks ties in the ratio test in favour of the most numerically stable pivot.
            leaving = eligible[
                ((bin_counts[eligible] + _TOLERANCE) / direction[eligible]).argmin()
            ]
            step = bin_counts[leaving] / direction[leaving]
            _pivot(basis_inv, direction, leaving)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            patterns[leaving], bin_counts[leaving] = entering, step
            values -= (direction.sum() - 1) * (candidates @ basis_inv[leaving])


def _simplex_direction(basis_inv: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Express ``pattern`` as a linear combination of the patterns in the current basis."""
    return basis_inv[:, pattern > 0] @ pattern[pattern > 0]


def _pivot(basis_inv: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update ``basis_inv`` in place as a pattern with the given ``direction`` replaces the one at index ``leaving``."""
    pivot_row = basis_inv[leaving] / direction[leaving]
    nonzero = np.abs(direction) > 1e-12
    basis_inv[nonzero] -= np.outer(direction[nonzero], pivot_row)
    basis_inv[leaving] = pivot_row


def _first_fit(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial solution for descending ``sizes``. Row i is the pattern that exhausts the demand for size i."""
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    bin_counts = np.zeros(len(sizes))
    remaining = demand.astype(float)
    available = np.ones(len(sizes), bool)
    while available.any():
        pattern = np.zeros(len(sizes), np.int64)
        free_space = capacity
        while len(fitting := np.flatnonzero(available & (sizes <= free_space))):
            pattern[fitting[0]], free_space = divmod(free_space, sizes[fitting[0]])
        used = np.flatnonzero(pattern)
        limiting = used[(remaining[used] / pattern[used]).argmin()]
        patterns[limiting], bin_counts[limiting], available[limiting] = (
            pattern,
            remaining[limiting] / pattern[limiting],
            False,
        )
        remaining = np.maximum(remaining - bin_counts[limiting] * pattern, 0)
    return patterns, bin_counts


def _find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack table."""
    # Size 1 has a value of at least 0, so it also represents one unit of unused space.
    value_by_size = np.full(capacity + 1, -np.inf)
    index_by_size = np.full(capacity + 1, len(sizes))
    value_by_size[1] = 0
    value_by_size[sizes[duals > 0]], index_by_size[sizes[duals > 0]] = duals[
        duals > 0
    ], np.flatnonzero(duals > 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        values = best_value[:space] + value_by_size[space:0:-1]
        prev_space = values.argmax()
        best_value[space], last_size[space] = values[prev_space], space - prev_space

    patterns = np.eye(len(sizes), len(sizes) + 1)
    space = capacity - sizes
    while len(unfilled := np.flatnonzero(space)):
        patterns[unfilled, index_by_size[last_size[space[unfilled]]]] += 1
        space -= last_size[space]
    return patterns[:, :-1].copy()


def _find_fullest_bin(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that contains the largest remaining item, preferring larger items to fill it."""
    largest_idx = np.flatnonzero(remaining)[0]
    pattern = (np.arange(len(sizes)) == largest_idx).astype(np.int64)
    free_space = int(capacity - sizes[largest_idx])
    items = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining - pattern, free_space // sizes)
    ).tolist()
    # Bit n of subset_sums[k] is set if a subset of the first k items sums to n.
    subset_sums = [1]
    for item in items:
        if subset_sums[-1] >> free_space:
            break
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << int(sizes[item]))
            & ((2 << free_space) - 1)
        )
    target_sum = subset_sums[-1].bit_length() - 1
    for item, prev_sums in reversed(list(zip(items, subset_sums[:-1]))):
        if not prev_sums >> target_sum & 1:
            pattern[item] += 1
            target_sum -= int(sizes[item])
    return pattern
