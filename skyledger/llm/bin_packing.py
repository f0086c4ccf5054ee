"""Compute a bin packing plan from a histogram of item lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in
linear time" (1981). Bins with identical contents are processed as one group, so time and memory depend on the
capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7
# Relative optimality gap: if no configuration's dual value exceeds 1 + _GAP, at most this fraction of bins can be saved.
_GAP = 1e-4


@dataclass(frozen=True)
class BinGroup:
    """A group of ``bins`` identical bins, whose ``contents`` are (length, item count) pairs."""

    bins: int
    contents: tuple[tuple[int, int], ...] = ()

    @property
    def load(self) -> int:
        """The total length of the items in one bin."""
        return sum(length * count for length, count in self.contents)


def apply_linear_grouping(counts: Mapping[int, int], groups: int) -> Counter:
    """Split items, longest first, into equal-size groups and return the counts after rounding up to each group's max."""
    group_size = -(-sum(counts.values()) // groups)
    rounded_counts = Counter()
    rounded_length = 0
    free_slots = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                rounded_length, free_slots = length, group_size
            assigned = min(remaining, free_slots)
            rounded_counts[rounded_length] += assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return rounded_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-value bin configuration containing it, using unbounded knapsack DP."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for space in range(sizes.min(), capacity + 1):
        candidates = np.where(sizes <= space, best_value[space - sizes] + duals, 0.0)
        if candidates[best := candidates.argmax()] > 0:
            best_value[space], last_item[space] = candidates[best], best
    configurations = np.eye(len(sizes))
    space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[space] >= 0)):
        item = last_item[space[unfilled]]
        configurations[unfilled, item] += 1
        space[unfilled] -= sizes[item]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation of bin packing, given ``sizes`` in descending order and the ``demand`` for each.

    Returns the configurations, as rows of slot counts, and the fractional bin count of each. Uses the simplex method
    with Gilmore-Gomory column generation. Zero-cost exchange columns reassign a slot to the next smaller size,
    which keeps the dual prices monotonic and eliminates most iterations.
    """
    basis = np.diag((capacity // sizes).astype(float))
    basis_inv = np.diag(1 / basis.diagonal())
    exchange_columns = np.diff(np.eye(len(sizes)), axis=0)
    # Equal-size groups make the LP degenerate. Perturb the demand slightly to prevent cycling.
    primal = basis_inv @ (
        demand / demand.max() + np.random.default_rng(0).uniform(1e-7, 1e-6, len(sizes))
    )
    column_pool = np.zeros((0, len(sizes)))
    duals = basis_inv.sum(axis=0)
    while True:
        columns, gains = exchange_columns, np.diff(duals)
        if gains.max(initial=0) <= _TOLERANCE:
            columns = column_pool
            gains = column_pool @ duals - 1
            if gains.max(initial=0) <= _GAP:
                columns = column_pool = _solve_pricing_knapsack(sizes, duals, capacity)
                if (gains := column_pool @ duals - 1).max() <= _GAP:
                    is_bin = basis.min(axis=1) >= 0
                    return (
                        basis[is_bin].astype(int),
                        np.maximum(basis_inv @ demand, 0)[is_bin],
                    )
        entering = columns[gains.argmax()]
        nonzero = np.flatnonzero(entering)
        direction = basis_inv[:, nonzero] @ entering[nonzero]
        ratios = np.divide(
            primal,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        primal -= direction * ratios[leaving]
        duals -= gains.max() * pivot_row
        basis[leaving], basis_inv[leaving], primal[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )


def _fill_slots(
    num_bins: int, slots: list[int], unassigned: Counter, capacity: int
) -> list[BinGroup]:
    """Fill each slot of ``num_bins`` bins with the longest unassigned item that leaves space for the later slots."""
    bin_groups = [BinGroup(num_bins)] if num_bins else []
    for next_slot in range(1, len(slots) + 1):
        next_groups = []
        for group in bin_groups:
            unfilled = group.bins
            length = capacity - group.load - sum(slots[next_slot:])
            while unfilled and length:
                if assigned := min(unfilled, unassigned[length]):
                    next_groups.append(
                        BinGroup(assigned, (*group.contents, (length, 1)))
                    )
                    unassigned[length] -= assigned
                unfilled, length = unfilled - assigned, length - 1
            if unfilled:
                next_groups.append(BinGroup(unfilled, group.contents))
        bin_groups = next_groups
    return [group for group in bin_groups if group.contents]


def best_fit(
    bin_groups: list[BinGroup], counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Pack items into ``bin_groups`` using best-fit decreasing, opening new bins as needed."""
    groups_by_space = [[] for _ in range(capacity + 1)]
    for group in bin_groups:
        groups_by_space[capacity - group.load].append(group)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            space = next(
                (space for space in range(length, capacity) if groups_by_space[space]),
                capacity,
            )
            per_bin = min(space // length, remaining)
            group = (
                groups_by_space[space].pop()
                if space < capacity
                else BinGroup(remaining // per_bin)
            )
            num_bins = min(group.bins, remaining // per_bin)
            if num_bins < group.bins:
                groups_by_space[space].append(
                    BinGroup(group.bins - num_bins, group.contents)
                )
            groups_by_space[space - per_bin * length].append(
                BinGroup(num_bins, (*group.contents, (length, per_bin)))
            )
            remaining -= num_bins * per_bin
    return [group for bin_groups in groups_by_space for group in bin_groups]


def plan_bins(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = 128,
    small_share: float = 0.25,
) -> list[BinGroup]:
    """Pack all items, given as counts by length, into a near-optimal number of bins.

    Items longer than ``small_share * capacity`` are rounded up to at most ``groups`` sizes. The configuration LP is
    solved for those sizes and its slots are filled with actual items. Small items, and the few large ones left over
    from rounding down fractional bins, are packed using best-fit decreasing.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"Lengths must be from 1 to {capacity}.")
    large = Counter(
        {
            length: count
            for length, count in counts.items()
            if small_share * capacity < length < capacity
        }
    )
    other_counts, plan = Counter(counts) - large, []
    if rounded_counts := apply_linear_grouping(large, groups):
        sizes = np.array(list(rounded_counts))
        demand = np.array(list(rounded_counts.values()), float)
        for configuration, num_bins in zip(
            *solve_configuration_lp(sizes, demand, capacity)
        ):
            plan += _fill_slots(
                int(num_bins + _TOLERANCE),
                np.repeat(sizes, configuration).tolist(),
                large,
                capacity,
            )
    return best_fit(plan, large + other_counts, capacity)
