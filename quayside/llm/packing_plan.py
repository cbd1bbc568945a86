"""Bin packing by linear grouping, planned from a histogram of chunk lengths.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time" (1981).
Sequences with the same layout are run-length encoded, so plan size depends on the
capacity rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7
# Cap the pivots because simplex can cycle. Every basis is feasible, so stopping early may waste space but drops no chunks.
PIVOTS_PER_SIZE = 100


class Placement(NamedTuple):
    """Assignment of equal-length chunks, from ``first_rank`` on, to consecutive sequences: ``each`` per sequence at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    counts: dict[int, int],
    capacity: int,
    large_thresholds: Sequence[float],
    num_groups: int,
) -> list[Placement]:
    """Plan placements for ``counts[length]`` chunks of each length.

    A chunk is large if it exceeds a threshold fraction of the capacity. A low threshold optimises more chunks, while a
    high one leaves more to fill the gaps caused by rounding. The best value depends on the length distribution, so
    each of ``large_thresholds`` is tried and the plan with the fewest sequences is used.
    """
    plans = [
        _plan_with_linear_grouping(counts, capacity, threshold, num_groups)
        for threshold in large_thresholds
    ]
    return min(plans, key=lambda plan: plan.sequences).placements


def _plan_with_linear_grouping(
    counts: dict[int, int], capacity: int, large_threshold: float, num_groups: int
) -> "_Plan":
    plan = _Plan(counts, capacity)
    if capacity in counts:
        plan.best_fit(capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if large_threshold * capacity < length < capacity
    }
    size_classes = round_up_in_groups(large_counts, num_groups)
    demands = {
        size: sum(class_counts.values()) for size, class_counts in size_classes.items()
    }
    for configuration, num_sequences in solve_configuration_lp(demands, capacity):
        plan.substitute([size_classes[size] for size in configuration], num_sequences)
    # Use best-fit decreasing for the small chunks and the few large ones left by rounding down the LP solution.
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan


def round_up_in_groups(
    counts: dict[int, int], num_groups: int
) -> dict[int, dict[int, int]]:
    """Split the sorted chunks into equal-sized groups and return their length counts, keyed by maximum length."""
    # Rounding only serves to limit the number of distinct sizes, so skip it if there are already few enough.
    group_size = (
        -(-sum(counts.values()) // num_groups) if len(counts) > num_groups else 1
    )
    size_classes, class_counts, free_slots = {}, {}, 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                class_counts = size_classes.setdefault(length, {})
                free_slots = group_size
            assigned = min(count, free_slots)
            class_counts[length] = class_counts.get(length, 0) + assigned
            count = count - assigned
            free_slots = free_slots - assigned
    return size_classes


def solve_configuration_lp(
    demands: dict[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (chunk sizes, sequence count) pairs, with counts rounded down.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not demands:
        return []
    sizes = np.array(sorted(demands, reverse=True))
    basis = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))
    solution = np.array([demands[size] for size in sizes.tolist()], float)
    column_pool = np.zeros((1, len(sizes)))
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        if (column_pool @ dual_prices).max() <= 1 + TOLERANCE:
            column_pool = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        entering = column_pool[np.argmax(column_pool @ dual_prices)]
        if entering @ dual_prices <= 1 + TOLERANCE:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > TOLERANCE,
        )
        leaving = np.argmin(ratios)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis_inverse[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            entering,
        )
    sequence_counts = np.floor(solution + TOLERANCE).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, size_counts).tolist(), count)
        for size_counts, count in zip(basis, sequence_counts)
        if count
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    max_capacity = capacity - sizes.min()
    step = sizes.min()
    best_value = np.zeros(max_capacity + 1)
    best_item = np.full(max_capacity + 1, -1)
    for block_start in range(step, max_capacity + 1, step):
        capacities = np.arange(block_start, min(block_start + step, max_capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + dual_prices, -np.inf
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    column_pool = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[unfilled]]
        column_pool[unfilled, items] += 1
        capacities[unfilled] -= sizes[items]
    return column_pool


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._counts = counts
        self._unplaced = dict(counts)
        self.sequences = 0
        self._by_room: list[_SequenceRange] = []

    def substitute(self, slots: list[dict[int, int]], num_sequences: int) -> None:
        """Allocate sequences and fill each slot with a chunk from its size class, decrementing the class counts in place."""
        runs = [self._open(min(num_sequences, sum(slots[0].values())))]
        for class_counts in slots:
            split_runs = []
            for run in runs:
                while class_counts and run.count:
                    length = next(iter(class_counts))
                    filled, run = self._place(
                        run, length, min(run.count, class_counts[length]), 1
                    )
                    split_runs.append(filled)
                    class_counts[length] -= filled.count
                    if not class_counts[length]:
                        del class_counts[length]
                split_runs.append(run)
            runs = [run for run in split_runs if run.count]
        self._offer(*runs)

    def best_fit(self, length: int) -> None:
        """Assign each unplaced chunk of this length to the fullest sequence that can hold it."""
        while remaining := self._unplaced[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                run = self._by_room.pop(best_index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.room // length, remaining)
            self._offer(
                *self._place(
                    run, length, min(run.count, remaining // per_sequence), per_sequence
                )
            )

    def _open(self, count: int) -> _SequenceRange:
        self.sequences += count
        return _SequenceRange(self._capacity, self.sequences - count, count)

    def _place(
        self, run: _SequenceRange, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add chunks to the first ``num_sequences`` of a run. Return the updated range and the remainder."""
        rank = self._counts[length] - self._unplaced[length]
        self.placements.append(
            Placement(
                length,
                rank,
                run.first,
                num_sequences,
                per_sequence,
                self._capacity - run.room,
            )
        )
        self._unplaced[length] -= num_sequences * per_sequence
        filled = _SequenceRange(
            run.room - per_sequence * length, run.first, num_sequences
        )
        return filled, _SequenceRange(
            run.room, run.first + num_sequences, run.count - num_sequences
        )

    def _offer(self, *runs: _SequenceRange) -> None:
        for run in runs:
            if run.room and run.count:
                insort(self._by_room, run)
