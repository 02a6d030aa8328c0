"""Bin packing of a length histogram by linear grouping (Fernandez de la Vega and Lueker, 1981).

Lengths are integers up to the capacity, so the histogram has at most that many entries regardless of corpus size.
Sequences with the same piece lengths are handled as one group, so planning time and plan size depend only on the
capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

ROUNDING_SCHEMES = ((1 / 4, 128), (1 / 8, 64))
"""Pairs of (fraction of the capacity above which a piece is large, number of groups for the large pieces)."""

_TOLERANCE = 1e-6
_PIVOTS_PER_SIZE = 40


class SequenceGroup(NamedTuple):
    """A group of `sequences` sequences, each with the same piece `lengths` and `room` tokens of remaining capacity."""

    sequences: int
    lengths: tuple[int, ...]
    room: int

    def split(
        self, sequences: int, length: int, copies: int = 1
    ) -> list[SequenceGroup]:
        """Add `copies` pieces to each of the first `sequences` sequences, returning any others as a second group."""
        filled = SequenceGroup(
            sequences, self.lengths + (length,) * copies, self.room - length * copies
        )
        return (
            [filled, self._replace(sequences=self.sequences - sequences)]
            if sequences < self.sequences
            else [filled]
        )


def round_up_lengths(histogram: Mapping[int, int], groups: int) -> Counter[int]:
    """Split the sorted pieces into `groups` equal-sized groups and round each length up to its group's maximum.

    A histogram with at most `groups` distinct lengths is left unchanged.
    """
    if len(histogram) <= groups:
        return Counter(histogram)
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = list(accumulate(histogram[length] for length in lengths))
    group_size = -(-cumulative_counts[-1] // groups)
    rounded: Counter[int] = Counter()
    for start in range(0, cumulative_counts[-1], group_size):
        rounded[lengths[bisect_right(cumulative_counts, start)]] += min(
            group_size, cumulative_counts[-1] - start
        )
    return rounded


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the count per size that maximizes one sequence's total price."""
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, int)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, value[residuals] + prices, 0)
        value[capacities], choice[capacities] = candidate_values.max(
            axis=1, initial=0
        ), candidate_values.argmax(axis=1)
    configuration = np.zeros(len(sizes), int)
    remaining_capacity = capacity
    while value[remaining_capacity] > 0:
        configuration[choice[remaining_capacity]] += 1
        remaining_capacity -= sizes[choice[remaining_capacity]]
    return configuration


def optimise_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[int, list[int]]]:
    """Return (sequence count, piece sizes) configurations found by column generation (Gilmore and Gomory, 1961).

    The fractional solution is rounded down, leaving less than one sequence per size for the best-fit pass.
    """
    sizes = np.array(sorted(demand, reverse=True))
    demand_vector = np.array([demand[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(
                (inverse @ demand_vector)[eligible_rows] / direction[eligible_rows]
            )
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    counts = np.floor(inverse @ demand_vector + _TOLERANCE)
    return [
        (int(count), np.repeat(sizes, row).tolist())
        for count, row in zip(counts, basis)
        if count >= 1
    ]


def _fill_slots(
    configurations: list[tuple[int, list[int]]], remaining: Counter[int], capacity: int
) -> list[SequenceGroup]:
    """Fill the rounded slots with actual pieces, decrementing `remaining` in place.

    Each slot takes the longest piece that leaves enough capacity for the later slots. This recovers space lost to
    rounding up and can only make the remaining pieces easier to place.
    """
    lengths, completed = sorted(remaining), []
    for num_sequences, slots in sorted(
        configurations, key=lambda config: config[1], reverse=True
    ):
        pending = [SequenceGroup(num_sequences, (), capacity)]
        while pending:
            group = pending.pop()
            num_fitting = bisect_right(
                lengths, group.room - sum(slots[len(group.lengths) + 1 :])
            )
            if len(group.lengths) == len(slots) or not num_fitting:
                completed.append(group)
                continue
            length = lengths[num_fitting - 1]
            num_assigned = min(group.sequences, remaining[length])
            pending += group.split(num_assigned, length)
            remaining[length] -= num_assigned
            if not remaining[length]:
                del lengths[num_fitting - 1]
    return completed


def _best_fit_decreasing(
    plan: list[SequenceGroup], histogram: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Place each piece, longest first, in the fullest sequence that fits it, opening a new sequence if none does."""
    by_room = attrgetter("room")
    plan = sorted(
        [*plan, SequenceGroup(sum(histogram.values()), (), capacity)], key=by_room
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            group = plan.pop(bisect_left(plan, length, key=by_room))
            copies = min(group.room // length, remaining)
            num_sequences = min(group.sequences, remaining // copies)
            remaining -= num_sequences * copies
            for subgroup in group.split(num_sequences, length, copies):
                insort(plan, subgroup, key=by_room)
    return [group for group in plan if group.lengths]


def _plan_with_scheme(
    histogram: Mapping[int, int], capacity: int, small_fraction: float, groups: int
) -> list[SequenceGroup]:
    large_counts = +Counter(
        {
            length: n
            for length, n in histogram.items()
            if capacity * small_fraction < length < capacity
        }
    )
    other_counts = Counter(histogram) - large_counts
    configurations = (
        optimise_configurations(round_up_lengths(large_counts, groups), capacity)
        if large_counts
        else []
    )
    plan = _fill_slots(configurations, large_counts, capacity)
    return _best_fit_decreasing(plan, large_counts + other_counts, capacity)


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    schemes: Sequence[tuple[float, int]] = ROUNDING_SCHEMES,
) -> list[SequenceGroup]:
    """Pack `histogram[length]` pieces of each length into a near-minimal number of sequences of `capacity` tokens.

    Large pieces are rounded up to a few sizes, packed by a linear program, and then replaced with the actual pieces.
    Small pieces fill the gaps. Treating more pieces as large gives the linear program more options but leaves fewer
    to fill gaps, so each of the `schemes` is tried and the plan with the fewest sequences is returned.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    plans = [_plan_with_scheme(histogram, capacity, *scheme) for scheme in schemes]
    return min(plans, key=lambda plan: sum(group.sequences for group in plan))
