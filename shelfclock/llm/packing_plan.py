"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

Pieces are identified only by rank, longest first, and identically filled sequences are handled as
one batch. Running time and plan size therefore depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Rounding up wastes at most one group's worth of sequences, but more groups slow down the solver.
DEFAULT_SIZE_GROUPS = 256
SMALL_PIECE_FRACTION = 0.125

_TOLERANCE = 1e-7
# Every basis is a feasible packing, so it is safe to stop early when convergence is slow.
_PIVOTS_PER_SIZE = 4


class Placement(NamedTuple):
    """Assigns ranks ``[first_rank, stop_rank)`` to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    stop_rank: int
    each: int
    first_sequence: int
    first_offset: int


class _SequenceBatch(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = DEFAULT_SIZE_GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> list[Placement]:
    """Pack a histogram of piece lengths into a near-minimal number of sequences of ``capacity``.

    Pieces longer than ``small_share`` of the capacity are split into ``groups`` of equal
    cardinality and rounded up to their group's maximum length. The configuration LP is solved for
    the rounded sizes, and the actual pieces are substituted in. Small pieces, and any left over
    from rounding the LP solution to whole sequences, are then placed by best-fit decreasing.
    """
    packer = _Packer(histogram, capacity)
    num_full = histogram.get(capacity, 0)
    num_large = sum(
        n
        for length, n in histogram.items()
        if small_share * capacity < length < capacity
    )
    # Merge groups that round up to the same size.
    first_ranks = {}
    for rank in range(num_full, num_full + num_large, max(1, -(-num_large // groups))):
        first_ranks.setdefault(packer.run_at(rank)[0], rank)
    bounds = [*first_ranks.values(), num_full + num_large]
    pending_ranks = [range(start, stop) for start, stop in zip(bounds, bounds[1:])]
    if pending_ranks:
        sizes = np.array(list(first_ranks))
        for configuration, copies in solve_configuration_lp(
            sizes, np.diff(bounds), capacity
        ):
            packer.substitute(configuration, copies, pending_ranks)
    for ranks in (
        range(num_full),
        *pending_ranks,
        range(num_full + num_large, sum(histogram.values())),
    ):
        packer.best_fit(ranks)
    return packer.placements


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Return each configuration (piece count per size) and how many whole sequences use it.

    Uses the simplex method with column generation, solving a knapsack for each entering column.
    Stops once the dual prices prove that less than one sequence can still be saved. ``sizes`` must
    be in descending order.
    """
    configurations = np.eye(len(sizes), dtype=np.int64)
    basis_inv = np.eye(len(sizes))

    def pivot(leaving: int, entering: np.ndarray) -> None:
        direction = basis_inv @ entering
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv[:] -= np.outer(direction, pivot_row)
        basis_inv[leaving], configurations[leaving] = pivot_row, entering

    # Pivot one column at a time: matrix inversion can deadlock OpenBLAS in a process that has forked.
    for limiting_group, counts in _greedy_configurations(sizes, demand, capacity):
        pivot(limiting_group, counts)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        lower_bound = max(
            prices @ demand / (prices @ entering - _TOLERANCE),
            sizes @ demand / capacity,
        )
        if prices @ demand < lower_bound + 1:
            break
        direction = basis_inv @ entering
        eligible = np.flatnonzero(direction > _TOLERANCE)
        pivot(
            eligible[np.argmin(basis_inv[eligible] @ demand / direction[eligible])],
            entering,
        )
    copies = np.floor(basis_inv @ demand + _TOLERANCE).astype(np.int64)
    return zip(configurations[copies > 0], copies[copies > 0].tolist())


def _greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield an initial basis: fill a sequence longest first and repeat it until one size runs out."""
    unmet_demand = demand.astype(float)
    available = dict(enumerate(sizes.tolist()))
    while available:
        counts = np.zeros_like(sizes)
        free_space = capacity
        for group, size in available.items():
            counts[group], free_space = divmod(free_space, size)
        used_groups = np.flatnonzero(counts)
        limiting_group = used_groups[
            np.argmin(unmet_demand[used_groups] / counts[used_groups])
        ]
        unmet_demand -= counts * (unmet_demand[limiting_group] / counts[limiting_group])
        del available[limiting_group]
        yield limiting_group, counts


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming.

    Capacities that differ by less than the smallest size are independent, so they are vectorized.
    """
    value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residual = capacities[:, None] - sizes
        candidates = np.where(residual >= 0, value[residual] + prices, 0)
        value[capacities], last_item[capacities] = candidates.max(
            axis=1, initial=0
        ), candidates.argmax(axis=1)
    counts = np.zeros_like(sizes)
    free_space = capacity
    while value[free_space] > 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts


class _Packer:
    """Tracks placements and the resulting sequence batches, in ascending remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.lengths = sorted(histogram, reverse=True)
        self.stop_ranks = list(accumulate(histogram[length] for length in self.lengths))
        self.sequences = 0
        self.batches: list[_SequenceBatch] = []
        self.placements: list[Placement] = []

    def run_at(self, rank: int) -> tuple[int, int]:
        """Return the piece length at ``rank`` and how many pieces from there on have that length."""
        run_index = bisect_right(self.stop_ranks, rank)
        return self.lengths[run_index], self.stop_ranks[run_index] - rank

    def substitute(
        self, configuration: np.ndarray, copies: int, pending_ranks: list[range]
    ) -> None:
        """Fill a configuration's slots with actual pieces, consuming each group's pending ranks."""
        batches = [self._open(copies)]
        for group in np.repeat(np.arange(len(pending_ranks)), configuration):
            filled_batches = []
            while batches and (ranks := pending_ranks[group]):
                filled, unfilled, pending_ranks[group] = self._place(
                    batches.pop(), ranks, most_each=1
                )
                filled_batches.append(filled)
                batches += unfilled
            # The batch with the most remaining capacity is popped first, so gets the longest pieces.
            batches = sorted(batches + filled_batches)
        self.batches = sorted(self.batches + batches)

    def best_fit(self, ranks: range) -> None:
        """Place each piece in the fullest sequence it fits in, opening a new one if there is none."""
        while ranks:
            length, run_count = self.run_at(ranks.start)
            best_index = bisect_left(self.batches, (length,))
            if best_index < len(self.batches):
                batch = self.batches.pop(best_index)
            else:
                batch = self._open(
                    max(1, min(run_count, len(ranks)) // (self.capacity // length))
                )
            filled, unfilled, ranks = self._place(
                batch, ranks, most_each=batch.room // length
            )
            for updated in (filled, *unfilled):
                insort(self.batches, updated)

    def _open(self, size: int) -> _SequenceBatch:
        self.sequences += size
        return _SequenceBatch(self.capacity, self.sequences - size, size)

    def _place(
        self, batch: _SequenceBatch, ranks: range, most_each: int
    ) -> tuple[_SequenceBatch, list[_SequenceBatch], range]:
        """Distribute the leading run of equal-length pieces across a batch.

        Returns the sub-batch that received pieces, any untouched sub-batch, and the unplaced ranks.
        """
        length, run_count = self.run_at(ranks.start)
        run_count = min(run_count, len(ranks))
        per_sequence = min(most_each, run_count)
        num_filled = min(batch.size, run_count // per_sequence)
        stop = ranks.start + num_filled * per_sequence
        offset = self.capacity - batch.room
        self.placements.append(
            Placement(length, ranks.start, stop, per_sequence, batch.first, offset)
        )
        filled = _SequenceBatch(
            batch.room - per_sequence * length, batch.first, num_filled
        )
        unfilled = _SequenceBatch(
            batch.room, batch.first + num_filled, batch.size - num_filled
        )
        return filled, [unfilled] if unfilled.size else [], range(stop, ranks.stop)
