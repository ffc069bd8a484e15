"""Subset-sum solvers that choose how many documents of each length best fit a token budget."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

KNAPSACK_TOKENS = 1 << 16

_LIGHT_SUMS = 1 << 16


class _ExchangeMove(NamedTuple):
    """A move that adds `count` documents of the length at `index`, or removes them if negative."""

    tokens: int
    index: int
    count: int


class _Sums:
    """A sparse table of the subset sums (`totals`) of a set of moves of any magnitude."""

    def __init__(self):
        self.totals = np.zeros(1, np.int64)
        self._first_reached: list[tuple[_ExchangeMove, np.ndarray]] = []

    def add(
        self, move: _ExchangeMove, low: float = -math.inf, high: float = math.inf
    ) -> None:
        """Add a move, pruning totals outside [`low`, `high`] except the nearest on each side."""
        totals = _sorted_union(self.totals, self.totals + move.tokens)
        first = np.searchsorted(totals, low, "right") - 1
        last = np.searchsorted(totals, high)
        totals = totals[max(first, 0) : last + 1]
        self._first_reached.append(
            (move, np.setdiff1d(totals, self.totals, assume_unique=True))
        )
        self.totals = totals

    def moves_for(self, total: int) -> Iterator[_ExchangeMove]:
        for move, new_totals in reversed(self._first_reached):
            if total in new_totals:
                total -= move.tokens
                yield move

    def nearest_with(self, other: "_Sums", target: int) -> tuple[int, int]:
        """Return the pair of totals, one from each table, whose sum is closest to `target`."""
        indices = np.searchsorted(other.totals, target - self.totals) - np.array(
            [[1], [0]]
        )
        candidates = other.totals.take(indices, mode="clip")
        side, index = divmod(
            np.abs(self.totals + candidates - target).argmin(), len(self.totals)
        )
        return int(self.totals[index]), int(candidates[side, index])


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.sort(np.append(left, right), kind="stable")
    return merged[np.append(True, merged[1:] != merged[:-1])]


def _binary_split_count(count: int) -> Iterator[int]:
    """Yield powers of two, each once or twice, whose subset sums cover 0 through `count`."""
    size = 1
    while count:
        repeats = 2 - count % 2
        yield from [size] * repeats
        count, size = (count - repeats) // 2, 2 * size


def _error_lower_bound(lengths: np.ndarray, counts: np.ndarray, budget: int) -> int:
    """Return a lower bound on the budget error, using residues modulo the most common length."""
    modulus = max(int(lengths[np.argmax(counts * (lengths > 0))]), 1)
    residues = np.array([budget % modulus])
    for length, count in zip(lengths.tolist(), counts.tolist()):
        for bundle in _binary_split_count(count):
            prev_size = len(residues)
            residues = _sorted_union(residues, (residues - bundle * length) % modulus)
            if residues[0] == 0:
                return 0
            if len(residues) == prev_size:
                break
    return int(min(residues[0], modulus - residues[-1]))


def optimize_by_exchange(
    lengths: np.ndarray, counts: np.ndarray, taken: np.ndarray, budget: int
) -> np.ndarray:
    """Return the selection closest to `budget` by adding to and removing from `taken`.

    Uses a meet-in-the-middle search. Small moves fill one subset-sum table. The rest are added to
    a second table, largest first, pruning sums that cannot beat another sum with the remaining
    moves. The search stops early once the two tables reach the lower bound on the budget error.
    """
    moves = [
        _ExchangeMove(sign * bundle * int(lengths[index]), index, sign * bundle)
        for sign, available in ((1, counts - taken), (-1, taken))
        for index in np.flatnonzero(lengths)
        for bundle in _binary_split_count(int(available[index]))
    ]
    moves.sort(key=lambda move: -abs(move.tokens))
    gap = budget - int(lengths @ taken)
    min_error = _error_lower_bound(lengths, counts, budget)
    low, high = budget - int(lengths @ counts), budget
    small_sums, large_sums = _Sums(), _Sums()
    while moves and len(small_sums.totals) < _LIGHT_SUMS:
        small_sums.add(moves.pop())
    for move in moves:
        if abs(sum(large_sums.nearest_with(small_sums, gap)) - gap) <= min_error:
            break
        low = low + max(move.tokens, 0)
        high = high + min(move.tokens, 0)
        large_sums.add(move, low, high)

    taken = taken.copy()
    for table, total in zip(
        (large_sums, small_sums), large_sums.nearest_with(small_sums, gap)
    ):
        for move in table.moves_for(total):
            taken[move.index] += move.count
    return taken


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the count per length whose sum is closest to `budget`; ties go to the smaller sum.

    Counts are split into bundles of 1, 2, 4, ..., and reachable sums are tracked in an integer
    bitset. Earlier entries of `lengths` are preferred.
    """
    limit = budget + min(budget, int(lengths.max(initial=0)))
    range_mask, reachable = (2 << limit) - 1, 1
    bundles = []
    first_reached_by = np.zeros(limit + 1, np.int32)
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        remaining = min(count, limit // length) if length else 0
        bundle = 1
        while remaining and not reachable >> budget & 1:
            bundle = min(bundle, remaining)
            if new_sums := (reachable << bundle * length) & range_mask & ~reachable:
                bits = np.frombuffer(
                    new_sums.to_bytes(limit // 8 + 1, "little"), np.uint8
                )
                first_reached_by[np.unpackbits(bits, bitorder="little").nonzero()] = (
                    len(bundles)
                )
                bundles.append((index, bundle))
                reachable |= new_sums
            remaining, bundle = remaining - bundle, 2 * bundle

    total = (reachable & ((2 << budget) - 1)).bit_length() - 1
    if upper_bits := reachable >> budget:
        excess = (upper_bits & -upper_bits).bit_length() - 1
        total = budget + excess if excess < budget - total else total
    taken = np.zeros(len(lengths), np.int64)
    while total:
        index, bundle = bundles[first_reached_by[total]]
        taken[index] += bundle
        total -= bundle * int(lengths[index])
    return taken


def select_for_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    reserve: int = KNAPSACK_TOKENS,
) -> np.ndarray:
    """Return the document count per length for `budget` tokens. `lengths` must be ascending.

    All but about `reserve` tokens are allocated proportionally, which preserves the source's length
    distribution. Long documents are allocated first so shorter ones absorb the rounding error. The
    knapsack solver then fills the remaining budget, trying lengths in a seeded order. If the fit is
    not exact, the proportional allocation is adjusted too, so the result is always the best fit.
    """
    bulk_budget = max(budget - reserve, 0)
    total = max(int(lengths @ counts), 1)
    taken = np.zeros(len(lengths), np.int64)
    cum_tokens = 0
    allocated = 0
    for index in np.flatnonzero(lengths)[::-1] if bulk_budget else ():
        length = int(lengths[index])
        count = int(counts[index])
        cum_tokens += length * count
        quota = round((bulk_budget * cum_tokens // total - allocated) / length)
        min_count = -((allocated + total - cum_tokens - budget) // length)
        taken[index] = min(
            max(quota, min_count, 0), count, (budget - allocated) // length
        )
        allocated += length * int(taken[index])
    order = np.random.default_rng(seed).permutation(len(lengths))
    # The cap only applies when a very long document did not fit; the exchange step handles that.
    remaining = min(budget - allocated, 2 * reserve)
    taken[order] += solve_bounded_knapsack(
        lengths[order], (counts - taken)[order], remaining
    )
    if bulk_budget and lengths @ taken != budget:
        return optimize_by_exchange(lengths, counts, taken, budget)
    return taken
