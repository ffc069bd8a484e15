"""Multi-source earliest-arrival search over one bounded block of trips and subsequent walks.

Times are relative to the journey start. A time of -1 means boarding or alighting is not allowed.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from routepulse.kernels.pieces import ranges

CALL, WALK, LABEL = range(3)

# Number of origins searched in one batch.
_ORIGIN_BATCH_SIZE = 64

Labels = tuple[np.ndarray, np.ndarray]
"""Encoded (origin, spot) keys and their arrival times."""


def _to_numpy_columns(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def _sort_ascending(rows: pa.Table, *names: str) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in names])


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


class TimetableBlock:
    """The stop calls of a set of complete trips, and the walking transfers from those stops."""

    def __init__(self, rows: pa.Table, limit_s: int):
        calls, walks = (
            rows.filter(rows["kind"].to_numpy() == kind) for kind in (CALL, WALK)
        )
        calls = _sort_ascending(calls, "trip", "stop_sequence", "departure_s")
        trip, sequence, call_spots = _to_numpy_columns(
            calls, "trip", "stop_sequence", "spot"
        )
        self._arrives, self._leaves = _to_numpy_columns(
            calls, "arrival_s", "departure_s"
        )
        walk_from, walk_to, self._walk_s = _to_numpy_columns(
            _sort_ascending(walks, "spot"), "spot", "goal", "walk_s"
        )
        self._spots = np.unique(np.concatenate([call_spots, walk_from, walk_to]))
        self._never = limit_s + 1
        self._at, walk_from, self._goal = (
            np.searchsorted(self._spots, s) for s in (call_spots, walk_from, walk_to)
        )
        self._first_walk = np.searchsorted(walk_from, np.arange(len(self._spots) + 1))

        stop_rank = np.cumsum(_change_mask(trip, sequence))
        self._onward, self._trip_end = (
            np.searchsorted(ids, ids, "right") for ids in (stop_rank, trip)
        )
        boardable = np.flatnonzero(self._leaves >= 0)
        boarding_keys = self._at[boardable] * self._never + self._leaves[boardable]
        order = np.argsort(boarding_keys)
        self._board = boarding_keys[order]
        self._board_calls = boardable[order]
        self._best = np.full(_ORIGIN_BATCH_SIZE * len(self._spots), self._never)

    def _lower(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        improved = times < self._best[keys]
        np.minimum.at(self._best, keys[improved], times[improved])
        return np.unique(keys[improved])

    def _ride(self, keys: np.ndarray) -> Labels:
        (origin, spot), n_calls = np.divmod(keys, len(self._spots)), len(self._at)
        bounds = (spot * self._never + time for time in (self._best[keys], self._never))
        label_idx, boarding_idx = ranges(
            *(np.searchsorted(self._board, bound) for bound in bounds)
        )
        origin, board_call = np.divmod(
            np.sort(origin[label_idx] * n_calls + self._board_calls[boarding_idx]),
            n_calls,
        )
        # Boarding the same trip at a later stop only helps if its departure times decrease.
        departure_keys = (
            self._leaves[board_call]
            - (origin * n_calls + self._trip_end[board_call]) * self._never
        )
        non_dominated = (
            np.diff(np.minimum.accumulate(departure_keys), prepend=self._never) < 0
        )
        origin = origin[non_dominated]
        board_call = board_call[non_dominated]
        ride_idx, alight_call = ranges(
            self._onward[board_call], self._trip_end[board_call]
        )
        valid = self._arrives[alight_call] >= self._leaves[board_call[ride_idx]]
        ride_idx = ride_idx[valid]
        alight_call = alight_call[valid]
        keys = origin[ride_idx] * len(self._spots) + self._at[alight_call]
        keys, times = np.divmod(
            np.sort(keys * self._never + self._arrives[alight_call]), self._never
        )
        is_earliest = np.diff(keys, prepend=-1) > 0
        return keys[is_earliest], times[is_earliest]

    def _walk(self, keys: np.ndarray, times: np.ndarray) -> Labels:
        spot = keys % len(self._spots)
        label_idx, walk_idx = ranges(self._first_walk[spot], self._first_walk[spot + 1])
        return (keys - spot)[label_idx] + self._goal[walk_idx], times[
            label_idx
        ] + self._walk_s[walk_idx]

    def _search(self, labels: pa.RecordBatch) -> dict[str, np.ndarray]:
        origins, spots, times = _to_numpy_columns(labels, "origin", "spot", "time_s")
        origin_ids, origin_idx = np.unique(origins, return_inverse=True)
        seed_keys = origin_idx * len(self._spots) + np.searchsorted(self._spots, spots)
        frontier = self._lower(seed_keys, times)
        improved_keys = [seed_keys[:0]]
        while len(frontier):
            improved_keys.append(
                frontier := self._lower(*self._walk(*self._ride(frontier)))
            )
        keys = np.unique(np.concatenate(improved_keys))
        (origin_idx, spot_idx), times = (
            np.divmod(keys, len(self._spots)),
            self._best[keys],
        )
        self._best[seed_keys] = self._best[keys] = self._never
        return {
            "origin": origin_ids[origin_idx],
            "spot": self._spots[spot_idx],
            "time_s": times,
        }

    def onward_from(self, labels: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        """Yield the improved labels reachable from `labels` by any number of rides.

        `labels` must be sorted by origin and refer only to spots with a call in this block.
        """
        batch_starts = np.flatnonzero(_change_mask(labels["origin"].to_numpy()))[
            ::_ORIGIN_BATCH_SIZE
        ]
        return (
            self._search(labels[start:end])
            for start, end in pairwise([*batch_starts, len(labels)])
        )


def _split_by_block_and_kind(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        block, kind = _to_numpy_columns(batch, "block", "kind")
        for start, end in pairwise(
            [*np.flatnonzero(_change_mask(block, kind)), len(batch)]
        ):
            yield block[start], kind[start], batch[start:end]


def search_blocks(
    batches: Iterable[pa.RecordBatch], limit_s: int
) -> Iterator[pa.RecordBatch]:
    """Yield new labels from rows sorted by `block`, `kind` and `origin`.

    Labels are streamed; only the current block's calls and walks are buffered.
    """
    for block_id, groups in groupby(_split_by_block_and_kind(batches), itemgetter(0)):
        timetable_batches, block = [], None
        for _, kind, rows in groups:
            if kind != LABEL:
                timetable_batches.append(rows)
                continue
            block = block or TimetableBlock(
                pa.Table.from_batches(timetable_batches), limit_s
            )
            for new_labels in block.onward_from(rows):
                yield pa.record_batch(
                    new_labels
                    | {"found_in": np.full(len(new_labels["spot"]), block_id)}
                )
