"""Area covered by circles within one tile of the globe, computed with latitude scanlines."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CIRCLE_BATCH_SIZE = 512


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


class Stretches(NamedTuple):
    """Covered intervals of tile rows. `west` and `east` are fractions of the row area, `whole`."""

    row: np.ndarray
    west: np.ndarray
    east: np.ndarray
    whole: np.ndarray

    def summed(self) -> "Stretches":
        """Collapse all intervals into a single interval with the same total area."""
        area = (self.east - self.west) @ self.whole
        return Stretches(np.zeros(1, int), np.zeros(1), np.ones(1), np.full(1, area))


def compute_covered_intervals(
    layers: list[np.ndarray],
    radius: float,
    south: float,
    width: float,
    height: float,
    num_rows: int,
) -> Iterator[Stretches]:
    """Yield the cumulative coverage of a tile on the unit sphere after each layer of circles.

    Circle centres are `lon + lat*i` in radians, with `lon` relative to the tile's west edge.
    The tile is split into `num_rows` rows, each measured exactly along its centre line.
    """
    row_height = height / num_rows
    row_lats = south + (np.arange(num_rows) + 0.5) * row_height
    cosines = np.cos(row_lats)
    row_offsets = np.arange(int(2 * radius / row_height) + 2)
    # Map row `r` to the range `[2r, 2r + 1]` of a shared axis, so a single sort handles all rows.
    starts = ends = np.empty(0)
    for centres in layers:
        for batch_start in range(0, len(centres), _CIRCLE_BATCH_SIZE):
            batch = centres[batch_start : batch_start + _CIRCLE_BATCH_SIZE]
            row = (
                np.floor((batch.imag - radius - south) / row_height).astype(int)[
                    :, None
                ]
                + row_offsets
            )
            in_bounds = (row >= 0) & (row < num_rows)
            batch, row = batch.repeat(in_bounds.sum(axis=1)), row[in_bounds]
            haversine_diff = (
                np.sin(radius / 2) ** 2 - np.sin((row_lats[row] - batch.imag) / 2) ** 2
            )
            half_width = 2 * np.arcsin(
                np.sqrt(
                    np.clip(haversine_diff / (cosines[row] * np.cos(batch.imag)), 0, 1)
                )
            )
            west, east = (
                2 * row + np.clip((batch.real + dlon) / width, 0, 1)
                for dlon in (-half_width, half_width)
            )
            starts, ends = _merge_intervals(
                np.append(starts, west), np.append(ends, east)
            )
        row = (starts // 2).astype(int)
        yield Stretches(
            row, starts - 2 * row, ends - 2 * row, cosines[row] * width * row_height
        )
