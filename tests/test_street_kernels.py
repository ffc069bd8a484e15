"""Tests for the vectorized street-merging kernels, checked against plain loops on random edges."""

import numpy as np
import pyarrow as pa
import pytest

from routepulse.kernels.arrays import rebatch_by_group

TOLERANCE = 25


def make_random_edges(
    seed: int, count: int, extent: float
) -> list[tuple[complex, complex]]:
    rng = np.random.default_rng(seed)
    starts = rng.uniform(-extent, extent, count) + 1j * rng.uniform(
        -extent, extent, count
    )
    offsets = rng.uniform(5, 300, count) * np.exp(1j * rng.normal(0, 0.6, count))
    return list(zip(starts, starts + offsets))


def distance_to_edge(point: complex, edge: tuple[complex, complex]) -> float:
    start, end = edge
    fraction = min(max(((point - start) / (end - start)).real, 0), 1)
    return abs(start + fraction * (end - start) - point)


def test_rebatch_by_group_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [3, 4])
    ]
    rebatched = [
        (batch["key"].to_pylist(), list(group_ids))
        for batch, group_ids in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [
        ([1, 1, 1, 2], [0, 0, 0, 1]),
        ([3, 3, 3], [0, 0, 0]),
        ([4], [0]),
    ]
    assert not list(rebatch_by_group([], ["key"]))
