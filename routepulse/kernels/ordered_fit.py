"""Assign a pattern's stops to the chunks of its line, preserving travel order.

An optimal fit assigns each chunk a run of consecutive stops. A run's cost on one chunk does not
depend on other chunks, so costs are computed per chunk and only the cost matrices are combined.
"""

import math
from collections.abc import Sequence

import numpy as np

from routepulse.kernels.arrays import norms
from routepulse.kernels.snapping import TIE_TOLERANCE_DEGREES, iter_cost_frontiers


def _min_cumulative_costs(distances: np.ndarray) -> np.ndarray:
    """Return the minimum cumulative distance per (stop, position), with non-decreasing positions."""
    totals = np.empty(distances.shape)
    previous_min = 0
    for stop_idx, stop_distances in enumerate(distances):
        totals[stop_idx] = previous_min + stop_distances
        previous_min = np.minimum.accumulate(totals[stop_idx])
    return totals


def find_candidate_runs(
    stops: np.ndarray,
    sample_vertices: np.ndarray,
    bbox_mins: np.ndarray,
    bbox_maxs: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Return (chunk, first candidate stop, stop count) for each chunk an optimal fit may use.

    Chunks are represented by their bounding boxes. `sample_vertices`, given in line order, provide
    a feasible fit and thus an upper bound on the cost. A (stop, chunk) pair is pruned if its
    bounding-box lower bound exceeds that upper bound.
    """
    stops = stops[:, None]
    upper_bound = _min_cumulative_costs(norms(stops - sample_vertices))[-1].min()
    lon, lat = (
        np.clip(coord(stops), coord(bbox_mins), coord(bbox_maxs))
        for coord in (np.real, np.imag)
    )
    distances = np.hypot(stops.real - lon, stops.imag - lat)
    lower_bounds = (
        _min_cumulative_costs(distances)
        + np.flip(_min_cumulative_costs(np.flip(distances)))
        - distances
    )
    is_candidate = (
        lower_bounds
        <= upper_bound + len(stops) * max(upper_bound, 1) * TIE_TOLERANCE_DEGREES
    )
    starts = is_candidate.argmax(axis=0)
    ends = len(stops) - is_candidate[::-1].argmax(axis=0)
    chunks = np.flatnonzero(is_candidate.any(axis=0))
    return list(
        zip(chunks.tolist(), starts[chunks].tolist(), (ends - starts)[chunks].tolist())
    )


def run_prices(line: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the minimum total snap distance of each (first, last) stop run, in row-major order."""
    cumulative_lengths = np.append(0, np.cumsum(norms(np.diff(line))))
    cost_matrix = np.full((len(stops), len(stops)), np.inf)
    for first in range(len(stops)):
        cost_matrix[first, first:] = [
            costs[-1]
            for _, costs in iter_cost_frontiers(line, cumulative_lengths, stops[first:])
        ]
    return cost_matrix.ravel()


def select_min_cost_runs(
    candidates: Sequence[tuple[int, int, np.ndarray]],
) -> list[tuple[int, int, int]]:
    """Return (chunk, first stop, stop count) for each run of the minimum-cost fit.

    Each candidate holds a chunk, its first candidate stop and the `run_prices` from that stop on.
    Candidates must be in line order. Ties go to the fit that places stops earlier.
    """
    end = max(first + math.isqrt(len(costs)) for _, first, costs in candidates)
    prefix_costs = np.append(0, np.full(end, np.inf))
    backpointers = []
    for _, first, costs in candidates:
        count = math.isqrt(len(costs))
        totals = prefix_costs[first : first + count, None] + costs.reshape(count, count)
        starts = first + count - 1 - totals[::-1].argmin(axis=0)
        min_totals = totals.min(axis=0)
        improved = np.flatnonzero(
            min_totals < prefix_costs[first + 1 : first + count + 1]
        )
        prefix_costs[first + 1 + improved] = min_totals[improved]
        backpointers.append(
            dict(zip((first + 1 + improved).tolist(), starts[improved].tolist()))
        )

    runs = []
    for (chunk, _, _), start_by_end in zip(
        reversed(candidates), reversed(backpointers)
    ):
        if (start := start_by_end.get(end)) is not None:
            runs.append((chunk, start, end - start))
            end = start
    return runs[::-1]
