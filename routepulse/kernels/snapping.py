"""Snap the stops of a pattern to its line."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from routepulse.kernels.arrays import (
    flatten_lines,
    norms,
    to_point_structs,
    project_onto_edges,
)
from routepulse.schemas import POINT_TYPE

PLACEMENTS_TYPE = f"array<struct<fraction:double,edge:int,snapped:{POINT_TYPE}>>"
TIE_TOLERANCE_DEGREES = 1e-12

_MAX_DENSE_PAIRS = 100_000


def _argmin_with_tolerance(distances: np.ndarray) -> np.ndarray:
    return np.argmax(
        distances <= distances.min(axis=-1, keepdims=True) + TIE_TOLERANCE_DEGREES,
        axis=-1,
    )


def find_nearest_edges(line: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return each stop's nearest edge. Ties within `TIE_TOLERANCE_DEGREES` go to the first edge."""
    edge_starts = line[:-1]
    edge_vectors = np.diff(line)
    if len(stops) * len(edge_vectors) <= _MAX_DENSE_PAIRS:
        return _argmin_with_tolerance(
            project_onto_edges(stops[:, None] - edge_starts, edge_vectors)[1]
        )

    # A chunk of edges lies within its own length of its first vertex, so most chunks can be pruned.
    chunk_size = math.isqrt(len(edge_vectors))
    chunk_starts = np.arange(0, len(edge_vectors), chunk_size)
    radii = (
        np.add.reduceat(norms(edge_vectors), chunk_starts) + 2 * TIE_TOLERANCE_DEGREES
    )
    nearest = np.empty(len(stops), int)
    for i, stop in enumerate(stops):
        distances = norms(edge_starts[chunk_starts] - stop)
        edges = (
            chunk_starts[distances - radii <= distances.min(), None]
            + np.arange(chunk_size)
        ).ravel()
        edges = edges[edges < len(edge_vectors)]
        nearest[i] = edges[
            _argmin_with_tolerance(
                project_onto_edges(stop - edge_starts[edges], edge_vectors[edges])[1]
            )
        ]
    return nearest


def iter_cost_frontiers(
    line: np.ndarray, cumulative_lengths: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each stop's Pareto frontier as (positions along the line, cumulative costs).

    A position is on the frontier if it costs less than every earlier one. A stop may snap to any
    vertex or to its nearest point on any edge, but never before the previous stop.
    """
    edge_vectors = np.diff(line)
    lengths = np.diff(cumulative_lengths)
    positions = np.repeat(cumulative_lengths, 2)[:-1]
    snap_distances = np.empty(2 * len(line) - 1)
    frontier = costs = np.zeros(1)
    for stop in stops:
        snap_distances[::2] = norms(stop - line)
        edge_fractions, snap_distances[1::2] = project_onto_edges(
            stop - line[:-1], edge_vectors
        )
        positions[1::2] = np.minimum(
            cumulative_lengths[:-1] + edge_fractions * lengths, cumulative_lengths[1:]
        )
        totals = (
            snap_distances + costs[np.searchsorted(frontier, positions, "right") - 1]
        )
        on_frontier = np.append(True, totals[1:] < np.minimum.accumulate(totals)[:-1])
        frontier = positions[on_frontier]
        costs = totals[on_frontier]
        yield frontier, costs


def fit_monotonic_distances(
    line: np.ndarray, cumulative_lengths: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the non-decreasing distances along the line that minimize total snap distance."""
    distances = [cumulative_lengths[-1]]
    for frontier in reversed(
        [
            frontier
            for frontier, _ in iter_cost_frontiers(line, cumulative_lengths, stops)
        ]
    ):
        distances.append(
            frontier[np.searchsorted(frontier, distances[-1], "right") - 1]
        )
    return np.array(distances[:0:-1])


def snap_to_line(
    line: np.ndarray, stops: np.ndarray, in_order: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each stop's fraction along the line, edge index and snapped point."""
    edge_vectors = np.diff(line)
    lengths = norms(edge_vectors)
    cumulative_lengths = np.append(0, np.cumsum(lengths))
    edges = find_nearest_edges(line, stops)
    edge_fractions, _ = project_onto_edges(stops - line[edges], edge_vectors[edges])
    distances = cumulative_lengths[edges] + edge_fractions * lengths[edges]
    points = np.where(
        edge_fractions == 1,
        line[edges + 1],
        line[edges] + edge_fractions * edge_vectors[edges],
    )
    if in_order and (np.diff(distances) < 0).any():
        distances = fit_monotonic_distances(line, cumulative_lengths, stops)
        edges = np.maximum(np.searchsorted(cumulative_lengths, distances) - 1, 0)
        points = np.interp(distances, cumulative_lengths, line)
    return distances / (cumulative_lengths[-1] or 1), edges, points


def place_stops(
    lines: pa.ListArray, stops: pa.ListArray, in_order: bool
) -> pa.ListArray:
    """Snap each pattern's stops to its line and return the batch as `PLACEMENTS_TYPE`."""
    vertices, line_offsets = flatten_lines(lines)
    positions, stop_offsets = flatten_lines(stops)
    patterns = zip(
        np.split(vertices, line_offsets[1:-1]), np.split(positions, stop_offsets[1:-1])
    )
    results = [snap_to_line(line, points, in_order) for line, points in patterns]
    fractions, edges, snapped = (np.concatenate(column) for column in zip(*results))
    placements = pa.StructArray.from_arrays(
        [fractions, edges.astype(np.int32), to_point_structs(snapped)],
        ["fraction", "edge", "snapped"],
    )
    return pa.ListArray.from_arrays(stop_offsets, placements)
