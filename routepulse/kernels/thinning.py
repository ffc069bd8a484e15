"""Douglas-Peucker line simplification, vectorized over a batch one recursion level at a time."""

import numpy as np
import pyarrow as pa

from routepulse.kernels.arrays import (
    flatten_lines,
    to_point_structs,
    project_onto_edges,
)

_EPSILON_DEGREES = 1e-12


def thin_lines(lines: pa.ListArray, tolerance: float) -> pa.ListArray:
    """Simplify lines by dropping vertices within `tolerance` of the segment that replaces them."""
    points, offsets = flatten_lines(lines)
    keep_mask = np.zeros(len(points), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True

    pending = np.flatnonzero(~keep_mask)
    line_idx = np.searchsorted(offsets, pending) - 1
    first = offsets[line_idx]
    last = offsets[line_idx + 1] - 1
    while len(pending):
        _, distances = project_onto_edges(
            points[pending] - points[first], points[last] - points[first]
        )
        is_segment_start = np.append(True, first[1:] != first[:-1])
        segment_starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distances, segment_starts)[segment_idx]
        pivot = np.minimum.reduceat(
            np.where(distances == max_distance, pending, len(points)), segment_starts
        )[segment_idx]
        should_split = max_distance > tolerance - _EPSILON_DEGREES
        keep_mask[pivot[should_split]] = True
        still_pending = should_split & (pending != pivot)
        first = np.where(pending > pivot, pivot, first)[still_pending]
        last = np.where(pending < pivot, pivot, last)[still_pending]
        pending = pending[still_pending]

    new_offsets = np.append(0, np.cumsum(keep_mask))[offsets]
    return pa.ListArray.from_arrays(new_offsets, to_point_structs(points[keep_mask]))
