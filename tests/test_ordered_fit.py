from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse import route_segments
from routepulse.kernels.ordered_fit import (
    select_min_cost_runs,
    find_candidate_runs,
    run_prices,
)
from routepulse.kernels.snapping import snap_to_line
from routepulse.operators.patterns import PATTERN_KEY
from routepulse.operators.segments import locate_patterns
from routepulse.sources.tables import load_feed
from tests.helpers import assert_same_rows, rows
from tests.samples import MONDAY, TOWN_CSV_FILES, make_town_feed

# A coarse grid makes self-intersections, overlapping edges and tied fits common.
GRID_POINTS = st.builds(complex, st.integers(0, 6), st.integers(0, 6))


def split_line(line: np.ndarray, edges_per_chunk: int) -> list[np.ndarray]:
    return [
        line[start : start + edges_per_chunk + 1]
        for start in range(0, len(line) - 1, edges_per_chunk)
    ]


def candidates(
    chunks: list[np.ndarray], stops: np.ndarray
) -> list[tuple[int, int, int]]:
    bbox_corners = (
        [complex(f(chunk.real), f(chunk.imag)) for chunk in chunks] for f in (min, max)
    )
    sample_points = np.concatenate([chunk[::16] for chunk in chunks])
    return find_candidate_runs(stops, sample_points, *map(np.array, bbox_corners))


@given(
    st.lists(GRID_POINTS, min_size=2, max_size=25),
    st.lists(GRID_POINTS, min_size=1, max_size=8),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=300, derandomize=True)
def test_chunked_fit_matches_whole_line_snap_distance(line, stops, edges_per_chunk):
    line, stops = (
        np.array(line),
        0.3 + (0.00731 + 0.0137j) * np.arange(len(stops)) + stops,
    )
    chunks = split_line(line, edges_per_chunk)
    run_costs = [
        (chunk_no, start, run_prices(chunks[chunk_no], stops[start : start + count]))
        for chunk_no, start, count in candidates(chunks, stops)
    ]
    runs = [
        (chunk_no, np.arange(start, start + n))
        for chunk_no, start, n in select_min_cost_runs(run_costs)
    ]
    assert np.concatenate([indices for _, indices in runs]).tolist() == list(
        range(len(stops))
    )
    actual = [
        snap_to_line(chunks[chunk_no], stops[indices], in_order=True)[2]
        for chunk_no, indices in runs
    ]
    expected = snap_to_line(line, stops, in_order=True)[2]
    assert abs(np.concatenate(actual) - stops).sum() == pytest.approx(
        abs(expected - stops).sum()
    )


def test_chunks_of_long_ring_have_few_candidate_stops():
    ring = np.exp(2j * np.pi * np.linspace(0, 1, 50_001))
    runs = candidates(split_line(ring, 256), 1.001 * ring[::500])
    assert max(count for _, _, count in runs) <= 10


@pytest.mark.parametrize("row_points", [1, 3])
def test_chunked_loop_route_keeps_last_segment(spark, monkeypatch, row_points):
    loop_feed = make_town_feed(
        spark,
        stops=TOWN_CSV_FILES["stops"].replace("52.5001", "52.4999"),
        shapes=TOWN_CSV_FILES["shapes"] + "s1,5,52.50,13.40\n",
        stop_times=TOWN_CSV_FILES["stop_times"] + "t1,3,A,08:15:00,08:15:00\n",
    )
    days = [MONDAY, "2023-11-25"]
    expected = rows(route_segments(loop_feed, days, in_order=True))
    assert any(
        (row["start_stop_id"], row["end_stop_id"]) == ("C", "A") for row in expected
    )
    monkeypatch.setattr("routepulse.operators.segments.ROW_POINTS", row_points)
    assert_same_rows(route_segments(loop_feed, days, in_order=True), expected)


def test_chunking_preserves_stop_order_and_snap_distance_on_edge_cases(
    spark, odd_data, monkeypatch
):
    def sum_snap_distances() -> dict[tuple, float]:
        totals = defaultdict(float)
        for pattern in rows(
            locate_patterns(load_feed(spark, odd_data), MONDAY, in_order=True)
        ):
            calls = [
                (stop["stop_sequence"], stop["stop_id"]) for stop in pattern["stops"]
            ]
            assert calls == sorted(calls)
            for stop in pattern["stops"]:
                offset = complex(*stop["point"].values()) - complex(
                    *stop["snapped"].values()
                )
                totals[(*(pattern[key] for key in PATTERN_KEY), *calls)] += abs(offset)
        return dict(totals)

    expected = sum_snap_distances()
    monkeypatch.setattr("routepulse.operators.segments.ROW_POINTS", 4)
    assert expected and sum_snap_distances() == pytest.approx(expected, abs=1e-9)
