import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.functions import utm
from routepulse.functions.planar import point
from routepulse.kernels.snapping import find_nearest_edges, snap_to_line
from routepulse.kernels.thinning import thin_lines
from routepulse.plans import layers, shapes
from routepulse.relational import with_columns
from tests import brute_force
from tests.brute_force import group_by_keys
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    rows,
    collect_sorted_tuples,
)

PATTERN_KEY_COLUMNS = ("feed_id", "shape_id", "route_id", "direction_id")

# A coarse grid makes repeated vertices, closed lines and exact ties common.
points = st.builds(complex, st.integers(-4, 4), st.integers(-4, 4))
line_strategy = st.lists(points, min_size=2, max_size=12)
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def as_complex(geometry: list[dict]) -> list[complex]:
    return [complex(vertex["lon"], vertex["lat"]) for vertex in geometry]


def assert_in_order_and_close(line, stops, fractions, snapped):
    assert (
        list(fractions) == sorted(fractions)
        and 0 <= fractions[0]
        and fractions[-1] <= 1
    )
    interpolated = [
        brute_force.interpolate_point(line, fraction) for fraction in fractions
    ]
    assert list(snapped) == pytest.approx(interpolated, abs=1e-9)
    total_distance = sum(
        abs(stop - snap_point) for stop, snap_point in zip(stops, snapped)
    )
    assert total_distance <= brute_force.min_total_vertex_distance(line, stops) + 1e-9


def assert_simplified_within_tolerance(line, simplified, tolerance):
    """Assert `simplified` is a subsequence of `line` with each dropped vertex near its new edge."""
    reachable = {0} if line[0] == simplified[0] else set()
    for tail, head in pairwise(simplified):
        reachable = {
            end
            for start in reachable
            for end in range(start + 1, len(line))
            if line[end] == head
            and all(
                brute_force.distance_to_edge(v, tail, head) <= tolerance
                for v in line[start:end]
            )
        }
    assert len(line) - 1 in reachable


@hypothesis_settings
@given(line_strategy, st.lists(points, min_size=1, max_size=6))
def test_stops_snap_to_first_nearest_edge(line, stops):
    fractions, edges, snapped = snap_to_line(
        np.array(line), np.array(stops), in_order=False
    )
    for stop, fraction, edge, snap_point in zip(stops, fractions, edges, snapped):
        distances = [
            round(brute_force.distance_to_edge(stop, *endpoints), 9)
            for endpoints in pairwise(line)
        ]
        assert edge == distances.index(min(distances))
        assert abs(stop - snap_point) == pytest.approx(min(distances), abs=1e-8)
        assert snap_point == pytest.approx(
            brute_force.interpolate_point(line, fraction), abs=1e-9
        )


@hypothesis_settings
@given(line_strategy, st.lists(points, min_size=1, max_size=6))
def test_ordered_snapping_is_no_worse_than_snapping_to_vertices(line, stops):
    fractions, _, snapped = snap_to_line(np.array(line), np.array(stops), in_order=True)
    assert_in_order_and_close(line, stops, fractions, snapped)


def test_pruning_distant_edges_does_not_change_nearest_edge():
    rng = np.random.default_rng(0)
    random_walk = np.cumsum(rng.choice([0, 1, -1, 1j, -1j, 9 + 4j], 3000))
    line = np.append(random_walk, random_walk[::-1])
    stops = rng.choice(random_walk, 100) + rng.choice([0, 0.5j, 40], 100)
    unbatched_edges = [
        find_nearest_edges(line, stops[i : i + 1])[0] for i in range(len(stops))
    ]
    assert list(find_nearest_edges(line, stops)) == unbatched_edges


@hypothesis_settings
@given(st.lists(line_strategy, min_size=1, max_size=4))
def test_line_simplification_stays_within_tolerance(batch):
    geometries = pa.array(
        [[{"lon": v.real, "lat": v.imag} for v in line] for line in [[0j], *batch]]
    )
    for line, simplified in zip(
        batch, thin_lines(geometries[1:], 1.3).to_pylist(), strict=True
    ):
        assert_simplified_within_tolerance(line, as_complex(simplified), 1.3)


def test_simplified_shapes_match_douglas_peucker_vertex_count(spark, odd_data):
    original_shapes = group_by_keys(
        run_reference_sql(odd_data, "shape_lines"), "feed_id", "shape_id"
    )
    simplified_shapes = group_by_keys(
        rows(shapes.simplify_shapes(spark, odd_data)), "feed_id", "shape_id"
    )
    assert simplified_shapes.keys() == original_shapes.keys()
    for key, (row,) in simplified_shapes.items():
        line = as_complex(original_shapes[key][0]["geometry"])
        simplified = as_complex(row["geometry"])
        assert (row["npoints"], row["nkept"]) == (len(line), len(simplified))
        assert len(simplified) == len(brute_force.douglas_peucker(line, 0.0001))
        assert_simplified_within_tolerance(line, simplified, 0.0001)


def test_only_out_of_order_patterns_are_refitted(spark, odd_data):
    shape_lines = group_by_keys(
        run_reference_sql(odd_data, "shape_lines"), "feed_id", "shape_id"
    )
    stops = group_by_keys(
        run_reference_sql(odd_data, "stop_points"), "feed_id", "stop_id"
    )
    nearest_snaps = group_by_keys(
        run_reference_sql(odd_data, "ordered_cuts"), *PATTERN_KEY_COLUMNS
    )
    ordered_snaps = group_by_keys(
        rows(shapes.snap_stops_in_order(spark, odd_data)), *PATTERN_KEY_COLUMNS
    )
    assert ordered_snaps.keys() == nearest_snaps.keys()
    for key, calls in ordered_snaps.items():
        for pattern in (calls, nearest_snaps[key]):
            pattern.sort(key=lambda call: (call["stop_sequence"], call["stop_id"]))
        assert_in_order_and_close(
            as_complex(shape_lines[key[:2]][0]["geometry"]),
            as_complex(
                [stops[key[0], call["stop_id"]][0]["geometry"] for call in calls]
            ),
            [call["fraction"] for call in calls],
            [complex(call["snap_lon"], call["snap_lat"]) for call in calls],
        )
        if all(a["fraction"] <= b["fraction"] for a, b in pairwise(nearest_snaps[key])):
            assert_same_rows(
                calls,
                [
                    {name: call[name] for name in calls[0]}
                    for call in nearest_snaps[key]
                ],
            )


def test_ordered_segments_follow_stop_sequence_and_are_contiguous(spark, odd_data):
    pattern_segments = group_by_keys(
        rows(layers.route_segments_in_order(spark, odd_data)),
        *PATTERN_KEY_COLUMNS[:3],
        "dir",
    )
    for key, calls in group_by_keys(
        run_reference_sql(odd_data, "stop_patterns"), *PATTERN_KEY_COLUMNS
    ).items():
        stops = [
            stop
            for _, stop in sorted((c["stop_sequence"], c["stop_id"]) for c in calls)
        ]
        segments = sorted(
            pattern_segments[key],
            key=lambda segment: (segment["seq"], segment["start_id"]),
        )
        assert [(s["start_id"], s["end_id"]) for s in segments] == list(pairwise(stops))
        assert all(a["geometry"][-1] == b["geometry"][0] for a, b in pairwise(segments))


def test_utm_zone_epsg_codes(spark):
    expected_codes = {
        (13.4, 52.5): 32633,
        (151.2, -33.9): 32756,
        (-180, 0): 32601,
        (180, 0): 32601,
        (5.3, 60.4): 32632,
        (5.3, 64): 32631,
        (8.9, 78): 32631,
        (20.9, 78): 32633,
        (32.9, 84): 32635,
        (33, 72): 32637,
    }
    code_exprs = (
        utm.utm_epsg_code(point(f"{lon}D", f"{lat}D")) for lon, lat in expected_codes
    )
    assert collect_sorted_tuples(spark.range(1), *code_exprs) == [
        tuple(expected_codes.values())
    ]


def gauss_krueger(lon_offset: float, lat: float) -> complex:
    """Return northing + easting*i by integrating the meridian arc up to a complex latitude."""
    e = math.sqrt(utm.FLATTENING * (2 - utm.FLATTENING))
    sine = math.sin(math.radians(lat))
    isometric = complex(
        math.atanh(sine) - e * math.atanh(e * sine), math.radians(lon_offset)
    )
    for _ in range(30):
        sine = np.tanh(isometric + e * np.arctanh(e * sine))
    nodes, weights = np.polynomial.legendre.leggauss(40)
    latitude = np.arcsin(sine)
    radii = (1 - e**2) * (1 - (e * np.sin(latitude * (nodes + 1) / 2)) ** 2) ** -1.5
    return utm.SCALE_FACTOR * utm.SEMI_MAJOR_M * latitude / 2 * (weights @ radii)


@pytest.mark.parametrize(("epsg", "false_northing"), [(32633, 0), (32733, 10_000_000)])
def test_projection_is_accurate_to_a_tenth_of_a_millimetre(spark, epsg, false_northing):
    coordinates = [
        (15 + offset, lat)
        for offset in (-30, -2, 0, 3, 30)
        for lat in (-79, -33.9, 0, 52.5, 84)
    ]
    structs = ", ".join(point(f"{lon}D", f"{lat}D") for lon, lat in coordinates)
    projected = spark.sql(f"SELECT posexplode(array({structs})) AS (i, v)")
    for step in utm.projection_steps(str(epsg)):
        projected = with_columns(projected, v=step)
    for (lon, lat), (_, (easting, northing)) in zip(
        coordinates, collect_sorted_tuples(projected), strict=True
    ):
        actual = complex(northing - false_northing, easting - 500_000)
        assert abs(actual - gauss_krueger(lon - 15, lat)) < 1e-4
