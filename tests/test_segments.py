import pytest

from routepulse import route_segments, with_length
from routepulse.operators.edge_index import EdgeIndex
from routepulse.operators.layouts import segment_frequency_layer
from routepulse.operators.segments import build_indexed_segments
from routepulse.operators.shapes import (
    shape_edges,
    shape_lines,
    split_shapes,
    shape_vertices,
)
from routepulse.plans.catalog import JOBS
from routepulse.plans.layers import indexed_route_segments
from routepulse.relational import aggregate_by
from routepulse.sources.tables import load_feed
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    rows,
    collect_sorted_tuples,
)
from tests.samples import MONDAY, TOWN_CSV_FILES, make_town_feed

A_TO_B = [(13.40, 52.50), (13.41, 52.50), (13.42, 52.50)]


def test_route_segment_geometries_and_lengths(town):
    segments = with_length(route_segments(town, MONDAY))
    stop_pair_expr = "start_stop_id || end_stop_id"
    assert collect_sorted_tuples(
        segments, "shape_id", stop_pair_expr, "geometry", "epsg", "round(distance_m, 3)"
    ) == [
        ("s1", "AB", A_TO_B, 32633, 1357.856),
        ("s1", "BC", [(13.42, 52.50), (13.42, 52.51), (13.42, 52.52)], 32633, 2224.964),
        ("s2", "AB", A_TO_B, 32633, 1357.856),
        ("s2", "BD", [(13.42, 52.50), (13.44, 52.50)], 32633, 1357.851),
        ("s3", "AB", A_TO_B, 32633, 1357.856),
    ]


@pytest.mark.parametrize(
    ("in_order", "expected"),
    [
        (False, [("AA", 2), ("AB", 3), ("BC", 3)]),
        (True, [("AB", 3), ("BC", 3), ("CA", 2)]),
    ],
)
def test_loop_keeps_last_segment_only_when_split_in_stop_order(
    spark, in_order, expected
):
    loop_feed = make_town_feed(
        spark,
        stops=TOWN_CSV_FILES["stops"].replace("52.5001", "52.4999"),
        shapes=TOWN_CSV_FILES["shapes"] + "s1,5,52.50,13.40\n",
        stop_times=TOWN_CSV_FILES["stop_times"] + "t1,3,A,08:15:00,08:15:00\n",
    )
    segments = route_segments(loop_feed, MONDAY, in_order=in_order).filter(
        "shape_id = 's1'"
    )
    assert (
        collect_sorted_tuples(
            segments, "start_stop_id || end_stop_id", "size(geometry)"
        )
        == expected
    )


@pytest.mark.parametrize("operator", [shape_edges, shape_vertices])
@pytest.mark.parametrize("cut", [{"piece_span": 7}, {"piece_points": 3}])
def test_small_shape_chunks_do_not_change_results(spark, odd_data, operator, cut):
    shapes = load_feed(spark, odd_data).shapes
    assert_same_rows(
        operator(shapes, **cut), run_reference_sql(odd_data, operator.__name__)
    )


def test_shape_with_duplicate_sequence_numbers_is_split_into_chunks(spark):
    shapes = spark.range(4000).selectExpr(
        "'town' AS feed_id",
        "IF(id % 10 = 0, 'sound', 'stuck') AS shape_id",
        "int(IF(id % 10 < 2, id, 2000)) AS shape_pt_sequence",
        "id % 50 / 100D AS shape_pt_lon",
        "id % 61 / 100D AS shape_pt_lat",
    )
    chunks = split_shapes(shapes, piece_span=100)
    chunk_sizes = aggregate_by(
        chunks, ["shape_id", "span", "_range"], npoints="sum(size(vertices))"
    )
    assert chunk_sizes.selectExpr("max(npoints)").first()[0] < 600
    for operator in (shape_edges, shape_vertices):
        assert_same_rows(operator(shapes, piece_span=100), operator(shapes))


@pytest.mark.parametrize(
    ("operator", "expected"), [(shape_edges, 9), (shape_vertices, 12)]
)
def test_each_shape_point_is_read_once(spark, town, operator, expected):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = operator(town.shapes.mapInArrow(count_rows, town.shapes.schema)).collect()
    assert (len(result), rows_read.value) == (expected, 12)


@pytest.mark.parametrize("piece_points", [1, 5])
def test_indexed_segments_match_reference_with_small_chunks(
    spark, odd_data, piece_points
):
    actual = indexed_route_segments(spark, odd_data, piece_points=piece_points)
    assert_same_rows(actual, run_reference_sql(odd_data, "route_segments"))


def test_indexed_segments_support_multiple_dates(town):
    dates = [MONDAY, "2023-11-25", "2023-11-28"]
    assert_same_rows(
        build_indexed_segments(town, dates, piece_points=2), route_segments(town, dates)
    )


@pytest.mark.parametrize(
    "name",
    [
        "route_segments",
        "segment_frequency",
        "segment_traversals",
        "snap_stops",
        "shape_fit_report",
    ],
)
def test_layers_do_not_collect_long_shapes_into_single_rows(
    spark, odd_data, monkeypatch, name
):
    captured_lines = []

    def spy_shape_lines(shapes):
        captured_lines.append(shape_lines(shapes))
        return captured_lines[-1]

    ((median_points,),) = collect_sorted_tuples(
        shape_lines(load_feed(spark, odd_data).shapes), "int(median(npoints))"
    )
    monkeypatch.setattr("routepulse.operators.segments.ROW_POINTS", median_points)
    monkeypatch.setattr("routepulse.operators.patterns.shape_lines", spy_shape_lines)
    assert_same_rows(JOBS[name](spark, odd_data), run_reference_sql(odd_data, name))
    assert [
        collect_sorted_tuples(lines, f"max(npoints) <= {median_points}")
        for lines in captured_lines
    ] == [[(True,)]]


def test_edge_index_partitions_long_shape_and_prunes_candidates(spark):
    round_trip_shape = spark.range(200_001).selectExpr(
        "'town' AS feed_id",
        "'long' AS shape_id",
        "id AS shape_pt_sequence",
        "least(id, 200000 - id) / 1e4 AS shape_pt_lon",
        "0D AS shape_pt_lat",
    )
    stops = spark.range(100).selectExpr(
        "'town' AS feed_id",
        "'long' AS shape_id",
        "struct(id / 10 AS lon, 1e-3 AS lat) AS point",
    )
    index = EdgeIndex(round_trip_shape, piece_points=500)
    assert collect_sorted_tuples(index.pieces, "max(size(line))") == [(501,)]
    assert len(set(collect_sorted_tuples(index.pieces, "spark_partition_id()"))) > 1
    assert index.candidates(stops).count() < 5 * 100
    assert collect_sorted_tuples(index.snap(stops), "round(200 * fraction, 6)") == [
        (n,) for n in range(100)
    ]
