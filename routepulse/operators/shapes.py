"""Convert GTFS shapes to lines, edges and vertices.

A shape's vertices are its distinct (sequence, longitude, latitude) rows, sorted by those columns.
Rows with null values or out-of-range coordinates are dropped.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from routepulse.functions.expressions import adjacent_pairs
from routepulse.functions.planar import (
    distance,
    line_length,
    is_valid_coordinate,
    point,
)
from routepulse.kernels.thinning import thin_lines
from routepulse.relational import (
    with_columns,
    materialize_range_partitions,
    lookup_join,
    over,
    running_sum,
    union_all,
    aggregate_by,
)
from routepulse.schemas import LINE_TYPE
from routepulse.workspace import (
    materialize,
    observe_metrics,
    pickle_by_value,
    get_shuffle_partitions,
    run_shuffle_stages,
)

SHAPE_KEY = ("feed_id", "shape_id")

# Size of the sequence number range sorted by one task, and the maximum vertices per row.
PIECE_SPAN = 65_536
MAX_PIECE_POINTS = 4096

_VERTEX_COLUMNS = ("seq", "lon", "lat")
_PIECE_SORT_COLUMNS = ("span", "_range", "part")
_PIECE_KEY = (*SHAPE_KEY, *_PIECE_SORT_COLUMNS)
_PIECE_WINDOW = over(SHAPE_KEY, _PIECE_SORT_COLUMNS)


def _get_valid_points(shapes: DataFrame) -> DataFrame:
    points = shapes.selectExpr(
        *SHAPE_KEY,
        "shape_pt_sequence AS seq",
        "shape_pt_lon AS lon",
        "shape_pt_lat AS lat",
    )
    return points.filter(
        f"shape_id IS NOT NULL AND seq IS NOT NULL AND {is_valid_coordinate('lon', 'lat')}"
    )


def filter_used_shapes(shapes: DataFrame, referencing_df: DataFrame) -> DataFrame:
    """Keep the points of the shapes whose key appears in `referencing_df`."""
    return lookup_join(
        shapes, referencing_df.select(*SHAPE_KEY).distinct(), SHAPE_KEY, "semi"
    )


def find_long_shapes(shapes: DataFrame, max_points: int) -> DataFrame:
    """Return the keys of shapes with more than `max_points` rows. Reads only the key columns."""
    point_counts = aggregate_by(
        shapes.filter("shape_id IS NOT NULL"), SHAPE_KEY, npoints="count(*)"
    )
    return point_counts.filter(f"npoints > {int(max_points)}").select(*SHAPE_KEY)


def find_drawable_shapes(shapes: DataFrame) -> DataFrame:
    """Return the keys of the shapes that `shape_lines` outputs, without building any geometry."""
    has_multiple_vertices = " OR ".join(
        f"min({column}) < max({column})" for column in _VERTEX_COLUMNS
    )
    return (
        aggregate_by(_get_valid_points(shapes), SHAPE_KEY, varies=has_multiple_vertices)
        .filter("varies")
        .select(*SHAPE_KEY)
    )


def shape_lines(shapes: DataFrame) -> DataFrame:
    """Build one line per shape with two or more vertices, with `npoints` and length in degrees."""
    vertices = aggregate_by(
        _get_valid_points(shapes),
        SHAPE_KEY,
        vertices="collect_set(struct(seq, lon, lat))",
    )
    lines = vertices.filter("size(vertices) >= 2").selectExpr(
        *SHAPE_KEY,
        f"transform(sort_array(vertices), v -> {point('v.lon', 'v.lat')}) AS geometry",
    )
    return lines.selectExpr(
        *SHAPE_KEY,
        "size(geometry) AS npoints",
        f"{line_length('geometry')} AS length_deg",
        "geometry",
    )


def _group_into_pieces(points: DataFrame, piece_points: int) -> DataFrame:
    rank_expr = f"dense_rank() {over([*SHAPE_KEY, 'span', '_range'], _VERTEX_COLUMNS)}"
    bucketed_points = with_columns(
        points, part=f"({rank_expr} - 1) DIV {int(piece_points)}"
    )
    return aggregate_by(
        bucketed_points,
        _PIECE_KEY,
        vertices="sort_array(collect_set(struct(seq, lon, lat)))",
    )


def split_shapes(
    shapes: DataFrame,
    piece_span: int = PIECE_SPAN,
    piece_points: int = MAX_PIECE_POINTS,
) -> DataFrame:
    """Split shapes into materialized `vertices` arrays of at most `piece_points` elements.

    This normally takes one scan and one shuffle. Each `span` of sequence numbers is sorted
    independently, so a long shape is distributed across tasks. Duplicate sequence numbers can still
    skew a span. Metrics observed during the scan detect this before any sorting starts, in which
    case the points are evenly range-partitioned instead.
    """
    points = with_columns(_get_valid_points(shapes), span=f"seq DIV {int(piece_span)}")
    observed_points, get_metrics = observe_metrics(
        points, top="approx_top_k(xxhash64(feed_id, shape_id, span), 1)"
    )
    pieces = run_shuffle_stages(
        _group_into_pieces(with_columns(observed_points, _range="0"), piece_points)
    )
    if metrics := get_metrics():
        skew_threshold = max(
            2 * piece_span,
            metrics["rows"] / get_shuffle_partitions(shapes.sparkSession),
        )
        if any(span["count"] > skew_threshold for span in metrics["top"]):
            pieces = _group_into_pieces(
                materialize_range_partitions(
                    points.distinct(), [*SHAPE_KEY, *_VERTEX_COLUMNS]
                ),
                piece_points,
            )
    return materialize(pieces)


def _summarize_pieces(pieces: DataFrame) -> DataFrame:
    """Return each piece's first vertex, size, length and preceding vertex (`before`).

    Only these summaries are shuffled by shape, not the full vertex arrays.
    """
    return pieces.selectExpr(
        *_PIECE_KEY,
        "vertices[0] AS first",
        f"lag(element_at(vertices, -1)) {_PIECE_WINDOW} AS before",
        "size(vertices) AS npoints",
        f"{line_length('vertices')} AS length",
    )


def measure_pieces(pieces: DataFrame) -> DataFrame:
    """Add offsets along the line to the pieces from `split_shapes`, dropping single-vertex shapes.

    `piece_no` is zero-based. `first_no` is the index of the piece's first vertex, `start` is that
    vertex's distance along the line, and `before` is the preceding vertex. `whole` is the total
    length of the line.
    """
    offset_delta = (
        f"coalesce(lag(length) {_PIECE_WINDOW} + {distance('before', 'first')}, 0D)"
    )
    piece_offsets = with_columns(
        with_columns(_summarize_pieces(pieces), advance=offset_delta),
        piece_no=f"row_number() {_PIECE_WINDOW} - 1",
        first_no=f"{running_sum('npoints', SHAPE_KEY, _PIECE_SORT_COLUMNS)} - npoints",
        start=running_sum("advance", SHAPE_KEY, _PIECE_SORT_COLUMNS),
    ).selectExpr(
        *_PIECE_KEY,
        *("piece_no", "first_no", "start", "length", "before"),
        f"max(start + length) {over(SHAPE_KEY)} AS whole",
        f"sum(npoints) {over(SHAPE_KEY)} >= 2 AS is_line",
    )
    return pieces.join(piece_offsets.filter("is_line"), list(_PIECE_KEY))


def shape_edges(
    shapes: DataFrame,
    piece_span: int = PIECE_SPAN,
    piece_points: int = MAX_PIECE_POINTS,
) -> DataFrame:
    """Return one straight edge per pair of consecutive vertices in each shape."""
    pieces = split_shapes(shapes, piece_span, piece_points)
    inner_edges = pieces.selectExpr(
        *SHAPE_KEY, f"inline({adjacent_pairs('vertices')}) AS (tail, head)"
    )
    boundary_edges = _summarize_pieces(pieces).filter("before IS NOT NULL")
    boundary_edges = boundary_edges.selectExpr(
        *SHAPE_KEY, "before AS tail", "first AS head"
    )
    return union_all([inner_edges, boundary_edges]).selectExpr(
        *SHAPE_KEY,
        "tail.lat AS start_lat",
        "tail.lon AS start_lng",
        "tail.seq",
        "head.lat AS end_lat",
        "head.lon AS end_lng",
    )


def shape_vertices(
    shapes: DataFrame,
    piece_span: int = PIECE_SPAN,
    piece_points: int = MAX_PIECE_POINTS,
) -> DataFrame:
    """Return each line's vertices with their index and position as a `fraction` of its length."""
    vertices = (
        measure_pieces(split_shapes(shapes, piece_span, piece_points))
        .selectExpr("*", "posexplode(vertices) AS (i, vertex)")
        .withColumn("previous", expr("vertices[greatest(i - 1, 0)]"))
    )
    cumulative_distance = (
        f"start + {running_sum(distance('previous', 'vertex'), _PIECE_KEY, ['i'])}"
    )
    return vertices.selectExpr(
        *SHAPE_KEY,
        "CAST(first_no + i AS INT) AS vertex_no",
        "vertex.lon",
        "vertex.lat",
        f"coalesce(try_divide({cumulative_distance}, whole), 0D) AS fraction",
    )


def simplify_lines(lines: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each `geometry` so dropped vertices are within `tolerance` degrees of the result."""

    def simplify_batch(geometry: pa.Array) -> pa.Array:
        return thin_lines(geometry, tolerance)

    return lines.withColumn(
        "geometry", arrow_udf(pickle_by_value(simplify_batch), LINE_TYPE)("geometry")
    )
