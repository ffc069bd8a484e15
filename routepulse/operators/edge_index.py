"""Stop snapping and segment extraction for shapes too large to fit in a single row.

Lines are stored as short pieces, whose bounding boxes are used to prune those that cannot contain
a stop's nearest point. The remaining pieces are searched in parallel and the closest match is kept.
Each segment is built by concatenating slices of the pieces between its two stops.
"""

from pyspark.sql import DataFrame

from routepulse.functions.expressions import adjacent_pairs
from routepulse.functions.planar import distance, norm, point, normalize_line
from routepulse.kernels.snapping import TIE_TOLERANCE_DEGREES
from routepulse.operators.patterns import (
    PATTERN_KEY,
    collect_patterns,
    project_onto_line,
    with_stop_positions,
)
from routepulse.operators.shapes import (
    MAX_PIECE_POINTS,
    SHAPE_KEY,
    measure_pieces,
    split_shapes,
)
from routepulse.relational import (
    with_columns,
    lookup_join,
    over,
    salted_many_to_many_join,
    aggregate_by,
)
from routepulse.workspace import materialize, spread

PIECE_KEY = ("feed_id", "piece_no", "shape_id")
SNAPPED_STOP_STRUCT = "struct(fraction, stop_sequence, stop_id, stop_name, point, edge, snapped, piece_no)"
BBOX_EXPRS = (
    f"{point('array_min(line.lon)', 'array_min(line.lat)')} AS low",
    f"{point('array_max(line.lon)', 'array_max(line.lat)')} AS high",
)

_POINT_WINDOW = over([*SHAPE_KEY, "point"])


def to_line_positions(projections: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each piece-relative `place` to an `edge`, `fraction` and `snapped` point on the line."""
    distance_along = "least(start + place.fraction * (end - start), end)"
    return projections.selectExpr(
        *PIECE_KEY,
        *extra_columns,
        "first_edge + place.edge AS edge",
        f"coalesce(try_divide({distance_along}, whole), 0D) AS fraction",
        "place.snapped",
    )


class EdgeIndex:
    """Spatial index over shape lines, split into pieces of at most `piece_points` edges."""

    def __init__(self, shapes: DataFrame, piece_points: int = MAX_PIECE_POINTS):
        measured = measure_pieces(split_shapes(shapes, piece_points=piece_points))
        # Prepend the last vertex of the previous piece so that every edge belongs to a piece.
        vertices_expr = "concat(array_compact(array(before)), vertices)"
        pieces = measured.selectExpr(
            *PIECE_KEY,
            f"transform({vertices_expr}, v -> {point('v.lon', 'v.lat')}) AS line",
            "greatest(first_no - 1, 0) AS first_edge",
            f"greatest(start - coalesce({distance('before', 'vertices[0]')}, 0D), 0D) AS start",
            "start + length AS end",
            "whole",
        )
        self.pieces = materialize(spread(pieces.filter("size(line) >= 2"), *PIECE_KEY))

    def candidates(self, points: DataFrame) -> DataFrame:
        """Pair each `point` with the pieces of its shape that could contain its nearest position.

        A piece is pruned if its bounding box is farther away than the first vertex of any piece.
        """
        boxes = self.pieces.selectExpr(*PIECE_KEY, "line[0] AS vertex", *BBOX_EXPRS)
        axes = ("lon", "lat")
        axis_gaps = (
            f"greatest(low.{a} - point.{a}, point.{a} - high.{a}, 0D)" for a in axes
        )
        bounds = salted_many_to_many_join(points, boxes, SHAPE_KEY).selectExpr(
            *PIECE_KEY,
            "point",
            f"{norm(*axis_gaps)} AS at_least",
            f"min({distance('point', 'vertex')}) {_POINT_WINDOW} AS at_most",
        )
        return bounds.filter(
            f"at_least <= at_most + 2 * {TIE_TOLERANCE_DEGREES}"
        ).select(*PIECE_KEY, "point")

    def snap(self, points: DataFrame) -> DataFrame:
        """Snap each distinct `point` to its shape, breaking distance ties by the earliest edge.

        Adds `piece_no`, `edge`, `fraction` and the `snapped` point.
        """
        candidates = self.candidates(points.select(*SHAPE_KEY, "point").distinct())
        points_by_piece = aggregate_by(
            spread(candidates, *PIECE_KEY), PIECE_KEY, points="collect_list(point)"
        )
        with_lines = points_by_piece.join(self.pieces, list(PIECE_KEY))
        projections = with_lines.withColumn(
            "places", project_onto_line("line", "points")
        ).selectExpr("*", "inline(arrays_zip(points, places)) AS (point, place)")
        positions = to_line_positions(
            projections, "point", f"{distance('point', 'place.snapped')} AS gap"
        )
        nearest = with_columns(positions, excess=f"gap - min(gap) {_POINT_WINDOW}")
        nearest = nearest.filter(f"excess <= {TIE_TOLERANCE_DEGREES}")
        earliest = with_columns(
            nearest, is_first=f"edge = min(edge) {_POINT_WINDOW}"
        ).filter("is_first")
        return earliest.drop("gap", "excess", "is_first")

    def lines_between(self, pairs: DataFrame) -> DataFrame:
        """Add the `geometry` between the `snap` positions `a` and `b`. Rows must be distinct."""
        pair_pieces = with_columns(
            pairs, piece_no="explode(sequence(a.piece_no, b.piece_no))"
        )
        # Skip the first vertex of each piece, which belongs to the previous piece.
        offset = "int(greatest(a.edge - first_edge, 0))"
        inner_vertices = f"slice(line, {offset} + 2, int(greatest(b.edge - first_edge - {offset}, 0)))"
        concatenated = aggregate_by(
            with_columns(
                lookup_join(pair_pieces, self.pieces, PIECE_KEY), inner=inner_vertices
            ),
            pairs.columns,
            geometry="flatten(sort_array(collect_list(struct(piece_no, inner))).inner)",
        )
        full_line = "concat(array(a.snapped), geometry, array(b.snapped))"
        return with_columns(concatenated, geometry=normalize_line(full_line))

    def locate(self, calls: DataFrame, stops: DataFrame) -> DataFrame:
        """Return the same rows as `locate_stops`, without `line` and with a `piece_no` per stop."""
        calls = materialize(with_stop_positions(calls, stops))
        return collect_patterns(
            calls.join(self.snap(calls), [*SHAPE_KEY, "point"]), SNAPPED_STOP_STRUCT
        )

    def segments(self, located: DataFrame) -> DataFrame:
        """Build the segments between stops from `locate`, with the `pattern_segments` schema."""
        pattern_columns = [*PATTERN_KEY, "route_short_name"]
        stop_pairs_expr = f"inline({adjacent_pairs('stops')}) AS (a, b)"
        pairs = located.selectExpr(*pattern_columns, "dates", stop_pairs_expr)
        return self.lines_between(pairs).selectExpr(
            *pattern_columns,
            "dates",
            "a.stop_sequence",
            "a.fraction",
            "a.stop_id AS start_stop_id",
            "b.stop_id AS end_stop_id",
            "a.stop_name AS start_stop_name",
            "b.stop_name AS end_stop_name",
            "geometry",
        )
