"""Stop patterns: the stops that a route serves along one shape in one direction.

Many trips share a pattern, so trips are aggregated into patterns before any geometry is computed.
A pattern that is identical across dates is snapped to its line only once.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from routepulse.feed import Feed
from routepulse.functions.expressions import map_adjacent_pairs
from routepulse.functions.sphere import great_circle_m
from routepulse.kernels.snapping import PLACEMENTS_TYPE, place_stops
from routepulse.operators.calls import get_trip_calls
from routepulse.operators.services import Dates
from routepulse.operators.shapes import (
    SHAPE_KEY,
    find_drawable_shapes,
    shape_lines,
    shape_vertices,
    filter_used_shapes,
)
from routepulse.operators.stops import STOP_KEY, stop_points
from routepulse.operators.trips import BUS, RouteTypes, Schedule
from routepulse.relational import (
    with_columns,
    materialize_range_partitions,
    lookup_join,
    number_rows,
    aggregate_by,
)
from routepulse.workspace import materialize, pickle_by_value, spread

PATTERN_KEY = (*SHAPE_KEY, "route_id", "direction_id")
PATTERN_CALL_COLUMNS = (*PATTERN_KEY, "stop_sequence", "stop_id", "route_short_name")


def pattern_calls(feed: Feed, schedule: Schedule) -> DataFrame:
    """Count distinct trips as `ntrips`, grouped by date and `PATTERN_CALL_COLUMNS`."""
    counts = aggregate_by(
        get_trip_calls(feed.stop_times, schedule.trips),
        [*PATTERN_CALL_COLUMNS, schedule.day_key],
        ntrips="count(DISTINCT trip_id)",
    )
    return schedule.by_date(counts, ntrips="sum(ntrips)")


def with_stop_positions(
    calls: DataFrame, stops: DataFrame, skewed_stops: bool = True
) -> DataFrame:
    """Add each stop's name and `point`, dropping calls with no sequence number or stop position.

    If `skewed_stops` is false, the join reuses the shuffle that deduplicates the stops.
    """
    points = stop_points(stops).selectExpr(*STOP_KEY, "stop_name", "geometry AS point")
    calls = calls.filter("stop_sequence IS NOT NULL")
    points = points.filter("point IS NOT NULL")
    if skewed_stops:
        return lookup_join(calls, points, STOP_KEY)
    # Force a sort-merge join: Spark estimates size from the compressed files and would otherwise
    # broadcast far too many stops.
    return calls.join(points.hint("merge"), list(STOP_KEY))


def stop_patterns(feed: Feed, dates: Dates, route_types: RouteTypes = BUS) -> DataFrame:
    """Return `ntrips` per date, pattern, sequence number and geolocated stop on drawable shapes."""
    calls = with_stop_positions(
        pattern_calls(feed, Schedule(feed, dates, route_types)), feed.stops
    )
    return lookup_join(calls, find_drawable_shapes(feed.shapes), SHAPE_KEY).select(
        "service_date", *PATTERN_CALL_COLUMNS, "stop_name", "ntrips"
    )


def project_onto_line(line: str, points: str, in_order: bool = False) -> Column:
    """Project an array of points onto a line, returning `snapped`, `edge` and `fraction` for each.

    Uses an Arrow UDF because the equivalent higher-order functions are interpreted and take over
    four times as long.
    """

    def project_batch(lines: pa.Array, positions: pa.Array) -> pa.Array:
        return place_stops(lines, positions, in_order)

    return arrow_udf(pickle_by_value(project_batch), PLACEMENTS_TYPE)(line, points)


def explode_service_dates(df: DataFrame) -> DataFrame:
    """Explode `dates` into one row per `service_date`. No-op if there is no `dates` column."""
    if "dates" not in df.columns:
        return df
    return with_columns(df, service_date="explode(dates)").drop("dates")


def collect_patterns(
    calls: DataFrame,
    stop_expr: str,
    partition_keys: Sequence[str] = PATTERN_KEY,
    width: int | None = None,
) -> DataFrame:
    """Return one row per pattern and sorted `stops` list, with the `dates` that list applies to."""
    group_keys = [*PATTERN_KEY, "route_short_name"]
    daily_calls = explode_service_dates(spread(calls, *partition_keys, width=width))
    daily_patterns = aggregate_by(
        daily_calls,
        [*group_keys, "service_date"],
        stops=f"sort_array(collect_set({stop_expr}))",
    )
    return aggregate_by(
        daily_patterns, [*group_keys, "stops"], dates="collect_list(service_date)"
    )


def locate_stops(
    calls: DataFrame,
    stops: DataFrame,
    shapes: DataFrame,
    in_order: bool = False,
    width: int | None = None,
    skewed_stops: bool = True,
) -> DataFrame:
    """Return one row per pattern with its `line`, `dates`, and `stops` sorted along the line.

    `calls` must have `service_date` and the `PATTERN_CALL_COLUMNS`. Each stop gets its `snapped`
    point, along with that point's `edge` and `fraction` of the line. Stops snap to the nearest
    point, so both calls at a loop's terminus snap to its start. With `in_order`, such patterns are
    fitted in stop sequence order instead.

    If `shapes` is already partitioned by shape, pass its partition count as `width` to co-partition
    patterns with their lines. If `calls` already has a `dates` column, one shuffle is skipped. See
    `with_stop_positions` for `skewed_stops`.
    """
    call_struct = "struct(stop_sequence, stop_id, stop_name, point)"
    if "dates" not in calls.columns:
        calls = aggregate_by(
            calls, PATTERN_CALL_COLUMNS, dates="collect_set(service_date)"
        )
    geolocated_calls = with_stop_positions(
        calls.filter("shape_id IS NOT NULL"), stops, skewed_stops
    )
    lines = shape_lines(shapes).selectExpr(*SHAPE_KEY, "geometry AS line")
    if width:
        patterns = collect_patterns(geolocated_calls, call_struct, SHAPE_KEY, width)
        patterns_with_lines = patterns.join(lines.hint("merge"), list(SHAPE_KEY))
    else:
        patterns_with_lines = lookup_join(
            collect_patterns(geolocated_calls, call_struct), lines, SHAPE_KEY
        )
    projected = patterns_with_lines.withColumn(
        "places", project_onto_line("line", "stops.point", in_order)
    )
    stop_struct = """named_struct('fraction', place.fraction, 'stop_sequence', stop.stop_sequence,
        'stop_id', stop.stop_id, 'stop_name', stop.stop_name, 'point', stop.point,
        'edge', place.edge, 'snapped', place.snapped)"""
    return projected.selectExpr(
        *PATTERN_KEY,
        "route_short_name",
        "dates",
        "line",
        f"sort_array(zip_with(stops, places, (stop, place) -> {stop_struct})) AS stops",
    )


def explode_snapped_calls(located_patterns: DataFrame) -> DataFrame:
    """Explode located patterns into one row per stop, with its fraction and snapped coordinates."""
    return located_patterns.selectExpr(*PATTERN_KEY, "inline_outer(stops)").selectExpr(
        *PATTERN_KEY,
        "stop_sequence",
        "stop_id",
        "fraction",
        "snapped.lon AS snap_lon",
        "snapped.lat AS snap_lat",
    )


def snap_stops(located_patterns: DataFrame) -> DataFrame:
    """Return the snapped stop positions on each shape, deduplicated across routes."""
    positions = explode_snapped_calls(located_patterns).select(
        *SHAPE_KEY, "stop_id", "fraction", "snap_lon", "snap_lat"
    )
    return positions.distinct()


def merge_stops_with_vertices(snapped_stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Union snapped stops (`cut_flag`) with shape vertices, numbered in order along each shape."""
    cut_points = materialize(snapped_stops).selectExpr(
        *SHAPE_KEY,
        "true AS cut_flag",
        "stop_id",
        "fraction",
        "snap_lon AS lon",
        "snap_lat AS lat",
    )
    vertices = with_columns(
        shape_vertices(filter_used_shapes(shapes, cut_points)), cut_flag="false"
    )
    # Round fractions so that a stop on a vertex ties with it despite floating-point error.
    sort_keys = ["floor(fraction * 1e9 + 0.5D)", "NOT cut_flag", "stop_id", "vertex_no"]
    points = materialize(cut_points.unionByName(vertices, allowMissingColumns=True))
    numbered_points = number_rows(
        materialize_range_partitions(points, [*SHAPE_KEY, *sort_keys]),
        SHAPE_KEY,
        ["_range"],
        sort_keys,
        "place",
    )
    return numbered_points.selectExpr(
        *SHAPE_KEY,
        "INT(place - 1) AS point_no",
        "cut_flag",
        "stop_id",
        "vertex_no",
        "fraction",
        "lon",
        "lat",
    )


def measure_shape_fit(
    located_patterns: DataFrame, far_threshold_m: float = 100
) -> DataFrame:
    """Measure stop offsets from the line and count out-of-order adjacent stops, per pattern."""

    def count_adjacent_pairs(condition: str) -> str:
        flags = map_adjacent_pairs("stops", f"(a, b) -> {condition}")
        return f"CAST(size(array_remove({flags}, false)) AS BIGINT)"

    offset_struct = f"named_struct('stop_id', s.stop_id, 'm', {great_circle_m('s.point', 's.snapped')})"
    return with_columns(
        located_patterns,
        offsets=f"array_distinct(transform(stops, s -> {offset_struct})).m",
    ).selectExpr(
        *PATTERN_KEY,
        "CAST(size(offsets) AS BIGINT) AS nstops",
        "CAST(round(array_max(offsets)) AS BIGINT) AS max_offset_m",
        f"CAST(size(filter(offsets, m -> m > {far_threshold_m})) AS BIGINT) AS far_stops",
        f"{count_adjacent_pairs('b.stop_sequence < a.stop_sequence')} AS backward",
        f"{count_adjacent_pairs('b.stop_id = a.stop_id')} AS same_stop",
    )
