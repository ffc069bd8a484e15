"""Split each pattern's line into segments between consecutive stops."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.functions.expressions import min_row_by, map_adjacent_pairs, pair_label
from routepulse.functions.planar import (
    decode_point,
    line_substring,
    encode_point,
    normalize_line,
)
from routepulse.operators.calls import trip_hops, sum_by_time_window
from routepulse.operators.edge_index import EdgeIndex
from routepulse.operators.ordered_fit import fit_in_order
from routepulse.operators.patterns import (
    PATTERN_KEY,
    PATTERN_CALL_COLUMNS,
    locate_stops,
    explode_service_dates,
    pattern_calls,
)
from routepulse.operators.services import Dates
from routepulse.operators.shapes import (
    MAX_PIECE_POINTS,
    SHAPE_KEY,
    find_long_shapes,
    filter_used_shapes,
)
from routepulse.operators.stops import STOP_KEY
from routepulse.operators.trips import (
    BUS,
    ROUTE_KEY,
    RouteTypes,
    Schedule,
    active_trips,
)
from routepulse.operators.windows import WHOLE_DAY, Windows
from routepulse.packs import pack, unpack
from routepulse.relational import (
    with_columns,
    has_hot_key,
    compute_key_stats,
    bloom_prefilter,
    union_all,
    aggregate_by,
)
from routepulse.workspace import (
    run_concurrently,
    materialize,
    scratch_table,
    spread,
    estimate_partition_count,
)

ENDPOINT_ID_COLUMNS = ("start_stop_id", "end_stop_id")
ENDPOINT_NAME_COLUMNS = ("start_stop_name", "end_stop_name")
STOP_PAIR_KEY = ("feed_id", "service_date", *ENDPOINT_ID_COLUMNS)

# Maximum points in a line that is processed as a single row (about 4 MB).
ROW_POINTS = 131_072
# Maximum patterns per shape to process in a single task.
SHAPE_PATTERNS = 1024
# Maximum patterns per stop to process in a single task. The feed's count is an upper bound.
STOP_PATTERNS = 262_144

_POINT_COLUMNS = ("shape_pt_sequence", "shape_pt_lon", "shape_pt_lat")


def pattern_segments(located: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive stops in each located pattern, with its `dates`.

    `geometry` runs from one snapped stop through the intermediate vertices to the next, so a
    pattern's segments are contiguous. `stop_sequence` and `fraction` refer to the start stop.
    """
    segment_expr = f"""named_struct('stop_sequence', a.stop_sequence, 'fraction', a.fraction,
        'start_stop_id', a.stop_id, 'end_stop_id', b.stop_id,
        'start_stop_name', a.stop_name, 'end_stop_name', b.stop_name,
        'geometry', {normalize_line(line_substring("line", "a", "b"))})"""
    return located.selectExpr(
        *PATTERN_KEY,
        "route_short_name",
        "dates",
        f"inline({map_adjacent_pairs('stops', f'(a, b) -> {segment_expr}')})",
    )


def apply_with_encoded_points(
    segments: DataFrame, operation: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Encode points with `encode_point`, apply a shuffle or storage `operation`, then decode."""
    encoded = operation(
        with_columns(
            segments, geometry=f"transform(geometry, v -> {encode_point('v')})"
        )
    )
    return with_columns(
        encoded, geometry=f"transform(geometry, code -> {decode_point('code')})"
    )


class PathCutter:
    """Snaps stops to a feed's shapes and splits shapes of any length into segments.

    A regular line is replicated to each of its patterns. Lines with more than `ROW_POINTS` points
    use an `EdgeIndex`, so no single row or task has to hold the whole line. Both strategies give
    the same result, except that ties between `in_order` fits may be broken differently (see
    `locate_stops`).

    The constructor counts the points per shape and can run concurrently with the scan of the calls.
    `locate` and `cut` take aggregated calls. If those are not materialized, also pass their `trips`
    or another DataFrame containing their pattern keys.
    """

    def __init__(self, feed: Feed, in_order: bool = False):
        self._feed, self._in_order = feed, in_order
        point_stats = compute_key_stats(
            feed.shapes.filter("shape_id IS NOT NULL"), SHAPE_KEY
        )
        self._width = estimate_partition_count(
            feed.shapes.sparkSession, point_stats.rows
        )
        long_shapes = find_long_shapes(feed.shapes, ROW_POINTS)
        self._long = (
            scratch_table(long_shapes) if point_stats.largest > ROW_POINTS else None
        )

    def _parts(
        self, calls: DataFrame, trips: DataFrame | None
    ) -> Iterator[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
        """Yield (located patterns, split function) for long shapes, if any, then for the rest."""
        stops, shapes = self._feed.stops, self._feed.shapes.filter(
            "shape_id IS NOT NULL"
        )
        if self._long is not None:
            calls, trips = calls if trips is None else scratch_table(calls), None
            long_shape_calls, long_shapes = (
                df.join(self._long, list(SHAPE_KEY), "semi") for df in (calls, shapes)
            )
            calls, shapes = (
                df.join(self._long, list(SHAPE_KEY), "anti") for df in (calls, shapes)
            )
            long_shape_calls = scratch_table(long_shape_calls)
            index = EdgeIndex(
                filter_used_shapes(long_shapes, long_shape_calls),
                min(MAX_PIECE_POINTS, ROW_POINTS),
            )
            located = index.locate(
                long_shape_calls, bloom_prefilter(stops, long_shape_calls, STOP_KEY)
            )
            yield (
                fit_in_order(index, located) if self._in_order else located
            ), index.segments
        pattern_source = (calls if trips is None else trips).filter(
            "shape_id IS NOT NULL"
        )
        patterns = materialize(pattern_source.select(*PATTERN_KEY).distinct())
        # No remaining shape is a hot key, so the semi join and line assembly share one shuffle.
        repartition = partial(spread, width=self._width)
        packed_shapes = pack(
            bloom_prefilter(
                shapes.select(*SHAPE_KEY, *_POINT_COLUMNS), patterns, SHAPE_KEY
            ),
            _POINT_COLUMNS,
        )
        used_shapes = packed_shapes.join(
            repartition(patterns, *SHAPE_KEY), list(SHAPE_KEY), "semi"
        )
        shapes = unpack(repartition(used_shapes, *SHAPE_KEY), _POINT_COLUMNS)
        num_partitions = (
            None if has_hot_key(patterns, SHAPE_KEY, SHAPE_PATTERNS) else self._width
        )
        may_have_hot_stops = has_hot_key(patterns, ["feed_id"], STOP_PATTERNS)
        yield locate_stops(
            calls, stops, shapes, self._in_order, num_partitions, may_have_hot_stops
        ), pattern_segments

    def locate(self, calls: DataFrame, trips: DataFrame | None = None) -> DataFrame:
        """Return each pattern with its `dates` and snapped `stops`, ordered along its line."""
        stop_struct = "struct(s.fraction, s.stop_sequence, s.stop_id, s.stop_name, s.point, s.snapped)"
        columns = (
            *PATTERN_KEY,
            "route_short_name",
            "dates",
            f"transform(stops, s -> {stop_struct}) AS stops",
        )
        return union_all(
            located.selectExpr(*columns) for located, _ in self._parts(calls, trips)
        )

    def cut(self, calls: DataFrame, trips: DataFrame | None = None) -> DataFrame:
        """Return the `pattern_segments` for the given calls."""
        return union_all(
            split_fn(located) for located, split_fn in self._parts(calls, trips)
        )


def _prepare_cutter_and_calls(
    feed: Feed, dates: Dates, route_types: RouteTypes, in_order: bool
) -> tuple[PathCutter, DataFrame, DataFrame]:
    schedule = Schedule(feed, dates, route_types)
    jobs = [partial(PathCutter, feed, in_order), partial(pattern_calls, feed, schedule)]
    return *run_concurrently(schedule.trips.sparkSession, jobs), schedule.trips


def locate_patterns(
    feed: Feed, dates: Dates, route_types: RouteTypes = BUS, in_order: bool = False
) -> DataFrame:
    """Run `PathCutter.locate` for the patterns active on the given dates."""
    cutter, calls, trips = _prepare_cutter_and_calls(feed, dates, route_types, in_order)
    return cutter.locate(calls, trips)


def route_segments(
    feed: Feed, dates: Dates, route_types: RouteTypes = BUS, in_order: bool = False
) -> DataFrame:
    """Return the segments of all patterns active on `dates`. See `locate_stops` for `in_order`."""
    cutter, calls, trips = _prepare_cutter_and_calls(feed, dates, route_types, in_order)
    return explode_service_dates(cutter.cut(calls, trips))


def build_indexed_segments(
    feed: Feed,
    dates: Dates,
    route_types: RouteTypes = BUS,
    piece_points: int = MAX_PIECE_POINTS,
) -> DataFrame:
    """Build `route_segments` with an `EdgeIndex` for all shapes: more shuffles, but small rows."""
    schedule = Schedule(feed, dates, route_types)
    index = EdgeIndex(filter_used_shapes(feed.shapes, schedule.trips), piece_points)
    return explode_service_dates(
        index.segments(index.locate(pattern_calls(feed, schedule), feed.stops))
    )


def materialize_calls_and_segments(
    feed: Feed, calls: DataFrame, in_order: bool = False, stop_column: str = "stop_id"
) -> tuple[DataFrame, DataFrame]:
    """Materialize aggregated calls and return them with their segments, avoiding a second scan."""
    # Sort so that rows with the same route and stop are adjacent and can be packed together later.
    calls = calls.sortWithinPartitions(
        *ROUTE_KEY, "direction_id", stop_column, "shape_id"
    )
    jobs = [partial(PathCutter, feed, in_order), partial(scratch_table, calls)]
    cutter, materialized_calls = run_concurrently(calls.sparkSession, jobs)
    renamed_calls = materialized_calls.withColumnsRenamed(
        {stop_column: "stop_id", "service_date": "dates"}
    )
    packed_calls = pack(renamed_calls.select(*PATTERN_CALL_COLUMNS, "dates"), ["dates"])
    packed_calls = with_columns(packed_calls, dates="array_distinct(dates)")
    return materialized_calls, explode_service_dates(
        cutter.cut(packed_calls, materialized_calls)
    )


def build_segments_and_hops(
    feed: Feed,
    day: date,
    windows: Windows = WHOLE_DAY,
    route_types: RouteTypes = BUS,
    in_order: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Build the day's segments and a hop summary in a single scan of `stop_times`.

    The summary has one row per pattern, stop sequence, stop pair and departure time window.
    `nhops` counts all hops; `timed_hops` and `run_s` cover those with a non-negative running time.
    """
    pattern_columns = [*PATTERN_KEY, "route_short_name", "service_date"]
    trips = scratch_table(
        active_trips(feed, day, route_types).select(*pattern_columns, "trip_id")
    )
    hop_columns = ["stop_sequence", *ENDPOINT_ID_COLUMNS, "departure_s", "run_s"]
    hops = trip_hops(feed.stop_times, trips, keep_last=True, packed=True).select(
        *pattern_columns, *hop_columns
    )
    hops = with_columns(hops, departure_s="INT(departure_s)", run_s="INT(run_s)")
    summary = sum_by_time_window(
        hops,
        trips,
        windows,
        [*pattern_columns, "stop_sequence", *ENDPOINT_ID_COLUMNS],
        nhops="1",
        timed_hops="IF(run_s >= 0, 1, 0)",
        run_s="IF(run_s >= 0, run_s, 0)",
    )
    summary, segments = materialize_calls_and_segments(
        feed, summary, in_order, ENDPOINT_ID_COLUMNS[0]
    )
    return segments, summary.filter("end_stop_id IS NOT NULL")


def with_segment_labels(segments: DataFrame) -> DataFrame:
    """Add `segment_id` and `segment_name`, for display only since a stop id may contain ` - `."""
    return with_columns(
        segments,
        segment_id=pair_label(*ENDPOINT_ID_COLUMNS),
        segment_name=pair_label(*ENDPOINT_NAME_COLUMNS),
    )


def select_representative_segments(
    segments: DataFrame, group_keys: Sequence[str] = STOP_PAIR_KEY
) -> DataFrame:
    """Keep one segment per date and directed stop pair, with the group size in `nsegments`.

    `group_keys` may include extra columns that are determined by these, such as partition keys.
    """
    sort_columns = ("shape_id", "stop_sequence", "route_id", "direction_id")
    value_columns = ("route_short_name", *ENDPOINT_NAME_COLUMNS, "geometry")
    stop_pairs = aggregate_by(
        segments,
        group_keys,
        chosen=min_row_by(sort_columns, value_columns),
        nsegments="count(*)",
    )
    return stop_pairs.select(
        *group_keys,
        *(f"chosen.{column}" for column in sort_columns + value_columns),
        "nsegments",
    )
