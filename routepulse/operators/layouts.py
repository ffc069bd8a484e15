"""Output schemas of the published map layers, and the functions that build each layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.operators.calls import stop_events, with_estimated_times
from routepulse.operators.lengths import with_length
from routepulse.operators.patterns import PATTERN_CALL_COLUMNS
from routepulse.operators.segment_frequency import counts_on_segments, segment_frequency
from routepulse.operators.segments import (
    PathCutter,
    build_indexed_segments,
    explode_service_dates,
    route_segments,
    with_segment_labels,
)
from routepulse.operators.services import Dates
from routepulse.operators.stop_frequency import (
    compute_frequency_at_stops,
    stop_frequency,
)
from routepulse.operators.trips import ALL_MODES, BUS, TRIP_KEY, active_trips
from routepulse.operators.windows import WHOLE_DAY, Cutoffs
from routepulse.relational import with_columns, over, aggregate_by
from routepulse.workspace import materialize

DAY_LAYERS = (
    "bus_stop_frequency",
    "all_stop_frequency",
    "route_segments",
    "segment_frequency",
)

BUS_STOP_LAYER = (
    "stop_id",
    "window",
    "lines AS BusNum",
    "ntrips",
    "headway",
    "frequency",
    "stop_name",
    "geometry",
)

ALL_STOP_LAYER = (
    "stop_id",
    "window",
    "lines AS service_Names",
    "ntrips",
    "headway AS Headway",
    "frequency",
    "stop_name",
    "geometry",
)

SEGMENT_LAYER = (
    "shape_id",
    "route_id",
    "route_short_name AS Bus_Num",
    "direction_id AS dir",
    "stop_sequence AS seq",
    "segment_name AS seg_nm",
    "start_stop_name AS start_nm",
    "end_stop_name AS end_nm",
    "segment_id AS seg_id",
    "start_stop_id AS start_id",
    "end_stop_id AS end_id",
    "geometry",
)

SEGMENT_LENGTH_LAYER = (*SEGMENT_LAYER, "epsg", "distance_m")

SEGMENT_FREQUENCY_LAYER = (
    "route_id",
    "route_short_name",
    "direction_id",
    "segment_name",
    "start_stop_name",
    "end_stop_name",
    "window",
    "frequency",
    "ntrips",
    "start_stop_id",
    "end_stop_id",
    "segment_id",
    "geometry",
)


def select_layer_columns(
    df: DataFrame, layer_columns: Sequence[str], keys: Sequence[str] = ("service_date",)
) -> DataFrame:
    """Select `feed_id`, the given keys and the layer's columns, in that order."""
    return df.selectExpr("feed_id", *keys, *layer_columns)


def bus_stop_layer(feed: Feed, dates: Dates, windows: Cutoffs = WHOLE_DAY) -> DataFrame:
    """Return bus lines, trip count, headway and vehicles per hour for each stop."""
    return select_layer_columns(stop_frequency(feed, dates, windows), BUS_STOP_LAYER)


def filled_stop_layer(feed: Feed, day: date, windows: Cutoffs = WHOLE_DAY) -> DataFrame:
    """Build the bus stop layer, using estimated times for calls with no scheduled time."""
    bus_trips = active_trips(feed, day, BUS).select(*TRIP_KEY)
    imputed_feed = feed.replacing(
        stop_times=with_estimated_times(feed.stop_times, bus_trips)
    )
    return bus_stop_layer(imputed_feed, day, windows)


def all_stop_layer(feed: Feed, dates: Dates, windows: Cutoffs = WHOLE_DAY) -> DataFrame:
    """Return lines, trip count, headway and vehicles per hour for each stop, across all modes."""
    frequencies = stop_frequency(feed, dates, windows, ALL_MODES)
    return select_layer_columns(frequencies, ALL_STOP_LAYER)


def segment_layer(feed: Feed, dates: Dates, in_order: bool = False) -> DataFrame:
    """Split the shapes of all active bus routes into stop-to-stop segments."""
    segments = route_segments(feed, dates, in_order=in_order)
    return select_layer_columns(with_segment_labels(segments), SEGMENT_LAYER)


def indexed_segment_layer(feed: Feed, dates: Dates, piece_points: int) -> DataFrame:
    """Build `segment_layer` from shape pieces, for shapes too large to fit in one row."""
    segments = build_indexed_segments(feed, dates, piece_points=piece_points)
    return select_layer_columns(with_segment_labels(segments), SEGMENT_LAYER)


def segment_length_layer(feed: Feed, dates: Dates) -> DataFrame:
    """Return the stop-to-stop segments with their length in metres."""
    measured_segments = with_length(route_segments(feed, dates))
    return select_layer_columns(
        with_segment_labels(measured_segments), SEGMENT_LENGTH_LAYER
    )


def segment_frequency_layer(
    feed: Feed, dates: Dates, windows: Cutoffs = WHOLE_DAY
) -> DataFrame:
    """Return bus trips and vehicles per hour for each segment, per route and across all routes."""
    return select_layer_columns(
        segment_frequency(feed, dates, windows), SEGMENT_FREQUENCY_LAYER
    )


def build_day_layers(
    feed: Feed, day: date, windows: Cutoffs = WHOLE_DAY
) -> dict[str, DataFrame]:
    """Return the `DAY_LAYERS` keyed by name, scanning calls and segmenting shapes only once."""
    calls = windows.assign(
        stop_events(feed.stop_times, active_trips(feed, day)), keep_outside=True
    )
    visit_number = (
        f"row_number() {over([*TRIP_KEY, 'stop_id', *windows.keys], ['stop_sequence'])}"
    )
    counts = aggregate_by(
        with_columns(calls, visit=visit_number),
        [*PATTERN_CALL_COLUMNS, "is_bus", "service_date", *windows.keys],
        ncalls="count(*)",
        ntrips="count_if(visit = 1)",
    )
    counts = materialize(counts)
    valid_counts = counts.filter(
        "route_short_name IS NOT NULL AND window_idx IS NOT NULL"
    )
    segments = materialize(
        explode_service_dates(PathCutter(feed).cut(counts.filter("is_bus")))
    )
    segment_counts = counts_on_segments(counts.filter("is_bus"), segments, windows)
    layers = (
        (
            compute_frequency_at_stops(
                valid_counts.filter("is_bus"), feed.stops, windows
            ),
            BUS_STOP_LAYER,
        ),
        (compute_frequency_at_stops(valid_counts, feed.stops, windows), ALL_STOP_LAYER),
        (with_segment_labels(segments), SEGMENT_LAYER),
        (segment_counts.layer(), SEGMENT_FREQUENCY_LAYER),
    )
    return {
        name: select_layer_columns(*layer) for name, layer in zip(DAY_LAYERS, layers)
    }
