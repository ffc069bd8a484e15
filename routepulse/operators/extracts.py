"""Filter feeds to a single service day and estimate network size."""

from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.operators.calls import stop_events, get_trip_calls
from routepulse.operators.services import Dates
from routepulse.operators.shapes import shape_lines, filter_used_shapes
from routepulse.operators.stops import STOP_KEY, stop_points
from routepulse.operators.trips import (
    BUS,
    ROUTE_KEY,
    TRIP_KEY,
    RouteTypes,
    Schedule,
    active_trips,
)
from routepulse.relational import with_columns, aggregate_by
from routepulse.workspace import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8%, and small sets are counted almost exactly.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {
    "trips": "trip_id",
    "stops": "stop_id",
    "route_stops": "route_id, stop_id",
}


def extract_service_day(
    feed: Feed, day: date, route_types: RouteTypes = BUS
) -> dict[str, DataFrame]:
    """Return the deduplicated routes, trips, calls, stops and shape lines in service on `day`."""
    trips = materialize(active_trips(feed, day, route_types))
    used_stops = (
        get_trip_calls(feed.stop_times, trips.select(*TRIP_KEY))
        .select(*STOP_KEY)
        .distinct()
    )
    return {
        "routes": trips.select(
            *ROUTE_KEY, "route_short_name", "route_type", "agency_id"
        ).distinct(),
        "trips": trips.select(
            *TRIP_KEY, "route_id", "service_id", "shape_id", "direction_id"
        ),
        "calls": stop_events(feed.stop_times, trips.select(*TRIP_KEY)),
        "stops": stop_points(feed.stops).join(used_stops, list(STOP_KEY), "semi"),
        "shapes": shape_lines(filter_used_shapes(feed.shapes, trips)),
    }


def approx_network_size(feed: Feed, dates: Dates) -> DataFrame:
    """Estimate distinct trips, stops and route stops per feed, for each date and across all dates.

    HyperLogLog sketches are built from the calls once per service, then merged to get the daily
    and total counts. The total row has a null `service_date`.
    """
    schedule = Schedule(feed, dates)
    sketches = aggregate_by(
        get_trip_calls(feed.stop_times, schedule.trips),
        ["feed_id", schedule.day_key],
        **{
            name: f"hll_sketch_agg(xxhash64({columns}), {_SKETCH_BITS})"
            for name, columns in _SKETCH_COLUMNS.items()
        },
    )
    daily_sketches = schedule.by_date(
        sketches, **{name: f"hll_union_agg({name})" for name in _SKETCH_COLUMNS}
    )
    return aggregate_by(
        with_columns(daily_sketches, service_date="explode(array(service_date, NULL))"),
        ["feed_id", "service_date"],
        **{
            f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in _SKETCH_COLUMNS
        },
    )
