"""Daily service aggregated by area: stations, grid cells, and the walking radius of each stop.

A trip that serves several stops in an area is counted once. Trips that serve the same stops are
pre-aggregated into weighted groups, so areas are joined to these few groups instead of every call.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.functions.clock import frequency
from routepulse.functions.expressions import join_distinct_names
from routepulse.operators.proximity import within_distance
from routepulse.operators.stop_frequency import get_countable_calls
from routepulse.operators.stops import (
    STOP_KEY,
    get_geolocated_stops,
    get_stop_parents,
    stop_points,
)
from routepulse.operators.trips import ALL_MODES, TRIP_KEY, RouteTypes, active_trips
from routepulse.relational import (
    with_columns,
    lookup_join,
    over,
    salted_many_to_many_join,
    aggregate_by,
)
from routepulse.workspace import materialize, spread

_MICRODEGREES_PER_DEGREE = 1_000_000
_SERVICE_AGGREGATES = {"ntrips": "sum(ntrips)", "frequency": frequency("sum(ntrips)")}


def _get_trip_group_stops(feed: Feed, day: date, route_types: RouteTypes) -> DataFrame:
    """Return one row per stop of each `trip_group`, with the group's `ntrips` and route name."""
    calls_df = get_countable_calls(
        feed.stop_times, active_trips(feed, day, route_types)
    )
    trips_df = aggregate_by(
        calls_df,
        [*TRIP_KEY, "route_short_name"],
        stops="sort_array(collect_set(stop_id))",
    )
    groups_df = aggregate_by(
        trips_df,
        ["feed_id", "route_short_name", "stops"],
        trip_group="min(trip_id)",
        ntrips="count(*)",
    )
    return with_columns(groups_df, stop_id="explode(stops)").drop("stops")


def _deduplicate_trips_per_area(
    group_stops_df: DataFrame, area_key: Sequence[str]
) -> DataFrame:
    """Keep each group's `ntrips` on one stop per area and set it to zero on the others."""
    row_number = (
        f"row_number() {over(['feed_id', 'trip_group', *area_key], ['stop_id'])}"
    )
    return with_columns(group_stops_df, ntrips=f"IF({row_number} = 1, ntrips, 0)")


def station_frequency(
    feed: Feed, day: date, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Aggregate service per station across platforms. A stop with no parent is its own station."""
    stations_df = get_stop_parents(feed.stops).selectExpr(
        *STOP_KEY, "coalesce(parent_id, stop_id) AS station_id"
    )
    group_stops_df = lookup_join(
        _get_trip_group_stops(feed, day, route_types), stations_df, STOP_KEY
    )
    station_key = ["feed_id", "station_id"]
    counts_df = aggregate_by(
        _deduplicate_trips_per_area(group_stops_df, ["station_id"]),
        station_key,
        nstops="count(DISTINCT stop_id)",
        **_SERVICE_AGGREGATES,
        lines=join_distinct_names("collect_set(route_short_name)"),
    )
    points_df = stop_points(feed.stops).withColumnRenamed("stop_id", "station_id")
    return counts_df.join(points_df, station_key).selectExpr(
        *station_key,
        "stop_name AS station_name",
        "nstops",
        *_SERVICE_AGGREGATES,
        "lines",
        "geometry",
    )


def grid_density(
    feed: Feed,
    day: date,
    cell_degrees: float = 0.01,
    route_types: RouteTypes = ALL_MODES,
) -> DataFrame:
    """Count feeds, stops and trips per grid cell, across all feeds."""

    def cell_index_expr(degrees: str) -> str:
        # Round to microdegrees so floating-point error can't shift a stop on a cell boundary.
        microdegrees = f"round({degrees} * {_MICRODEGREES_PER_DEGREE})"
        return f"CAST(floor({microdegrees} / {round(cell_degrees * _MICRODEGREES_PER_DEGREE)}) AS INT)"

    cells_df = get_geolocated_stops(feed.stops).selectExpr(
        *STOP_KEY,
        f"{cell_index_expr('geometry.lon')} AS cell_x",
        f"{cell_index_expr('geometry.lat')} AS cell_y",
    )
    group_stops_df = lookup_join(
        _get_trip_group_stops(feed, day, route_types), cells_df, STOP_KEY
    )
    return aggregate_by(
        _deduplicate_trips_per_area(group_stops_df, ["cell_x", "cell_y"]),
        ["cell_x", "cell_y"],
        nfeeds="count(DISTINCT feed_id)",
        nstops="count(DISTINCT feed_id, stop_id)",
        **_SERVICE_AGGREGATES,
    )


def walkable_frequency(
    feed: Feed, day: date, radius_m: float = 400, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Count served stops, feeds and trips within `radius_m` of each served stop, across feeds."""
    points_df = get_geolocated_stops(feed.stops).toDF(*STOP_KEY, "other")
    group_stops_df = materialize(
        lookup_join(_get_trip_group_stops(feed, day, route_types), points_df, STOP_KEY)
    )
    stops_df = materialize(group_stops_df.select(*STOP_KEY, "other").distinct())
    locations_df = stops_df.select("other").distinct()
    neighbours_df = within_distance(
        spread(locations_df.toDF("point"), "point"), locations_df, radius_m
    )

    # Each location contributes one stop-count row per feed and its trip-group rows to the join.
    stop_counts_df = aggregate_by(stops_df, ["feed_id", "other"], nstops="count(*)")
    reachable_df = aggregate_by(
        salted_many_to_many_join(
            neighbours_df,
            group_stops_df.unionByName(stop_counts_df, allowMissingColumns=True),
            ["other"],
        ),
        ["point", "feed_id", "trip_group", "ntrips"],
        nstops="sum(nstops)",
    )
    totals_df = aggregate_by(
        reachable_df,
        ["point"],
        nstops="sum(nstops)",
        nfeeds="count(DISTINCT feed_id)",
        **_SERVICE_AGGREGATES,
    )
    return (
        stops_df.withColumnRenamed("other", "point")
        .join(totals_df, "point")
        .drop("point")
    )
