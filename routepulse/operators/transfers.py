"""Transfer wait times between arrivals and nearby departures on other routes.

Implemented as an as-of join. Each stop location (`spot`) gets a departure board with one entry per
departure second, and is joined to all boards within walking distance. A window in descending time
order then gives each arrival its earliest reachable departure, and the earliest on any other
route. Times are shuffled as arrays and only exploded in the task that compares them.
"""

from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.operators.calls import partition_by_route, trip_hops
from routepulse.operators.proximity import walking_network
from routepulse.operators.stops import STOP_KEY, get_geolocated_stops
from routepulse.operators.trips import ROUTE_KEY, TRIP_KEY, active_trips
from routepulse.relational import with_columns, lookup_join, over, aggregate_by
from routepulse.workspace import scratch_table, spread

# Skew threshold: locations with more arrivals and departures than this are salted across tasks.
SPOT_EVENTS = 500_000

_ROUTE_STOP_KEY = (*STOP_KEY, "route_id", "direction_id")
_PARTITION_KEY = ("spot", "part")
# Sentinel for a second in which several routes depart, making it a valid transfer from any route.
_MULTIPLE_ROUTES = -1


def _build_timetables(feed: Feed, day: date) -> DataFrame:
    """Collect `departures` and `arrivals` (in seconds) per `_ROUTE_STOP_KEY`.

    `nhops` holds the count for each arrival time. `route` is a surrogate key, unique across feeds.
    """
    trips = scratch_table(
        active_trips(feed, day).select(*TRIP_KEY, "route_id", "direction_id")
    )
    stop_events = partition_by_route(
        trip_hops(feed.stop_times, trips), trips
    ).selectExpr(
        "*",
        """stack(2, true, end_stop_id, INT(arrival_s), false, start_stop_id, INT(departure_s))
            AS (arrives, stop_id, second)""",
    )
    events_by_second = aggregate_by(
        stop_events.filter("second IS NOT NULL"),
        [*_ROUTE_STOP_KEY, "second"],
        nhops="count_if(arrives)",
        leaves="bool_or(NOT arrives)",
    )
    timetables = aggregate_by(
        events_by_second,
        _ROUTE_STOP_KEY,
        arriving="sort_array(collect_list(IF(nhops > 0, struct(second, nhops), NULL)))",
        departures="sort_array(collect_list(IF(leaves, second, NULL)))",
    ).selectExpr(
        *_ROUTE_STOP_KEY, "arriving.second AS arrivals", "arriving.nhops", "departures"
    )
    routes = with_columns(
        trips.select(*ROUTE_KEY).distinct(), route="monotonically_increasing_id()"
    )
    return scratch_table(lookup_join(timetables, scratch_table(routes), ROUTE_KEY))


def _build_departure_boards(timetables: DataFrame) -> DataFrame:
    """Build parallel arrays of departure `seconds` and `routes` per location, keyed by `goal`."""
    departures = aggregate_by(
        timetables.selectExpr("spot", "route", "explode(departures) AS second"),
        ["spot", "second"],
        route=f"IF(min(route) = max(route), min(route), {_MULTIPLE_ROUTES})",
    )
    boards = aggregate_by(
        departures, ["spot"], board="sort_array(collect_list(struct(route, second)))"
    )
    return boards.selectExpr(
        "spot AS goal", "board.second AS seconds", "board.route AS routes"
    )


def _build_transfer_events(timetables: DataFrame, paths: DataFrame) -> DataFrame:
    """Union each location's arrivals with the departures within walking distance.

    For a departure, `ready_s` is the latest time a passenger can start walking and still catch it.
    """
    num_salts_expr = f"ceil(sum(size(arrivals) + size(departures)) / {SPOT_EVENTS})"
    skewed_spots = scratch_table(
        aggregate_by(timetables, ["spot"], parts=num_salts_expr).filter("parts > 1")
    )
    boards = _build_departure_boards(
        spread(timetables, "spot") if skewed_spots.isEmpty() else timetables
    )
    departures = paths.join(boards.hint("merge"), "goal").join(
        skewed_spots, "spot", "left"
    )
    departures = departures.selectExpr(
        *("spot", "seconds", "routes", "walk_s", "array() AS nhops"),
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS part",
    )
    route_stop_expr = f"struct({', '.join(_ROUTE_STOP_KEY)})"
    arrivals = timetables.join(skewed_spots, "spot", "left").selectExpr(
        *(
            "spot",
            "arrivals AS seconds",
            "0L AS walk_s",
            "nhops",
            f"{route_stop_expr} AS line",
        ),
        "array_repeat(route, size(arrivals)) AS routes",
        f"pmod(xxhash64({route_stop_expr}), coalesce(parts, 1)) AS part",
    )
    events = spread(
        arrivals.unionByName(departures, allowMissingColumns=True), *_PARTITION_KEY
    )
    explode_expr = (
        "inline(arrays_zip(seconds, routes, nhops)) AS (second, route, nhops)"
    )
    return events.selectExpr(
        *_PARTITION_KEY, "line", "walk_s", explode_expr
    ).selectExpr(
        *(*_PARTITION_KEY, "line", "second", "route", "nhops"),
        "line IS NOT NULL AS arrives",
        "second - walk_s AS ready_s",
    )


def _match_connections(events: DataFrame) -> DataFrame:
    """Return the arrivals with their `wait_s`, which is null if there is no connection."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    later_window = over(_PARTITION_KEY, ["ready_s DESC", "arrives"], frame)
    with_next = with_columns(
        events, next=f"min(IF(arrives, NULL, struct(second, route))) {later_window}"
    )
    # When a departure and the running earliest differ in route, the later one may be the runner-up.
    runner_up_expr = (
        "IF(NOT arrives AND route <> next.route, greatest(second, next.second), NULL)"
    )
    arrivals = with_columns(
        with_next, other_s=f"min({runner_up_expr}) {later_window}"
    ).filter("arrives")
    return with_columns(
        arrivals, wait_s="BIGINT(IF(next.route = route, other_s, next.second) - second)"
    )


def transfer_waits(feed: Feed, day: date, radius_m: float = 400) -> DataFrame:
    """Compute arrival counts, connection counts and wait statistics per stop, route and direction.

    A connection is the earliest departure of another route, in any feed, that can be reached on
    foot within `radius_m`. The wait has no upper limit and includes the walking time.
    """
    timetables = _build_timetables(feed, day)
    served_stops = get_geolocated_stops(feed.stops).join(
        timetables.select(*STOP_KEY).distinct(), list(STOP_KEY), "semi"
    )
    stops, paths = walking_network(served_stops, radius_m)
    located_timetables = scratch_table(
        lookup_join(timetables, stops.drop("geometry"), STOP_KEY)
    )
    connected_count_expr = "sum(IF(wait_s IS NULL, 0, nhops))"
    waits = aggregate_by(
        _match_connections(_build_transfer_events(located_timetables, paths)),
        [*_PARTITION_KEY, "line"],
        narrivals="sum(nhops)",
        nconnected=connected_count_expr,
        min_wait_s="min(wait_s)",
        mean_wait_s=f"try_divide(sum(wait_s * nhops), {connected_count_expr})",
        max_wait_s="max(wait_s)",
    )
    return waits.select("line.*", *waits.drop(*_PARTITION_KEY, "line").columns)
