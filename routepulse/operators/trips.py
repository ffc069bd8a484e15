"""Select and count active trips, joined to their routes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.operators.services import (
    SERVICE_KEY,
    Dates,
    get_active_services,
    get_service_transitions,
    get_single_date,
)
from routepulse.relational import (
    with_columns,
    expand_range,
    deduplicate_by_key,
    lookup_join,
    over,
    running_sum,
    aggregate_by,
)
from routepulse.workspace import spread

# Bus route types: the basic GTFS code and the generic extended code.
BUS = (3, 700)
ALL_MODES = None

RouteTypes = Sequence[int] | None

TRIP_KEY = ("feed_id", "trip_id")
ROUTE_KEY = ("feed_id", "route_id")


def _route_type_predicate(route_types: Sequence[int]) -> str:
    return (
        " OR ".join(f"route_type <=> {int(route_type)}" for route_type in route_types)
        or "false"
    )


def filter_routes_by_type(
    routes: DataFrame, route_types: RouteTypes = BUS
) -> DataFrame:
    """Deduplicate routes by key, keeping the row that sorts first, then filter by route type."""
    unique_routes = deduplicate_by_key(
        routes.filter("route_id IS NOT NULL"),
        ROUTE_KEY,
        ["route_short_name", "route_type", "agency_id"],
    )
    if route_types is not ALL_MODES:
        unique_routes = unique_routes.filter(_route_type_predicate(route_types))
    return with_columns(unique_routes, is_bus=_route_type_predicate(BUS))


def get_trips_by_route_type(
    feed: Feed, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Return deduplicated trips on known routes of the given types, with their route columns."""
    unique_trips = deduplicate_by_key(
        feed.trips.filter("trip_id IS NOT NULL"),
        TRIP_KEY,
        ["route_id", "service_id", "shape_id", "direction_id"],
    )
    return lookup_join(
        unique_trips, filter_routes_by_type(feed.routes, route_types), ROUTE_KEY
    )


class Schedule:
    """The distinct trips active on any of the given dates, with support for per-date counts.

    Each trip has one service, so trip counts are additive across services. For multiple dates,
    counts are pre-aggregated per service and only then exploded by date, so stop times are never
    multiplied by the number of dates. Group by `day_key`, then pass the result to `by_date`.
    """

    def __init__(self, feed: Feed, dates: Dates, route_types: RouteTypes = ALL_MODES):
        self._services = get_active_services(feed, dates)
        self._one_day = get_single_date(dates)
        self.day_key = "service_date" if self._one_day else "service_id"
        self.trips = get_trips_by_route_type(feed, route_types).join(
            self._services, list(SERVICE_KEY), "semi"
        )
        if self._one_day:
            self.trips = with_columns(
                self.trips, service_date=f"DATE '{self._one_day}'"
            )

    def by_date(
        self, counts: DataFrame, partition_keys: Sequence[str] = (), **aggregations: str
    ) -> DataFrame:
        """Re-aggregate counts from `day_key` to `service_date` using the given `aggregations`.

        If `partition_keys` is given, counts are repartitioned by them before being exploded by date.
        """
        if self._one_day:
            return counts
        keys = [
            name for name in counts.columns if name not in (self.day_key, *aggregations)
        ]
        services = aggregate_by(
            self._services, SERVICE_KEY, dates="collect_list(service_date)"
        )
        # Force a sort-merge join: Spark's size estimate ignores the per-date fan-out of services,
        # so it would otherwise broadcast them.
        active_counts = counts.join(services.hint("merge"), list(SERVICE_KEY))
        active_counts = (
            spread(active_counts, *partition_keys) if partition_keys else active_counts
        )
        daily_counts = with_columns(active_counts, service_date="explode(dates)")
        return aggregate_by(daily_counts, [*keys, "service_date"], **aggregations)


def active_trips(
    feed: Feed, day: date, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Return the trips active on `day`, with their route's name, type, agency and `is_bus`."""
    return Schedule(feed, day, route_types).trips


def count_trips_per_service(feed: Feed) -> DataFrame:
    """Count trips (`ntrips`) per service and route, as a pre-aggregation for multi-date counts."""
    return aggregate_by(
        get_trips_by_route_type(feed),
        [*SERVICE_KEY, "route_id", "is_bus"],
        ntrips="count(*)",
    )


def daily_trip_counts(feed: Feed) -> DataFrame:
    """Count trips, bus trips and routes per feed and date, and flag each feed's busiest date.

    Ties go to the earliest date. Totals are computed only for dates on which they change from the
    previous week. The dates in between are expanded last, so an open-ended calendar costs no more
    than its output.
    """
    route_keys = [*ROUTE_KEY, "weekday"]
    weekday_keys = ["feed_id", "weekday"]
    route_deltas = aggregate_by(
        count_trips_per_service(feed).join(
            get_service_transitions(feed), list(SERVICE_KEY)
        ),
        [*route_keys, "is_bus", "day"],
        step="sum(switch * ntrips)",
    )
    feed_deltas = aggregate_by(
        with_columns(route_deltas, running=running_sum("step", route_keys, ["day"])),
        [*weekday_keys, "day"],
        ntrips="sum(step)",
        bus_trips="sum(IF(is_bus, step, 0))",
        nroutes="sum(INT(running > 0) - INT(running > step))",
    )
    metric_cols = ("ntrips", "bus_trips", "nroutes")
    periods = with_columns(
        feed_deltas,
        weeks=f"(lead(day) {over(weekday_keys, ['day'])} - day) DIV 7",
        **{
            metric: running_sum(metric, weekday_keys, ["day"]) for metric in metric_cols
        },
    )
    rank_expr = f"row_number() {over(['feed_id'], ['ntrips DESC', 'day'])}"
    ranked = with_columns(periods.filter("ntrips > 0"), rank=rank_expr)
    return expand_range(
        spread(ranked, "feed_id", "day"), "0", "weeks - 1", "week"
    ).selectExpr(
        "feed_id",
        "date_from_unix_date(INT(day + 7 * week)) AS service_date",
        *metric_cols,
        "rank = 1 AND week = 0 AS is_busiest",
    )
