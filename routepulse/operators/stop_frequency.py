"""Stop-level service frequency metrics.

All metrics count distinct trips on named routes, so a loop trip that visits a stop twice counts
once. Calls are deduplicated per trip first, so the task for a busy stop receives only a few partial
counts.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.functions.clock import frequency, headway
from routepulse.functions.expressions import join_distinct_names
from routepulse.operators.calls import partition_by_route, get_trip_calls
from routepulse.operators.services import Dates
from routepulse.operators.stops import STOP_KEY, filter_to_known_stops, stop_points
from routepulse.operators.trips import (
    ALL_MODES,
    BUS,
    RouteTypes,
    Schedule,
    active_trips,
)
from routepulse.operators.windows import HOURLY, WHOLE_DAY, Windows
from routepulse.relational import with_columns, over, aggregate_by
from routepulse.workspace import scratch_table, spread, estimate_partition_count


def get_countable_calls(
    stop_times: DataFrame, trips: DataFrame, windows: Windows = WHOLE_DAY
) -> DataFrame:
    """Return calls on named routes departing in a window, keeping duplicates. Supports streaming."""
    return windows.assign(
        get_trip_calls(stop_times, trips.filter("route_short_name IS NOT NULL"))
    )


def count_stop_route_trips(
    feed: Feed,
    dates: Dates,
    windows: Windows = WHOLE_DAY,
    route_types: RouteTypes = BUS,
) -> DataFrame:
    """Count trips per stop, date, window and route name. Routes that share a name are combined."""
    schedule = Schedule(feed, dates, route_types)
    if windows.set_keys:
        # Each call is replicated once per window set, so shuffle before that fan-out.
        named_route_trips = scratch_table(
            schedule.trips.filter("route_short_name IS NOT NULL")
        )
        partition_keys = ["feed_id", "route_short_name"]
        calls = partition_by_route(
            get_trip_calls(feed.stop_times, named_route_trips),
            named_route_trips,
            partition_keys,
            windows.nsets,
        )
        calls = windows.assign(calls)
    else:
        calls = get_countable_calls(feed.stop_times, schedule.trips, windows)
    trip_counts = aggregate_by(
        calls,
        [*STOP_KEY, schedule.day_key, *windows.keys, "route_short_name"],
        ntrips="count(DISTINCT trip_id)",
    )
    return schedule.by_date(trip_counts, ntrips="sum(ntrips)")


def count_stop_trips(
    route_trips: DataFrame, windows: Windows = WHOLE_DAY, width: int | None = None
) -> DataFrame:
    """Count trips per stop, date and window, with the `lines` that serve the stop in any window."""
    stop_day_key = [*STOP_KEY, "service_date"]
    trip_counts = aggregate_by(
        (
            route_trips
            if windows.is_single
            else spread(route_trips, *STOP_KEY, width=width)
        ),
        [*stop_day_key, *windows.keys],
        ntrips="sum(ntrips)",
        lines="collect_set(route_short_name)",
    )
    if windows.is_single:
        return with_columns(trip_counts, lines=join_distinct_names("lines"))
    daily_lines = f"collect_list(lines) {over([*stop_day_key, *windows.set_keys])}"
    return with_columns(
        trip_counts,
        lines=join_distinct_names(f"array_distinct(flatten({daily_lines}))"),
    )


def stop_frequency(
    feed: Feed,
    dates: Dates,
    windows: Windows = WHOLE_DAY,
    route_types: RouteTypes = BUS,
) -> DataFrame:
    """Build a point layer of `lines`, `ntrips`, `headway` and `frequency` per stop, date and window.

    Unknown stops and windows without service are omitted.
    """
    return compute_frequency_at_stops(
        count_stop_route_trips(feed, dates, windows, route_types), feed.stops, windows
    )


def compute_frequency_at_stops(
    route_trips: DataFrame, stops: DataFrame, windows: Windows
) -> DataFrame:
    """Compute `stop_frequency` from trip counts pre-aggregated by stop, window and route."""
    estimated_rows = 0 if windows.is_single else stops.count() * windows.nwindows
    return (
        windows.describe(
            count_stop_trips(
                route_trips,
                windows,
                estimate_partition_count(stops.sparkSession, estimated_rows),
            )
        )
        .join(stop_points(stops), list(STOP_KEY))
        .selectExpr(
            "feed_id",
            "service_date",
            *windows.keys,
            "stop_id",
            "window",
            "lines",
            "ntrips",
            f"{headway('ntrips', 'window_s')} AS headway",
            f"{frequency('ntrips', 'window_s')} AS frequency",
            "stop_name",
            "geometry",
        )
    )


def max_stop_trips(frequencies: DataFrame) -> DataFrame:
    """Return each feed's maximum `ntrips`, the number of tied rows and the lowest-id tied stop."""
    trip_count_histogram = aggregate_by(
        frequencies,
        ["feed_id", "ntrips"],
        nstops="count(*)",
        stop="min(struct(stop_id, stop_name))",
    )
    max_per_feed = aggregate_by(
        trip_count_histogram, ["feed_id"], top="max(struct(ntrips, nstops, stop))"
    )
    return max_per_feed.selectExpr(
        "feed_id", "top.ntrips AS max_ntrips", "top.nstops", "top.stop.*"
    )


def busiest_stops(
    frequencies: DataFrame, group_keys: Sequence[str], top_n: int
) -> DataFrame:
    """Return the `top_n` stops per group, with their rank (`place`) and `share` of its trips."""
    # Spark applies the top-N limit within each task before the shuffle.
    ranked = with_columns(
        frequencies,
        place=f"row_number() {over(group_keys, ['ntrips DESC', 'stop_id'])}",
    )
    totals = aggregate_by(frequencies, group_keys, all_trips="sum(ntrips)")
    top_stops = ranked.filter(f"place <= {int(top_n)}").join(totals, list(group_keys))
    return with_columns(top_stops, share="ntrips / all_trips").drop("all_trips")


def build_hourly_profile(
    feed: Feed, day: date, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Return each served stop's 24 `trips_by_hour` counts, earliest peak hour and hours served."""
    calls = get_countable_calls(
        feed.stop_times, active_trips(feed, day, route_types), HOURLY
    )
    hourly_count_exprs = ", ".join(
        f"count_if(window_idx = {hour})" for hour in range(24)
    )
    profiles = aggregate_by(
        calls.select(*STOP_KEY, "window_idx", "trip_id").distinct(),
        STOP_KEY,
        trips_by_hour=f"array({hourly_count_exprs})",
    )
    return with_columns(
        filter_to_known_stops(profiles, feed.stops, "stop_id"),
        peak_hour="CAST(array_position(trips_by_hour, array_max(trips_by_hour)) - 1 AS INT)",
        peak_trips="array_max(trips_by_hour)",
        hours_served="size(array_remove(trips_by_hour, 0L))",
    )


def compute_bus_coverage(feed: Feed, day: date) -> DataFrame:
    """Return bus trips, total trips and a `coverage` category per stop, including unserved stops."""
    calls = get_countable_calls(feed.stop_times, active_trips(feed, day))
    trip_counts = aggregate_by(
        calls.select(*STOP_KEY, "trip_id", "is_bus").distinct(),
        STOP_KEY,
        bus_trips="count_if(is_bus)",
        all_trips="count(*)",
    )
    stops = feed.stops.select(*STOP_KEY).dropna().distinct()
    return with_columns(
        stops.join(trip_counts, list(STOP_KEY), "left").fillna(
            0, ["bus_trips", "all_trips"]
        ),
        bus_share="try_divide(bus_trips, all_trips)",
        coverage="""CASE WHEN all_trips = 0 THEN 'none' WHEN bus_trips = 0 THEN 'no_bus'
            WHEN bus_trips = all_trips THEN 'bus_only' ELSE 'mixed' END""",
    )


def weekday_weekend_service(
    feed: Feed, day: date, route_types: RouteTypes = BUS
) -> DataFrame:
    """Compare each stop's trips on the Monday of `day`'s week with the preceding weekend."""
    monday = day - timedelta(days=day.weekday())
    dates_by_name = {
        "saturday": monday - timedelta(2),
        "sunday": monday - timedelta(1),
        "monday": monday,
    }
    is_monday = f"service_date = DATE '{monday}'"
    trip_counts = aggregate_by(
        count_stop_route_trips(
            feed, list(dates_by_name.values()), route_types=route_types
        ),
        STOP_KEY,
        **{
            f"{day_name}_trips": f"sum(IF(service_date = DATE '{service_date}', ntrips, 0))"
            for day_name, service_date in dates_by_name.items()
        },
        weekday_lines=f"collect_set(IF({is_monday}, route_short_name, NULL))",
        weekend_lines=f"collect_set(IF({is_monday}, NULL, route_short_name))",
    )
    return filter_to_known_stops(trip_counts, feed.stops, "stop_id").selectExpr(
        *STOP_KEY,
        *(f"{day_name}_trips" for day_name in dates_by_name),
        "try_divide(saturday_trips + sunday_trips, 2 * monday_trips) AS weekend_ratio",
        "sort_array(array_except(weekday_lines, weekend_lines)) AS weekday_only_lines",
    )
