"""Route-level service metrics: frequency, variants, departure gaps and peak vehicle counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.functions.clock import frequency, headway, hour_of_day
from routepulse.operators.calls import CALL_ORDER, get_trip_calls
from routepulse.operators.shapes import (
    SHAPE_KEY,
    find_drawable_shapes,
    shape_lines,
    filter_used_shapes,
)
from routepulse.operators.trips import (
    ALL_MODES,
    BUS,
    ROUTE_KEY,
    RouteTypes,
    active_trips,
)
from routepulse.operators.windows import WHOLE_DAY, Windows
from routepulse.relational import with_columns, over, running_sum, aggregate_by
from routepulse.workspace import scratch_table

DIRECTION_KEY = (*ROUTE_KEY, "direction_id")

_ROUTE_STOP_KEY = (*DIRECTION_KEY, "stop_id")


def route_frequency(
    feed: Feed,
    day: date,
    windows: Windows = WHOLE_DAY,
    route_types: RouteTypes = ALL_MODES,
) -> DataFrame:
    """Compute trip count, headway and frequency per route, direction and time window.

    Trips are assigned to windows by their first departure.
    """
    first_departures = aggregate_by(
        get_trip_calls(feed.stop_times, active_trips(feed, day, route_types)),
        [*DIRECTION_KEY, "route_short_name", "trip_id"],
        departure_s="min(departure_s)",
    )
    trip_counts = aggregate_by(
        windows.assign(first_departures),
        [*DIRECTION_KEY, "route_short_name", *windows.keys],
        ntrips="count(*)",
    )
    return windows.describe(trip_counts).selectExpr(
        *DIRECTION_KEY,
        *windows.keys,
        "window",
        "route_short_name",
        "ntrips",
        f"{headway('ntrips', 'window_s')} AS headway",
        f"{frequency('ntrips', 'window_s')} AS frequency",
    )


def route_lines(
    feed: Feed, day: date, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Return each route and direction with its total trips and most used drawable shape."""
    group_keys = [*DIRECTION_KEY, "service_date", "route_short_name", "route_type"]
    trips_per_shape = aggregate_by(
        active_trips(feed, day, route_types), [*group_keys, "shape_id"], runs="count(*)"
    )
    drawable_shapes = with_columns(find_drawable_shapes(feed.shapes), drawable="true")
    top_shapes = aggregate_by(
        trips_per_shape.join(drawable_shapes, list(SHAPE_KEY), "left"),
        group_keys,
        ntrips="sum(runs)",
        shape_id="min(IF(drawable, struct(-runs, shape_id), NULL)).shape_id",
    )
    top_shapes = scratch_table(top_shapes)
    return top_shapes.join(
        shape_lines(filter_used_shapes(feed.shapes, top_shapes)), list(SHAPE_KEY)
    ).selectExpr(
        *group_keys,
        "shape_id",
        "ntrips",
        f"{headway('ntrips')} AS headway",
        f"{frequency('ntrips')} AS frequency",
        "geometry",
    )


def find_route_variants(
    feed: Feed, day: date, route_types: RouteTypes = ALL_MODES
) -> DataFrame:
    """Return the distinct `stop_ids` sequences per route and direction, ranked by trip count."""
    calls = get_trip_calls(
        feed.stop_times.filter("stop_sequence IS NOT NULL"),
        active_trips(feed, day, route_types),
    )
    stop_lists = aggregate_by(
        calls,
        [*DIRECTION_KEY, "trip_id"],
        stop_ids=f"sort_array(collect_set(struct({', '.join(CALL_ORDER)}))).stop_id",
    )
    variants = aggregate_by(
        stop_lists,
        [*DIRECTION_KEY, "stop_ids"],
        ntrips="count(*)",
        first_trip_id="min(trip_id)",
    )
    return variants.selectExpr(
        *DIRECTION_KEY,
        f"row_number() {over(DIRECTION_KEY, ['ntrips DESC', 'first_trip_id'])} AS variant_no",
        "stop_ids",
        "ntrips",
        "first_trip_id",
    )


def compute_departure_gaps(
    feed: Feed, day: date, route_types: RouteTypes = BUS
) -> DataFrame:
    """Return distinct departures per route, direction and stop, with `gap_s` to the next one.

    Deduplication limits each window partition to one row per second, even at busy stops.
    """
    calls = get_trip_calls(feed.stop_times, active_trips(feed, day, route_types))
    departures = calls.select(*_ROUTE_STOP_KEY, "departure_s").distinct()
    next_departure = f"lead(departure_s) {over(_ROUTE_STOP_KEY, ['departure_s'])}"
    return with_columns(departures, gap_s=f"{next_departure} - departure_s").filter(
        "departure_s IS NOT NULL"
    )


def compute_gap_statistics(gaps: DataFrame) -> DataFrame:
    """Compute first and last departure, gap statistics and mean wait assuming random arrivals."""
    return aggregate_by(
        gaps,
        _ROUTE_STOP_KEY,
        ndepartures="count(*)",
        first_s="min(departure_s)",
        last_s="max(departure_s)",
        min_gap_s="min(gap_s)",
        max_gap_s="max(gap_s)",
        mean_gap_s="avg(gap_s)",
        mean_wait_s="sum(gap_s * gap_s) / (2 * sum(gap_s))",
    )


def estimate_gap_quantiles(
    gaps: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate gap percentiles per feed and hour using quantile sketches merged across tasks."""
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    hourly_quantiles = aggregate_by(
        with_columns(gaps.filter("gap_s IS NOT NULL"), hour=hour_of_day("departure_s")),
        ["feed_id", "hour"],
        ngaps="count(*)",
        found=f"percentile_approx(gap_s, array({probabilities}))",
    )
    percentile_columns = (
        f"found[{i}] AS p{percentile}_s" for i, percentile in enumerate(percentiles)
    )
    return hourly_quantiles.selectExpr("feed_id", "hour", "ngaps", *percentile_columns)


def peak_vehicles(feed: Feed, day: date, route_types: RouteTypes = BUS) -> DataFrame:
    """Count peak concurrent trips per route and per feed. Feed totals have a null `route_id`.

    Start and end events are pre-aggregated per second, which keeps the running sum's window
    partition small even for a whole feed.
    """
    trip_intervals = aggregate_by(
        get_trip_calls(feed.stop_times, active_trips(feed, day, route_types)),
        [*ROUTE_KEY, "trip_id"],
        start_s="min(departure_s)",
        end_s="max(arrival_s)",
    ).filter("end_s > start_s")
    events = with_columns(
        trip_intervals, route_id="explode(array(route_id, NULL))"
    ).selectExpr(*ROUTE_KEY, "stack(2, start_s, 1, end_s, -1) AS (second, change)")
    deltas_per_second = aggregate_by(
        events,
        [*ROUTE_KEY, "second"],
        change="sum(change)",
        starts="count_if(change > 0)",
    )
    return aggregate_by(
        with_columns(
            deltas_per_second, under_way=running_sum("change", ROUTE_KEY, ["second"])
        ),
        ROUTE_KEY,
        ntrips="sum(starts)",
        service_s="-sum(change * second)",
        peak="max(under_way)",
        peak_s="min(struct(-under_way, second)).second",
    )
