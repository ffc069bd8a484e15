"""Chain a day's trips into vehicle duties that minimize the fleet size.

Deadheading (driving empty) is not allowed, so each station can be solved independently, and every
trip that reuses a waiting vehicle reduces the fleet by one. Dispatching vehicles in LIFO order
makes pairing arrivals with departures a bracket-matching problem, which a running total and a
window function solve without iteration.
"""

from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.operators.calls import stop_events
from routepulse.operators.stops import get_stop_parents
from routepulse.operators.trips import BUS, TRIP_KEY, RouteTypes, active_trips
from routepulse.relational import (
    with_columns,
    materialize_range_partitions,
    lookup_join,
    over,
    with_running_total,
    aggregate_by,
)
from routepulse.workspace import scratch_table


def trip_spans(feed: Feed, day: date, route_types: RouteTypes = BUS) -> DataFrame:
    """Return each trip's start and end station and time in seconds.

    Only trips with at least two sequenced calls and a positive duration are included.
    """
    call_struct = "IF(stop_sequence IS NULL, NULL, struct(stop_sequence, stop_id))"
    spans = aggregate_by(
        stop_events(
            feed.stop_times, active_trips(feed, day, route_types).select(*TRIP_KEY)
        ),
        TRIP_KEY,
        start_station=f"min({call_struct}).stop_id",
        end_station=f"max({call_struct}).stop_id",
        start_s="min(departure_s)",
        end_s="max(arrival_s)",
        ncalls="count(stop_sequence)",
    )
    spans = spans.filter("end_s > start_s AND ncalls >= 2").drop("ncalls")
    parents = scratch_table(
        get_stop_parents(feed.stops).filter("parent_id IS NOT NULL")
    )
    for column in ("start_station", "end_station"):
        with_parent = lookup_join(
            spans,
            parents.withColumnRenamed("stop_id", column),
            ["feed_id", column],
            "left",
        )
        spans = with_columns(
            with_parent, **{column: f"coalesce(parent_id, {column})"}
        ).select(*spans.columns)
    return spans


def _find_predecessors(spans: DataFrame) -> DataFrame:
    """Return each trip with its vehicle's previous trip as `before`, or null for a new vehicle."""
    events = spans.selectExpr(
        *TRIP_KEY,
        "stack(2, end_station, end_s, 1, start_station, start_s, -1) AS (station, second, step)",
    )
    station_key = ["feed_id", "station"]
    order_by = ["second", "-step", "trip_id"]
    partitioned = materialize_range_partitions(events, [*station_key, *order_by])
    with_totals = with_running_total(
        partitioned, "step", station_key, ["_range"], order_by, "waiting"
    )
    # At each stack depth, arrivals and departures alternate, with at most one of each per second.
    depth_window = over([*station_key, "waiting + INT(step < 0)"], order_by)
    paired = with_columns(with_totals, before=f"lag(trip_id) {depth_window}")
    return paired.filter("step < 0").select(*TRIP_KEY, "before")


def chain_duties(spans: DataFrame) -> DataFrame:
    """Add `duty_id`, `trip_no` within the duty and the feed's `fleet` size to `trip_spans` rows.

    A duty's id is the id of its first trip. Chains are resolved by pointer jumping, which doubles
    the look-back distance in each iteration.
    """
    spans = scratch_table(spans)
    chains = scratch_table(
        _find_predecessors(spans).selectExpr(
            *TRIP_KEY,
            "coalesce(before, trip_id) AS duty_id",
            "INT(before IS NOT NULL) AS earlier",
            "before IS NULL AS settled",
        )
    )
    fleet_sizes = aggregate_by(chains, ["feed_id"], fleet="count_if(settled)")
    while not chains.filter("NOT settled").isEmpty():
        pointers = chains.selectExpr(
            "feed_id", "trip_id", "struct(duty_id, earlier, settled) AS back"
        )
        joined = chains.join(
            pointers.withColumnRenamed("trip_id", "duty_id"), ["feed_id", "duty_id"]
        )
        chains = scratch_table(
            joined.selectExpr(
                *TRIP_KEY,
                "back.duty_id",
                "earlier + back.earlier AS earlier",
                "back.settled",
            )
        )
    return lookup_join(
        spans.join(chains, list(TRIP_KEY)), fleet_sizes, ["feed_id"]
    ).selectExpr(*spans.columns, "duty_id", "earlier + 1 AS trip_no", "fleet")
