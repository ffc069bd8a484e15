"""All-pairs travel times between stops, across feeds, using any number of rides and short walks.

Trips are partitioned into spatial blocks. Each task searches all journeys within its block, and
blocks exchange improved arrival times until convergence. A shuffle is therefore needed only for
transfers between blocks, not for every ride. The time limit keeps each origin's search local, so
the cost scales with the output size rather than quadratically with the number of stops.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.kernels.journeys import CALL, LABEL, WALK, search_blocks
from routepulse.operators.calls import stop_events
from routepulse.operators.proximity import walking_network
from routepulse.operators.stops import STOP_KEY, get_geolocated_stops
from routepulse.operators.trips import TRIP_KEY, active_trips
from routepulse.relational import (
    with_columns,
    lookup_join,
    over,
    running_sum,
    union_all,
    aggregate_by,
)
from routepulse.workspace import scratch_table, pickle_by_value, spread

BLOCK_CALLS = 50_000

_LABEL_KEY = ("origin", "spot")
_REGION_DEGREES = 4
_ARRIVAL_SCHEMA = "origin long, spot long, time_s long, found_in long"


def _assign_trip_blocks(calls_df: DataFrame, calls_per_block: int) -> DataFrame:
    """Number each `trip` and assign it to a regional `block` of about `calls_per_block` calls."""
    call_struct = "struct(stop_sequence, spot, arrival_s, departure_s)"
    trips_df = aggregate_by(
        calls_df, TRIP_KEY, home="min(geometry)", calls=f"collect_list({call_struct})"
    )
    x, y = (
        f"floor((home.{axis} + 180) / {_REGION_DEGREES})" for axis in ("lon", "lat")
    )
    spatial_order = ["floor(home.lon * 2)", "home.lat", *TRIP_KEY]
    numbered_df = with_columns(
        with_columns(trips_df, region=f"{x} * 360 + {y}"),
        trip=f"row_number() {over(['region'], spatial_order)}",
        before=f"{running_sum('size(calls)', ['region'], spatial_order)} - size(calls)",
    )
    block_expr = f"shiftleft(region, 32) + before DIV {int(calls_per_block)}"
    return numbered_df.selectExpr(f"{block_expr} AS block", "trip", "inline(calls)")


def _search(
    calls_df: DataFrame, footpaths_df: DataFrame, frontier_df: DataFrame, limit_s: int
) -> DataFrame:
    """Propagate the frontier labels within their blocks, allowing one walk after each ride."""
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    network_df = union_by_name(
        with_columns(calls_df, kind=f"{CALL}"),
        with_columns(footpaths_df, kind=f"{WALK}"),
    )
    active_df = network_df.join(
        scratch_table(frontier_df.select("block").distinct()), "block", "semi"
    )
    partitioned_df = spread(
        union_by_name(active_df, with_columns(frontier_df, kind=f"{LABEL}")), "block"
    )
    search_fn = pickle_by_value(partial(search_blocks, limit_s=limit_s))
    return partitioned_df.sortWithinPartitions("block", "kind", "origin").mapInArrow(
        search_fn, _ARRIVAL_SCHEMA
    )


def _compute_earliest_arrivals(
    calls_df: DataFrame, footpaths_df: DataFrame, limit_s: int
) -> DataFrame:
    block_spots_df = scratch_table(calls_df.select("block", "spot").distinct())
    block_footpaths_df = scratch_table(block_spots_df.join(footpaths_df, "spot"))
    # Each iteration stores only the labels it improved, with their source block in `found_in`.
    walk_labels_df = footpaths_df.selectExpr(
        "spot AS origin", "goal AS spot", "walk_s AS time_s"
    )
    deltas = [
        with_columns(walk_labels_df.filter(f"time_s <= {limit_s}"), found_in="-1L")
    ]
    while True:
        updates_df = deltas[-1].join(block_spots_df, "spot").filter("block <> found_in")
        frontier_df = scratch_table(updates_df.drop("found_in"))
        if frontier_df.isEmpty():
            return aggregate_by(
                spread(union_all(deltas), "spot"), _LABEL_KEY, time_s="min(time_s)"
            )
        candidates_df = _search(calls_df, block_footpaths_df, frontier_df, limit_s)
        active_origins_df = scratch_table(frontier_df.select("origin").distinct())
        existing_df = with_columns(
            union_all(deltas).join(active_origins_df, "origin", "semi"),
            found_in="BIGINT(NULL)",
        )
        combined_df = spread(union_all([existing_df, candidates_df]), "origin")
        best_df = aggregate_by(
            combined_df, _LABEL_KEY, best="min(struct(time_s, found_in))"
        )
        deltas.append(
            scratch_table(
                best_df.select(*_LABEL_KEY, "best.*").filter("found_in IS NOT NULL")
            )
        )


class TravelTimes:
    """The multimodal network for one day. `stops` holds the served stops that have coordinates."""

    def __init__(self, feed: Feed, day: date, radius_m: float = 400):
        stop_times_df = feed.stop_times.filter("stop_sequence IS NOT NULL")
        calls_df = scratch_table(
            stop_events(stop_times_df, active_trips(feed, day).select(*TRIP_KEY))
        )
        served_stops_df = get_geolocated_stops(feed.stops).join(
            calls_df.select(*STOP_KEY).distinct(), list(STOP_KEY), "semi"
        )
        self.stops, self._paths = walking_network(served_stops_df, radius_m)
        self._calls = lookup_join(calls_df, self.stops, STOP_KEY)

    def matrix(
        self, departure_s: int, limit_s: int, calls_per_block: int = BLOCK_CALLS
    ) -> DataFrame:
        """Return the minimum `travel_s` from each stop to every other reachable within `limit_s`.

        A walk is allowed at the start and after each ride, but consecutive walks are not.
        """
        departure_s, cutoff_s = int(departure_s), int(departure_s + limit_s)
        relative_times = {
            column: f"IF({column} BETWEEN {departure_s} AND {cutoff_s}, {column} - {departure_s}, -1)"
            for column in ("arrival_s", "departure_s")
        }
        calls_df = with_columns(self._calls, **relative_times).filter(
            "greatest(arrival_s, departure_s) >= 0"
        )
        blocks_df = scratch_table(_assign_trip_blocks(calls_df, calls_per_block))
        arrivals_df = _compute_earliest_arrivals(
            blocks_df, self._paths, cutoff_s - departure_s
        )
        origins_df = self.stops.selectExpr(*STOP_KEY, "spot AS origin")
        destinations_df = self.stops.selectExpr(
            "feed_id AS to_feed_id", "stop_id AS to_stop_id", "spot"
        )
        pairs_df = arrivals_df.join(destinations_df, "spot").join(origins_df, "origin")
        return pairs_df.filter(
            "feed_id <> to_feed_id OR stop_id <> to_stop_id"
        ).selectExpr(*STOP_KEY, "to_feed_id", "to_stop_id", "time_s AS travel_s")


def reach(
    matrix_df: DataFrame, stops_df: DataFrame, thresholds_min: Sequence[int]
) -> DataFrame:
    """Return a point layer of each stop's reachable-stop count per threshold and mean travel time."""
    count_exprs = {
        f"reach_{n}": f"count_if(travel_s <= {60 * n})"
        for n in map(int, thresholds_min)
    }
    stats_df = aggregate_by(
        matrix_df, STOP_KEY, **count_exprs, mean_travel_s="avg(travel_s)"
    )
    layer_df = stops_df.join(stats_df, list(STOP_KEY), "left").fillna(
        0, list(count_exprs)
    )
    return layer_df.select(*STOP_KEY, *count_exprs, "mean_travel_s", "geometry")
