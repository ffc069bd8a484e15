"""Graph analysis of a feed's network: connected components, centrality and reachability.

`origins` is a DataFrame with one `origin_id` for each `feed_id` to search.
"""

from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.kernels.graphs import (
    earliest_times,
    least_boardings,
    shortest_distances,
)
from routepulse.operators.calls import get_trip_calls, trip_hops
from routepulse.operators.components import LINKS_PER_BLOCK, connected_components
from routepulse.operators.graphs import ROWS_PER_BLOCK, propagate_min_labels, page_rank
from routepulse.operators.stop_frequency import max_stop_trips, stop_frequency
from routepulse.operators.stops import STOP_KEY, filter_to_known_stops
from routepulse.operators.trips import TRIP_KEY, active_trips
from routepulse.relational import lookup_join, aggregate_by
from routepulse.workspace import materialize, scratch_table


def get_busiest_bus_stops(feed: Feed, day: date) -> DataFrame:
    """Return the stop with the most bus trips in each feed, as an `origins` DataFrame."""
    busiest_stops = max_stop_trips(stop_frequency(feed, day))
    return scratch_table(busiest_stops.selectExpr("feed_id", "stop_id AS origin_id"))


def _build_seeds(origins: DataFrame, label: int) -> DataFrame:
    return origins.selectExpr(
        "feed_id", "origin_id AS stop_id", f"{int(label)}D AS label"
    )


def _build_stop_links(feed: Feed, day: date, keep_last: bool = False) -> DataFrame:
    hops = trip_hops(
        feed.stop_times, active_trips(feed, day).select(*TRIP_KEY), keep_last
    )
    stop_pairs = hops.selectExpr(
        "feed_id", "start_stop_id AS start", "end_stop_id AS end"
    )
    return aggregate_by(stop_pairs, ["feed_id", "start", "end"], weight="count(*)")


def find_network_components(
    feed: Feed, day: date, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return the ID (minimum stop ID) and size of each served stop's connected component."""
    # Self-loops keep stops in the graph even when no hop connects them to a known stop.
    unsequenced_calls = get_trip_calls(
        feed.stop_times.filter("stop_sequence IS NULL"),
        active_trips(feed, day).select(*TRIP_KEY),
    )
    links = (
        _build_stop_links(feed, day, keep_last=True)
        .selectExpr("feed_id", "start AS a", "explode(array(start, end)) AS b")
        .unionByName(
            unsequenced_calls.selectExpr(
                "feed_id", "stop_id AS a", "stop_id AS b"
            ).distinct()
        )
    )
    valid_links = filter_to_known_stops(links, feed.stops, "a", "b")
    roots = materialize(connected_components(valid_links, ["feed_id"], links_per_block))
    components = aggregate_by(
        roots, ["feed_id", "root"], component_id="min(node)", component_size="count(*)"
    )
    return lookup_join(roots, components, ["feed_id", "root"]).selectExpr(
        "feed_id", "node AS stop_id", "component_id", "component_size"
    )


def stop_centrality(
    feed: Feed, day: date, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Run PageRank on links between known stops, weighted by hop count and excluding self-loops."""
    links = filter_to_known_stops(
        _build_stop_links(feed, day).filter("start <> end"), feed.stops, "start", "end"
    )
    return page_rank(links, damping, iterations)


def compute_network_distances(
    measured_segments: DataFrame,
    origins: DataFrame,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute the shortest-path `distance_m` along segments from the origin to reachable stops."""
    links = aggregate_by(
        measured_segments.withColumnsRenamed(
            {"start_stop_id": "start", "end_stop_id": "end"}
        ),
        ["feed_id", "start", "end"],
        length="min(distance_m)",
        route_id="min(route_id)",
    )
    reachable_stops = propagate_min_labels(
        links,
        _build_seeds(origins, 0),
        shortest_distances,
        stop_columns=["start", "end"],
        unit="start, end",
        block_rows=rows_per_block,
    )
    return reachable_stops.join(origins, "feed_id").selectExpr(
        *STOP_KEY, "origin_id", "label AS distance_m"
    )


def _get_sequenced_calls(feed: Feed, day: date, by_trip: bool = False) -> DataFrame:
    trips = active_trips(feed, day).select(*TRIP_KEY, "route_id")
    return get_trip_calls(
        feed.stop_times.filter("stop_sequence IS NOT NULL"), trips, by_trip
    )


def earliest_arrivals(
    feed: Feed,
    day: date,
    origins: DataFrame,
    departure_s: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute the earliest arrival per reachable stop, with zero transfer time and no walking."""
    # Anti-join on unknown stops: unlike known stops, they are usually few enough to broadcast.
    unknown_stops = (
        feed.stop_times.select(*STOP_KEY)
        .distinct()
        .join(feed.stops, list(STOP_KEY), "anti")
    )
    calls = _get_sequenced_calls(feed, day, by_trip=True).distinct()
    reachable_stops = propagate_min_labels(
        lookup_join(calls, scratch_table(unknown_stops), STOP_KEY, "anti"),
        _build_seeds(origins, departure_s),
        earliest_times,
        stop_columns=["stop_id"],
        unit="trip_id",
        block_rows=rows_per_block,
    )
    return reachable_stops.join(origins, "feed_id").selectExpr(
        *STOP_KEY,
        "origin_id",
        "CAST(label AS BIGINT) AS arrival_s",
        f"CAST(label AS BIGINT) - {int(departure_s)} AS travel_s",
    )


def compute_min_boardings(
    feed: Feed, day: date, origins: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute the minimum number of boardings needed to get to each reachable stop.

    Times are ignored, so a route's trips with identical stop sequences are deduplicated.
    """
    trips = aggregate_by(
        _get_sequenced_calls(feed, day),
        [*TRIP_KEY, "route_id"],
        calls="sort_array(collect_set(struct(stop_sequence, stop_id)))",
    )
    route_variants = aggregate_by(
        trips, ["feed_id", "route_id", "calls"], trip_id="min(trip_id)"
    )
    calls = route_variants.selectExpr(*TRIP_KEY, "route_id", "inline(calls)")
    reachable_stops = propagate_min_labels(
        filter_to_known_stops(calls, feed.stops, "stop_id"),
        _build_seeds(origins, 0),
        least_boardings,
        stop_columns=["stop_id"],
        unit="trip_id",
        block_rows=rows_per_block,
    )
    return reachable_stops.join(origins, "feed_id").selectExpr(
        *STOP_KEY, "origin_id", "CAST(label AS INT) AS boardings"
    )
