"""Graph analysis jobs for each feed's transit network."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.functions.clock import HOUR_S
from routepulse.operators import accessibility, network, transfers
from routepulse.operators.lengths import with_length
from routepulse.operators.segments import route_segments
from routepulse.plans.common import DEFAULT_DATE, resolve_output_dir, load_feed_and_date
from routepulse.versions import save_tables
from routepulse.workspace import run_concurrently

REACH_MINUTES = (15, 30, 45)


def network_components(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Find the connected components of each feed's stop graph."""
    return network.find_network_components(
        *load_feed_and_date(spark, data_dir, service_date)
    )


def stop_centrality(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Rank stops by their centrality in the vehicle flow graph."""
    return network.stop_centrality(*load_feed_and_date(spark, data_dir, service_date))


def hub_network_distance(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute shortest-path distances along bus segments from each feed's busiest bus stop."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    segments, origins = run_concurrently(
        spark,
        [
            lambda: with_length(route_segments(feed, day)),
            lambda: network.get_busiest_bus_stops(feed, day),
        ],
    )
    return network.compute_network_distances(segments, origins)


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    leave_s: int = 8 * HOUR_S,
) -> DataFrame:
    """Compute earliest arrival times when departing each feed's busiest bus stop at `leave_s`."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    return network.earliest_arrivals(
        feed, day, network.get_busiest_bus_stops(feed, day), leave_s
    )


def fewest_boardings(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute the minimum boardings from each feed's busiest bus stop to every other stop."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    return network.compute_min_boardings(
        feed, day, network.get_busiest_bus_stops(feed, day)
    )


def stop_accessibility(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
    leave_s: int = 8 * HOUR_S,
) -> DataFrame:
    """Save the stop-to-stop travel time matrix and count reachable stops per time threshold."""
    travel_times = accessibility.TravelTimes(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    target_dir = resolve_output_dir(spark, output_dir, "stop_accessibility")
    saved_tables = save_tables(
        target_dir, matrix=travel_times.matrix(leave_s, 60 * max(REACH_MINUTES))
    )
    return accessibility.reach(
        saved_tables["matrix"], travel_times.stops, REACH_MINUTES
    )


def transfer_waits(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    radius_m: float = 400,
) -> DataFrame:
    """Compute each route's transfer wait times to other routes at or near every stop."""
    return transfers.transfer_waits(
        *load_feed_and_date(spark, data_dir, service_date), radius_m
    )
