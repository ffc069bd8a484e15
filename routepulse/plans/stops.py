"""Jobs for stops and stop-level service metrics."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.operators import areas, coverage, models, places, stop_frequency, stops
from routepulse.operators.layouts import BUS_STOP_LAYER, select_layer_columns
from routepulse.operators.trips import ALL_MODES
from routepulse.plans.common import (
    DEFAULT_DATE,
    load_feed_and_date,
    load_requested_windows,
)
from routepulse.sources.tables import load_feed, load_with_partners
from routepulse.workspace import materialize


def stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stops as points, deduplicated by ID."""
    return stops.stop_points(load_feed(spark, data_dir).stops)


def station_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root station of each platform, entrance and boarding area, and any parent cycles."""
    return stops.find_station_roots(load_feed(spark, data_dir).stops)


def cross_feed_stop_matching(
    spark: SparkSession, data_dir: str, radius_m: float = 100
) -> DataFrame:
    """Assign a shared ID to nearby stops with matching names across feeds and partner feeds."""
    return places.find_shared_places(
        load_with_partners(spark, data_dir).stops, radius_m
    )


def stop_route_trips(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Count bus trips by stop and line, with each stop's total and the list of its lines."""
    trips_by_line = materialize(
        stop_frequency.count_stop_route_trips(
            *load_feed_and_date(spark, data_dir, service_date)
        )
    )
    stop_totals = stop_frequency.count_stop_trips(trips_by_line).withColumnRenamed(
        "ntrips", "stop_ntrips"
    )
    return trips_by_line.join(stop_totals, list(stops.STOP_KEY)).select(
        *stops.STOP_KEY, "route_short_name", "ntrips", "stop_ntrips", "lines"
    )


def max_stop_trips(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Return each feed's maximum bus trip count at any stop, and one stop with that count."""
    frequencies = stop_frequency.stop_frequency(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    return stop_frequency.max_stop_trips(frequencies)


def stop_frequency_by_window(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute bus stop frequency in each window of each cutoff set."""
    windows = load_requested_windows(spark, data_dir)
    frequencies = stop_frequency.stop_frequency(
        *load_feed_and_date(spark, data_dir, service_date), windows
    )
    return select_layer_columns(frequencies, BUS_STOP_LAYER, windows.keys)


def busiest_stops(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    places: int = 10,
) -> DataFrame:
    """Rank the busiest bus stops per feed and time window, with their share of its trips."""
    window_keys = ["feed_id", "cutoff_set", "window_idx"]
    stop_cols = ["window", "stop_id", "stop_name", "ntrips"]
    frequencies = stop_frequency_by_window(spark, data_dir, service_date).select(
        *window_keys, *stop_cols
    )
    top_stops = stop_frequency.busiest_stops(
        materialize(frequencies), window_keys, places
    )
    return top_stops.select(*window_keys, "place", *stop_cols, "share")


def station_frequency(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute frequency per station for all modes, aggregated over its platforms."""
    return areas.station_frequency(*load_feed_and_date(spark, data_dir, service_date))


def stop_hourly_profile(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Count each stop's trips by hour of day and identify its peak hour."""
    return stop_frequency.build_hourly_profile(
        *load_feed_and_date(spark, data_dir, service_date)
    )


def stop_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    clusters: int = 5,
) -> DataFrame:
    """Cluster stops by hourly profile, such as all-day, commuter or night service."""
    return models.cluster_profiles(
        stop_hourly_profile(spark, data_dir, service_date), clusters
    )


def stop_bus_coverage(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Classify stops as served only by buses, served by other modes, or unserved."""
    return stop_frequency.compute_bus_coverage(
        *load_feed_and_date(spark, data_dir, service_date)
    )


def weekday_weekend_service(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compare each stop's bus service on the Monday of the date's week with the prior weekend."""
    return stop_frequency.weekday_weekend_service(
        *load_feed_and_date(spark, data_dir, service_date)
    )


def grid_service_density(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    cell_degrees: float = 0.01,
) -> DataFrame:
    """Aggregate the service of all feeds into grid cells for a heat map."""
    return areas.grid_density(
        *load_feed_and_date(spark, data_dir, service_date), cell_degrees
    )


def walkable_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    radius_m: float = 400,
) -> DataFrame:
    """Aggregate all service within walking distance of each stop, across platforms and feeds."""
    return areas.walkable_frequency(
        *load_feed_and_date(spark, data_dir, service_date), radius_m
    )


def frequent_service_area(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    radius_m: float = 400,
) -> DataFrame:
    """Compute the walkable service area at four headway thresholds, per feed and overall."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    frequencies = stop_frequency.stop_frequency(feed, day, route_types=ALL_MODES)
    return coverage.compute_service_areas(frequencies, radius_m)
