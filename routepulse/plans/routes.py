"""Route- and agency-level jobs."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.functions.clock import frequency
from routepulse.operators import (
    corridors,
    duties,
    lengths,
    models,
    routes,
    segment_frequency,
)
from routepulse.operators.segments import route_segments
from routepulse.operators.trips import BUS, active_trips
from routepulse.plans.common import (
    DEFAULT_DATE,
    load_feed_and_date,
    load_requested_windows,
)
from routepulse.sources.tables import load_feed


def route_frequency(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute trip count, headway and vehicles per hour by route, direction and time window."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    return routes.route_frequency(feed, day, load_requested_windows(spark, data_dir))


def route_stop_departures(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Count bus departures by route, direction and stop. Segment frequencies use these counts."""
    call_counts = segment_frequency.call_counts(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    return segment_frequency.route_stop_departures(call_counts).selectExpr(
        "feed_id",
        "route_id",
        "route_short_name",
        "direction_id",
        "stop_id",
        "ntrips",
        f"{frequency('ntrips')} AS frequency",
    )


def route_variants(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """List each route's distinct stop sequences, from the main variant to rare short turns."""
    return routes.find_route_variants(
        *load_feed_and_date(spark, data_dir, service_date)
    )


def stop_departure_gaps(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute first and last bus departures and the gap statistics that a mean headway hides."""
    return routes.compute_gap_statistics(
        routes.compute_departure_gaps(
            *load_feed_and_date(spark, data_dir, service_date)
        )
    )


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute approximate percentiles of the gaps between bus departures by feed and hour."""
    return routes.estimate_gap_quantiles(
        routes.compute_departure_gaps(
            *load_feed_and_date(spark, data_dir, service_date)
        )
    )


def peak_vehicles(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Count the peak number of buses in service at the same time, per route and per feed."""
    return routes.peak_vehicles(*load_feed_and_date(spark, data_dir, service_date))


def vehicle_duties(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Chain the day's bus trips into the fewest duties and compute each feed's fleet size."""
    return duties.chain_duties(
        duties.trip_spans(*load_feed_and_date(spark, data_dir, service_date))
    )


def stop_spacing(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute the spacing between consecutive stops of each bus route."""
    segments = route_segments(*load_feed_and_date(spark, data_dir, service_date))
    return lengths.compute_stop_spacing(lengths.with_length(segments))


def route_vehicle_km(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute the vehicle kilometres of each bus route on the service date."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    segment_lengths = lengths.with_length(route_segments(feed, day))
    return lengths.compute_route_vehicle_km(
        active_trips(feed, day, BUS), segment_lengths
    )


def agency_service_rollup(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Roll up bus routes, trips and kilometres by agency, with feed subtotals and a grand total."""
    route_km = route_vehicle_km(spark, data_dir, service_date)
    return lengths.rollup_by_agency(route_km, load_feed(spark, data_dir).agency)


def shared_corridors(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Find bus routes that share segments and measure their overlap."""
    return corridors.find_shared_corridors(
        route_segments(*load_feed_and_date(spark, data_dir, service_date))
    )


def run_time_model(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Train on timed hops and predict run times for all hops, alongside the held-out actuals."""
    return models.predict_run_times(*load_feed_and_date(spark, data_dir, service_date))
