"""Jobs for dates, times, trips and stop calls, which are upstream of all frequency jobs."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.functions.clock import wrap_midnight
from routepulse.operators import calls, extracts, services, trips, windows
from routepulse.plans.common import (
    DEFAULT_DATE,
    resolve_output_dir,
    load_feed_and_date,
    load_requested_days,
)
from routepulse.relational import union_all, aggregate_by
from routepulse.sources.tables import load_feed, load_table, save_bucketed
from routepulse.versions import report, save_tables


def service_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the requested dates into feed date keys and weekdays, and report invalid requests."""
    requests = load_table(spark, data_dir, "date_requests")
    output_path = resolve_output_dir(spark, output_dir, "service_days")
    report(
        services.find_invalid_date_requests(requests),
        output_path,
        "invalid_date_requests",
    )
    return services.service_days(requests)


def time_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled time windows of each cutoff set, and report invalid sets."""
    cutoff_sets = load_table(spark, data_dir, "cutoff_sets")
    output_path = resolve_output_dir(spark, output_dir, "time_windows")
    report(
        windows.find_invalid_cutoff_sets(cutoff_sets),
        output_path,
        "invalid_cutoff_sets",
    )
    return windows.build_time_windows(cutoff_sets)


def active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services active on each requested date."""
    return services.get_active_services(
        load_feed(spark, data_dir), load_requested_days(spark, data_dir)
    )


def active_trips(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Return the trips active on the service date, with their route name and mode."""
    return trips.active_trips(
        *load_feed_and_date(spark, data_dir, service_date)
    ).select(
        *trips.TRIP_KEY,
        "route_id",
        "service_id",
        "shape_id",
        "direction_id",
        "route_short_name",
        "route_type",
        "agency_id",
        "is_bus",
    )


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips on every date a feed covers, to help choose a date and spot coverage gaps."""
    return trips.daily_trip_counts(load_feed(spark, data_dir))


def clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert arrivals and departures to service-day seconds, both raw and wrapped at midnight."""
    return calls.with_seconds(load_feed(spark, data_dir).stop_times).selectExpr(
        *trips.TRIP_KEY,
        *calls.CALL_ORDER,
        f"{wrap_midnight('arrival_s')} AS arrival_wrapped_s",
        f"{wrap_midnight('departure_s')} AS departure_wrapped_s",
        "malformed",
    )


def stop_events(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Return the day's deduplicated stop calls with their trip's route, direction and shape."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    trip_cols = ["route_id", "route_short_name", "direction_id", "shape_id", "is_bus"]
    active_trips_df = trips.active_trips(feed, day).select(*trips.TRIP_KEY, *trip_cols)
    return calls.stop_events(feed.stop_times, active_trips_df).selectExpr(
        *trips.TRIP_KEY,
        *calls.CALL_ORDER,
        f"{wrap_midnight('departure_s')} AS departure_wrapped_s",
        *trip_cols,
    )


def bucketed_stop_events(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the timetables bucketed by trip, then read the day's stop calls without a shuffle."""
    output_path = resolve_output_dir(spark, output_dir, "bucketed_stop_events")
    return stop_events(
        spark, save_bucketed(load_feed(spark, data_dir), output_path), service_date
    )


def trip_hops(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Return the stop-to-stop hops of the day's trips, with their run times."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    trip_cols = ["route_id", "direction_id", "shape_id", "is_bus"]
    active_trips_df = trips.active_trips(feed, day).select(*trips.TRIP_KEY, *trip_cols)
    return calls.trip_hops(feed.stop_times, active_trips_df).select(
        *trips.TRIP_KEY,
        "hop_no",
        "start_stop_id",
        "end_stop_id",
        "departure_s",
        "arrival_s",
        "run_s",
        *trip_cols,
    )


def fill_blank_times(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Interpolate departures for the day's untimed calls, which the frequency layers exclude."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    active_trips_df = trips.active_trips(feed, day).select(*trips.TRIP_KEY)
    return calls.fill_blank_times(feed.stop_times, active_trips_df)


def bus_day_extract(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the day's bus routes, trips, calls, stops and shapes; return row counts per feed."""
    extract = extracts.extract_service_day(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    saved_tables = save_tables(
        resolve_output_dir(spark, output_dir, "bus_day_extract"), **extract
    )
    tagged_rows = union_all(
        table.selectExpr("feed_id", f"'{name}' AS kind")
        for name, table in saved_tables.items()
    )
    return aggregate_by(
        tagged_rows,
        ["feed_id"],
        **{f"n{name}": f"count_if(kind = '{name}')" for name in saved_tables},
    )


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and served stops per feed, for each requested date and overall."""
    return extracts.approx_network_size(
        load_feed(spark, data_dir), load_requested_days(spark, data_dir)
    )
