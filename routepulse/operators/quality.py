"""Data quality checks for primary keys, foreign keys and stop times."""

from datetime import date

from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.functions.clock import DAY_S
from routepulse.operators.calls import stop_events, with_seconds
from routepulse.operators.stops import STOP_KEY
from routepulse.operators.trips import BUS, TRIP_KEY, RouteTypes, active_trips
from routepulse.relational import (
    with_columns,
    lookup_join,
    over,
    union_all,
    aggregate_by,
)
from routepulse.schemas import FEED_TABLES

# Expected primary key of each table within a feed.
TABLE_KEYS = {
    "agency": ("agency_id",),
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
    "shapes": ("shape_id", "shape_pt_sequence"),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date"),
}

# Maps each foreign key to the columns it references. A value must exist in at least one of them.
FOREIGN_KEYS = {
    "routes.agency_id": ("agency.agency_id",),
    "trips.route_id": ("routes.route_id",),
    "trips.service_id": ("calendar.service_id", "calendar_dates.service_id"),
    "trips.shape_id": ("shapes.shape_id",),
    "stop_times.trip_id": ("trips.trip_id",),
    "stop_times.stop_id": ("stops.stop_id",),
    "stops.parent_station": ("stops.stop_id",),
}


def build_key_report(feed: Feed) -> DataFrame:
    """Count total rows, null-key rows, duplicate rows and conflicting keys per feed and table."""

    def count_rows_per_key(table_name: str, key_columns: tuple[str, ...]) -> DataFrame:
        row_counts = aggregate_by(
            feed.table(table_name),
            ["feed_id", *FEED_TABLES[table_name]],
            copies="count(*)",
        )
        key_counts = aggregate_by(
            row_counts,
            ["feed_id", *key_columns],
            copies="sum(copies)",
            variants="count(*)",
        )
        has_null_key = " OR ".join(f"{column} IS NULL" for column in key_columns)
        return key_counts.selectExpr(
            "feed_id",
            f"'{table_name}' AS table_name",
            "copies",
            "variants",
            f"{has_null_key} AS is_null",
        )

    return aggregate_by(
        union_all(
            count_rows_per_key(table_name, key_columns)
            for table_name, key_columns in TABLE_KEYS.items()
        ),
        ["feed_id", "table_name"],
        nrows="sum(copies)",
        null_keys="sum(IF(is_null, copies, 0))",
        repeats="sum(copies - variants)",
        conflicts="count_if(variants > 1 AND NOT is_null)",
    )


def find_dangling_references(feed: Feed) -> DataFrame:
    """Return foreign key values with no match in their feed, with the referencing row count."""

    def select_ids(
        foreign_key: str, source_column: str, is_reference: bool
    ) -> DataFrame:
        table, column = source_column.split(".")
        return feed.table(table).selectExpr(
            "feed_id",
            f"'{foreign_key}' AS link",
            f"{column} AS missing_id",
            f"{is_reference} AS refers",
        )

    # Aggregating both sides together shuffles each distinct id once and avoids a join.
    all_ids = union_all(
        select_ids(
            foreign_key, source_column, is_reference=source_column == foreign_key
        )
        for foreign_key, referenced_columns in FOREIGN_KEYS.items()
        for source_column in (foreign_key, *referenced_columns)
    )
    id_counts = aggregate_by(
        all_ids.filter("missing_id IS NOT NULL"),
        ["feed_id", "link", "missing_id"],
        nrows="count(*)",
        dangles="bool_and(refers)",
    )
    return id_counts.filter("dangles").drop("dangles")


def _flag_existing_ids(
    df: DataFrame, table: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    existing_ids = with_columns(
        table.select("feed_id", id_column).distinct(), **{flag_column: "true"}
    )
    return lookup_join(df, existing_ids, ["feed_id", id_column], "left")


def flag_stop_times(feed: Feed) -> DataFrame:
    """Return `stop_times` with the first failed check in `reason`, or null for valid rows."""
    flagged = _flag_existing_ids(feed.stop_times, feed.trips, "trip_id", "known_trip")
    flagged = _flag_existing_ids(flagged, feed.stops, "stop_id", "known_stop")
    reason_expr = """CASE
        WHEN trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL THEN 'missing_key'
        WHEN malformed THEN 'bad_time'
        WHEN known_trip IS NULL THEN 'unknown_trip'
        WHEN known_stop IS NULL THEN 'unknown_stop'
        WHEN departure_s < arrival_s THEN 'leaves_early' END"""
    return with_seconds(flagged).selectExpr(
        *feed.stop_times.columns, f"{reason_expr} AS reason"
    )


def count_calls_by_outcome(
    feed: Feed, day: date, route_types: RouteTypes = BUS
) -> DataFrame:
    """Count the day's calls per feed and `outcome`: `counted` or the first exclusion reason."""
    trips = active_trips(feed, day, route_types).select(*TRIP_KEY, "route_short_name")
    exclusion_reason = f"""CASE
        WHEN route_short_name IS NULL THEN 'unnamed_route'
        WHEN departure_s IS NULL THEN 'untimed'
        WHEN departure_s >= {2 * DAY_S} THEN 'too_late' END"""
    calls = with_columns(stop_events(feed.stop_times, trips), flaw=exclusion_reason)
    calls_per_stop = aggregate_by(calls, [*STOP_KEY, "flaw"], ncalls="count(*)")
    outcomes = with_columns(
        _flag_existing_ids(calls_per_stop, feed.stops, "stop_id", "known"),
        outcome="coalesce(flaw, IF(known, 'counted', 'unknown_stop'))",
    )
    totals = aggregate_by(
        outcomes, ["feed_id", "outcome"], ncalls="sum(ncalls)", nstops="count(*)"
    )
    return with_columns(totals, share=f"ncalls / sum(ncalls) {over(['feed_id'])}")
