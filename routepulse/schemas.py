"""Schemas of all input tables."""

from collections.abc import Mapping

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The eight GTFS tables with the columns that are read from them. Stored tables add `feed_id`.
FEED_TABLES: dict[str, dict[str, str]] = {
    "agency": {
        "agency_id": "string",
        "agency_name": "string",
        "agency_url": "string",
        "agency_timezone": "string",
        "agency_lang": "string",
        "agency_phone": "string",
    },
    "stops": {
        "stop_id": "string",
        "stop_code": "string",
        "stop_name": "string",
        "stop_desc": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "location_type": "bigint",
        "parent_station": "string",
        "wheelchair_boarding": "string",
        "platform_code": "string",
        "zone_id": "string",
        "level_id": "string",
    },
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_desc": "string",
        "route_type": "bigint",
        "route_color": "string",
        "route_text_color": "string",
    },
    "trips": {
        "route_id": "string",
        "service_id": "string",
        "trip_id": "string",
        "shape_id": "string",
        "trip_headsign": "string",
        "trip_short_name": "string",
        "direction_id": "bigint",
        "block_id": "string",
        "wheelchair_accessible": "string",
        "bikes_allowed": "string",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "stop_id": "string",
        "departure_time": "string",
        "stop_sequence": "bigint",
        "stop_headsign": "string",
        "pickup_type": "bigint",
        "drop_off_type": "bigint",
    },
    "shapes": {
        "shape_id": "string",
        "shape_pt_lat": "double",
        "shape_pt_lon": "double",
        "shape_pt_sequence": "bigint",
    },
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "boolean"),
        "start_date": "string",
        "end_date": "string",
    },
    "calendar_dates": {
        "service_id": "string",
        "date": "string",
        "exception_type": "bigint",
    },
}

STORED_TABLES: dict[str, dict[str, str]] = {
    **{name: {"feed_id": "string", **columns} for name, columns in FEED_TABLES.items()},
    "feed_archives": {
        "delivery_id": "bigint",
        "feed_id": "string",
        "published_at": "timestamp",
        "received_at": "timestamp",
        "content": "binary",
    },
    "date_requests": {"request_id": "bigint", "date_text": "string"},
    "cutoff_sets": {"cutoff_set": "string", "cutoffs": "array<double>"},
}

POINT_TYPE = "struct<lon:double,lat:double>"
LINE_TYPE = f"array<{POINT_TYPE}>"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
