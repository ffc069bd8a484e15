"""Segment lengths in metres and derived metrics: stop spacing, vehicle kilometres and speeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routepulse.feed import Feed
from routepulse.functions.utm import utm_epsg_code, length_m, projection_steps, utm_zone
from routepulse.operators.patterns import PATTERN_KEY
from routepulse.operators.segments import ENDPOINT_ID_COLUMNS, build_segments_and_hops
from routepulse.operators.trips import BUS, ROUTE_KEY, RouteTypes
from routepulse.operators.windows import HOURLY
from routepulse.packs import pack, unpack
from routepulse.relational import (
    with_columns,
    join_copartitioned,
    join_null_safe,
    aggregate_by,
)
from routepulse.workspace import (
    materialize,
    scratch_table,
    spread,
    estimate_partition_count,
)

_LAYER_KEY = ("feed_id", "service_date")
_ROUTE_SHAPE_KEY = (*ROUTE_KEY, "shape_id")


def get_utm_zones(segments: DataFrame) -> DataFrame:
    """Return one UTM zone per feed and date, based on the first point of its first segment."""
    reference_points = aggregate_by(
        segments,
        _LAYER_KEY,
        start="min(struct(shape_id, fraction, geometry[0] AS point)).point",
    )
    return reference_points.selectExpr(
        *_LAYER_KEY,
        "start.lon AS ref_lon",
        "start.lat AS ref_lat",
        f"{utm_zone('start')} AS zone",
        f"{utm_epsg_code('start')} AS epsg",
    )


def _with_utm_zone(segments: DataFrame) -> DataFrame:
    segments = materialize(segments)
    zones = scratch_table(get_utm_zones(segments).select(*_LAYER_KEY, "epsg"))
    return segments.join(zones, list(_LAYER_KEY), "left")


def to_utm(segments: DataFrame) -> DataFrame:
    """Explode segments into points, with `easting` and `northing` in the layer's UTM zone."""
    points = _with_utm_zone(segments).selectExpr(
        "*", "posexplode(geometry) AS (point_no, v)"
    )
    for step in projection_steps("epsg"):
        points = with_columns(points, v=step)
    return points.select("*", "v.*").drop("v")


def with_length(segments: DataFrame) -> DataFrame:
    """Add the layer's `epsg` code and each segment's `distance_m` in that coordinate system."""
    return with_columns(
        _with_utm_zone(segments), distance_m=length_m("geometry", "epsg")
    )


def compute_stop_spacing(measured_segments: DataFrame) -> DataFrame:
    """Compute distance statistics for consecutive stops, per route and direction."""
    direction_key = [*ROUTE_KEY, "direction_id"]
    stop_pairs = aggregate_by(
        measured_segments.filter("start_stop_id <> end_stop_id"),
        [*direction_key, *ENDPOINT_ID_COLUMNS],
        m="min(distance_m)",
    )
    return aggregate_by(
        stop_pairs,
        direction_key,
        npairs="count(*)",
        min_m="min(m)",
        median_m="median(m)",
        mean_m="avg(m)",
        max_m="max(m)",
    )


def compute_route_vehicle_km(
    trips: DataFrame, measured_segments: DataFrame
) -> DataFrame:
    """Compute vehicle kilometres per route for one date, assuming trips run their full pattern."""
    route_columns = [*ROUTE_KEY, "route_short_name", "agency_id"]
    trip_counts = aggregate_by(
        trips, [*route_columns, "shape_id", "direction_id"], runs="count(*)"
    )
    pattern_lengths = aggregate_by(
        measured_segments, PATTERN_KEY, pattern_m="sum(distance_m)"
    )
    return aggregate_by(
        join_null_safe(
            trip_counts, pattern_lengths, _ROUTE_SHAPE_KEY, ["direction_id"], "left"
        ),
        route_columns,
        ntrips="sum(runs)",
        measured_trips="sum(IF(pattern_m IS NULL, 0, runs))",
        vehicle_km="coalesce(sum(runs * pattern_m), 0D) / 1000",
    )


def rollup_by_agency(route_km: DataFrame, agency: DataFrame) -> DataFrame:
    """Roll up routes, trips and kilometres per agency, per feed and overall, tagged by `level`."""
    totals = route_km.rollup("feed_id", "agency_id").agg(
        expr("elt(bit_count(grouping_id()) + 1, 'agency', 'feed', 'all') AS level"),
        expr("count(*) AS nroutes"),
        expr("sum(ntrips) AS ntrips"),
        expr("sum(vehicle_km) AS vehicle_km"),
    )
    agency_names = aggregate_by(
        agency, ["feed_id", "agency_id"], agency_name="min(agency_name)"
    )
    return join_null_safe(
        totals, agency_names, ["feed_id"], ["agency_id"], "left"
    ).selectExpr(
        "level",
        "feed_id",
        "agency_id",
        "IF(level = 'agency', agency_name, NULL) AS agency_name",
        "nroutes",
        "ntrips",
        "vehicle_km",
    )


def segment_speeds(feed: Feed, day: date, route_types: RouteTypes = BUS) -> DataFrame:
    """Compute scheduled run time and speed per stop pair and hour, using per-pattern lengths."""
    segments, hops = build_segments_and_hops(feed, day, HOURLY, route_types)
    pair_key = ["feed_id", *ENDPOINT_ID_COLUMNS]
    packed_columns = ["hour", "timed_hops", "run_s"]
    num_partitions = estimate_partition_count(hops.sparkSession, hops.count())
    measured_segments = spread(with_length(segments), *pair_key, width=num_partitions)
    lengths = aggregate_by(
        measured_segments,
        [*PATTERN_KEY, *ENDPOINT_ID_COLUMNS],
        distance_m="min(distance_m)",
    )
    timed_hops = hops.withColumnRenamed("window_idx", "hour").filter(
        "start_stop_id <> end_stop_id AND hour IS NOT NULL AND timed_hops > 0"
    )
    # Partition by stop pair so the length join and the hourly aggregation share one shuffle.
    packed_hops = spread(
        pack(
            timed_hops.select(*PATTERN_KEY, *ENDPOINT_ID_COLUMNS, *packed_columns),
            packed_columns,
        ),
        *pair_key,
        width=num_partitions,
    )
    return aggregate_by(
        unpack(
            join_copartitioned(packed_hops, lengths, pair_key, PATTERN_KEY[1:]),
            packed_columns,
        ),
        [*pair_key, "hour"],
        nhops="sum(timed_hops)",
        mean_run_s="sum(run_s) / sum(timed_hops)",
        speed_kmh="try_divide(3.6D * sum(timed_hops * distance_m), sum(run_s))",
    )
