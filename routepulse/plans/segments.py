"""Jobs for stop-to-stop segments: geometry, metric projection and service frequency."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.operators import (
    corridors,
    lengths,
    segment_frequency,
    segments,
    streets,
    tiles,
)
from routepulse.operators.layouts import (
    SEGMENT_FREQUENCY_LAYER,
    SEGMENT_LAYER,
    select_layer_columns,
)
from routepulse.operators.trips import BUS, active_trips
from routepulse.plans.common import (
    DEFAULT_DATE,
    resolve_output_dir,
    load_feed_and_date,
    load_requested_windows,
)

_SEGMENT_KEY = ("shape_id", "route_id", "dir", "seq")


def representative_segments(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Select one geometry per directed stop pair, giving the edge list of the bus network."""
    route_segments = segments.route_segments(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    representatives = segments.with_segment_labels(
        segments.select_representative_segments(route_segments)
    )
    return select_layer_columns(representatives, SEGMENT_LAYER, ["nsegments"]).select(
        "feed_id",
        "start_id",
        "end_id",
        *_SEGMENT_KEY,
        "seg_id",
        "seg_nm",
        "nsegments",
        "geometry",
    )


def utm_zone(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Return the UTM zone used to measure each feed's segments."""
    route_segments = segments.route_segments(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    return lengths.get_utm_zones(route_segments).drop("service_date")


def segments_to_utm(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Project every point of every bus segment to UTM coordinates in metres."""
    points = lengths.to_utm(
        segments.route_segments(*load_feed_and_date(spark, data_dir, service_date))
    )
    utm_cols = ["point_no", "epsg", "easting", "northing"]
    return select_layer_columns(
        segments.with_segment_labels(points), SEGMENT_LAYER, utm_cols
    ).select("feed_id", *_SEGMENT_KEY, "start_id", *utm_cols)


def all_lines_totals(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Build a numbered report of bus trips and minutes per trip by segment, across all lines."""
    segment_service = segment_frequency.by_start_stop(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    return segment_service.ordered_totals().select(
        "feed_id",
        *segments.ENDPOINT_ID_COLUMNS,
        "segment_name",
        "direction_id",
        "stop_sequence",
        "ntrips",
        "frequency",
        "min_per_trip",
        "sort_no",
    )


def segment_frequency_by_window(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute segment frequency, per route and for all lines, in each window of each cutoff set."""
    windows = load_requested_windows(spark, data_dir)
    layer = segment_frequency.segment_frequency(
        *load_feed_and_date(spark, data_dir, service_date), windows
    )
    return select_layer_columns(layer, SEGMENT_FREQUENCY_LAYER, windows.keys)


def segment_traversals(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute segment frequency from actual stop-pair traversals, so branch counts add up."""
    layer = segment_frequency.by_traversal(
        *load_feed_and_date(spark, data_dir, service_date)
    ).layer()
    # Sort so that a stop pair's identical geometries are adjacent and compress at any file size.
    return layer.sortWithinPartitions("feed_id", *segments.ENDPOINT_ID_COLUMNS).select(
        "feed_id",
        "route_id",
        "direction_id",
        *segments.ENDPOINT_ID_COLUMNS,
        "ntrips",
        "frequency",
        "geometry",
    )


def segment_speeds(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Compute scheduled bus speed by stop pair and hour, to identify slow segments."""
    return lengths.segment_speeds(*load_feed_and_date(spark, data_dir, service_date))


def edge_load(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Count bus trips on each shape edge, summed over all shapes that contain it."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    return corridors.compute_edge_load(feed.shapes, active_trips(feed, day, BUS))


def merged_corridor_layer(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    tolerance_m: float = 25,
) -> DataFrame:
    """Build one line per street corridor, summing bus frequency across all shapes and feeds."""
    segment_service = segment_frequency.by_traversal(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    return streets.merge_corridors(segment_service.route_rows, tolerance_m)


def segment_map_tiles(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
    max_zoom: int = 15,
) -> DataFrame:
    """Write the bus frequencies of all feeds as web map tiles and return a summary of each tile."""
    totals = segment_frequency.by_start_stop(
        *load_feed_and_date(spark, data_dir, service_date)
    ).totals()
    keys = ["feed_id", *segments.ENDPOINT_ID_COLUMNS]
    output_path = resolve_output_dir(spark, output_dir, "segment_map_tiles")
    layer = totals.select(*keys, "ntrips", "geometry")
    tiles.write_tiles(tiles.cut_into_tiles(layer, keys, max_zoom), output_path)
    return tiles.compute_tile_loads(tiles.read_tiles(spark, output_path))
