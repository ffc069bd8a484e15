"""Jobs for GTFS shapes and for snapping stops to them."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.operators import patterns, shapes
from routepulse.operators.segments import locate_patterns
from routepulse.plans.common import DEFAULT_DATE, load_feed_and_date
from routepulse.sources.tables import load_feed


def shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each shape's points into a polyline."""
    return shapes.shape_lines(load_feed(spark, data_dir).shapes)


def shape_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shape into edges between consecutive vertices."""
    return shapes.shape_edges(load_feed(spark, data_dir).shapes)


def shape_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's vertices with their fractional position along the shape."""
    return shapes.shape_vertices(load_feed(spark, data_dir).shapes)


def simplify_shapes(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Simplify each shape by dropping vertices that change it by less than `tolerance` degrees."""
    simplified = shapes.simplify_lines(shape_lines(spark, data_dir), tolerance)
    return simplified.selectExpr(
        *shapes.SHAPE_KEY, "npoints", "size(geometry) AS nkept", "geometry"
    )


def stop_patterns(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Reduce the day's bus trips to the distinct stops of each shape, route and direction."""
    return patterns.stop_patterns(
        *load_feed_and_date(spark, data_dir, service_date)
    ).drop("service_date")


def snap_stops(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Snap each served bus stop to the nearest point on its shape, with its position along it."""
    return patterns.snap_stops(
        locate_patterns(*load_feed_and_date(spark, data_dir, service_date))
    )


def snap_stops_in_order(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Snap bus stops to their shape in travel order, including on loops and out-and-back routes."""
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    return patterns.explode_snapped_calls(locate_patterns(feed, day, in_order=True))


def points_along_shape(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Merge the snapped stops and vertices of each active bus shape into one numbered sequence."""
    snapped_stops = snap_stops(spark, data_dir, service_date)
    return patterns.merge_stops_with_vertices(
        snapped_stops, load_feed(spark, data_dir).shapes
    )
