"""Jobs that publish map layers as Shapefiles under `<output_dir>/<layer name>`."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routepulse import exports
from routepulse.feed import Feed
from routepulse.operators import layouts, routes
from routepulse.operators.calls import MalformedTimeValidator
from routepulse.plans.common import DEFAULT_DATE, resolve_output_dir, load_feed_and_date
from routepulse.sources.layers import read_layer, write_layer
from routepulse.sources.tables import load_table
from routepulse.versions import report
from routepulse.workspace import run_concurrently, materialize


def _publish_layer(
    spark: SparkSession,
    data_dir: str,
    service_date: str,
    output_dir: str | None,
    name: str,
    build: Callable[[Feed, date], DataFrame],
    uses_times: bool = True,
) -> DataFrame:
    feed, day = load_feed_and_date(spark, data_dir, service_date)
    target_dir = resolve_output_dir(spark, output_dir, name)
    if not uses_times:
        layer = materialize(build(feed, day))
        write_layer(layer, f"{target_dir}/{name}")
        return layer

    validator = MalformedTimeValidator(feed.stop_times)
    layer = materialize(build(feed.replacing(stop_times=validator.watched), day))
    report_malformed_times = partial(
        report, validator.malformed_times(), target_dir, "malformed_times"
    )
    run_concurrently(
        spark,
        [partial(write_layer, layer, f"{target_dir}/{name}"), report_malformed_times],
    )
    return layer


def bus_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a point layer of bus routes, trips, headway and vehicles per hour at each stop."""
    name = "bus_stop_frequency"
    build = layouts.bus_stop_layer
    return _publish_layer(spark, data_dir, service_date, output_dir, name, build)


def all_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish an all-mode point layer of routes, trips, headway and vehicles per hour by stop."""
    name = "all_stop_frequency"
    build = layouts.all_stop_layer
    return _publish_layer(spark, data_dir, service_date, output_dir, name, build)


def filled_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the bus stop layer with interpolated times, to include stops between timepoints."""
    name = "filled_stop_frequency"
    build = layouts.filled_stop_layer
    return _publish_layer(spark, data_dir, service_date, output_dir, name, build)


def route_lines(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish an all-mode line layer with each route's most common shape and its frequency."""
    name, build = "route_lines", routes.route_lines
    return _publish_layer(
        spark, data_dir, service_date, output_dir, name, build, uses_times=False
    )


def route_segments(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a line layer of the day's bus shapes, split into segments at their stops."""
    name = "route_segments"
    build = layouts.segment_layer
    return _publish_layer(
        spark, data_dir, service_date, output_dir, name, build, uses_times=False
    )


def route_segments_in_order(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a line layer of bus shapes split in travel order, preserving loops and spurs."""
    name = "route_segments_in_order"
    build = partial(layouts.segment_layer, in_order=True)
    return _publish_layer(
        spark, data_dir, service_date, output_dir, name, build, uses_times=False
    )


def indexed_route_segments(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
    piece_points: int = 256,
) -> DataFrame:
    """Publish the `route_segments` layer using an edge index, to support shapes of any length."""
    name = "indexed_route_segments"
    build = partial(layouts.indexed_segment_layer, piece_points=piece_points)
    return _publish_layer(
        spark, data_dir, service_date, output_dir, name, build, uses_times=False
    )


def segment_lengths(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a line layer of bus segments with their length in metres in the feed's UTM zone."""
    name = "segment_lengths"
    build = layouts.segment_length_layer
    return _publish_layer(
        spark, data_dir, service_date, output_dir, name, build, uses_times=False
    )


def segment_frequency(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a line layer of bus trips and vehicles per hour by segment, per route and in total."""
    name = "segment_frequency"
    build = layouts.segment_frequency_layer
    return _publish_layer(spark, data_dir, service_date, output_dir, name, build)


def write_point_layer(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the all-mode stop layer and read it back from the written files."""
    layer = layouts.all_stop_layer(*load_feed_and_date(spark, data_dir, service_date))
    layer_dir = f"{resolve_output_dir(spark, output_dir, 'write_point_layer')}/all_stop_frequency"
    write_layer(layer, layer_dir)
    return read_layer(spark, layer_dir)


def write_line_layer(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the segment frequency layer and read it back from the written files."""
    layer = layouts.segment_frequency_layer(
        *load_feed_and_date(spark, data_dir, service_date)
    )
    layer_dir = (
        f"{resolve_output_dir(spark, output_dir, 'write_line_layer')}/segment_frequency"
    )
    write_layer(layer, layer_dir)
    return read_layer(spark, layer_dir)


def zip_to_stop_layer(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the bus stop layer from each feed's current archive in `feed_archives`."""
    archives = load_table(spark, data_dir, "feed_archives")
    target_dir = resolve_output_dir(spark, output_dir, "zip_to_stop_layer")
    return exports.export_stop_layer(spark, archives, service_date, target_dir)


def zip_to_line_layer(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the segment frequency layer from each feed's current archive in `feed_archives`."""
    archives = load_table(spark, data_dir, "feed_archives")
    target_dir = resolve_output_dir(spark, output_dir, "zip_to_line_layer")
    return exports.export_line_layer(spark, archives, service_date, target_dir)


def zip_to_all_layers(
    spark: SparkSession,
    data_dir: str,
    service_date: str = DEFAULT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a resumable export of four layers from each feed's current archive; return a manifest."""
    archives = load_table(spark, data_dir, "feed_archives")
    target_dir = resolve_output_dir(spark, output_dir, "zip_to_all_layers")
    return exports.export_all_layers(spark, archives, service_date, target_dir)
