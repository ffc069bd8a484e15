"""Store map layers as ESRI Shapefiles in EPSG:4326: `<root>/version=<n>/feed_id=<feed>/part-*.shp`.

The `shapefile` data source writes a new version, which then replaces the layer atomically.
"""

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from routepulse.functions.planar import (
    decode_point,
    encode_point,
    is_losslessly_encodable,
)
from routepulse.relational import with_columns
from routepulse.schemas import LINE_TYPE
from routepulse.sources.shapefile import MAX_NAME_CHARS
from routepulse.sources.shapefile_source import (
    FORMAT,
    MAX_FILE_SET_RECORDS,
    validate_schema,
    register_shapefiles,
)
from routepulse.versions import VersionedFolder

# Abbreviations for layer column names that exceed the Shapefile field name limit.
SHORT_NAMES = {
    "service_date": "svc_date",
    "service_Names": "svc_names",
    "route_short_name": "Bus_Num",
    "direction_id": "dir",
    "stop_sequence": "seq",
    "segment_name": "seg_nm",
    "start_stop_name": "start_nm",
    "end_stop_name": "end_nm",
    "segment_id": "seg_id",
    "start_stop_id": "start_id",
    "end_stop_id": "end_id",
    "min_per_trip": "min_trip",
    "delivery_id": "delivery",
}


def shorten_field_names(columns: Sequence[str]) -> list[str]:
    """Return names of at most ten characters, unique ignoring case, as Shapefile readers require."""
    field_names: dict[str, str] = {}
    for column in columns:
        base_name = re.sub(r"\W", "_", SHORT_NAMES.get(column, column), flags=re.ASCII)
        for suffix in (f"_{n}" if n else "" for n in count()):
            candidate = base_name[: MAX_NAME_CHARS - len(suffix)] + suffix
            if candidate.lower() not in field_names:
                field_names[candidate.lower()] = candidate
                break
    return list(field_names.values())


def _partition_by_feed(df: DataFrame, *sort_columns: str) -> DataFrame:
    # Rebalancing coalesces small feeds into one partition and splits large feeds across several.
    return df.hint("rebalance", "feed_id").sortWithinPartitions(
        "feed_id", *sort_columns
    )


def _partition_lines_by_feed(df: DataFrame) -> DataFrame:
    """Partition lines by feed, encoding them as point codes for the shuffle when that is lossless.

    Sorting by the codes makes identical lines adjacent, so they compress well in downstream copies.
    """
    is_lossless = f"forall(geometry, v -> {is_losslessly_encodable('v')})"
    encode_expr = f"transform(geometry, v -> {encode_point('v')})"
    encoded_df = with_columns(
        df, _point_codes=f"IF({is_lossless}, {encode_expr}, NULL)"
    )
    encoded_df = with_columns(
        encoded_df, geometry="IF(_point_codes IS NULL, geometry, NULL)"
    )
    partitioned_df = _partition_by_feed(encoded_df, "_point_codes")
    decode_expr = f"transform(_point_codes, code -> {decode_point('code')})"
    return with_columns(
        partitioned_df, geometry=f"coalesce(geometry, {decode_expr})"
    ).drop("_point_codes")


def write_layer(
    layer: DataFrame,
    root: str,
    source: str | None = None,
    set_records: int = MAX_FILE_SET_RECORDS,
) -> str:
    """Publish a point or line layer, replacing any existing one at `root`, and return its folder.

    `source` is lineage metadata describing the layer's input; `read_layer_source` returns it.
    """
    df = layer.toDF(*shorten_field_names(layer.columns))
    validate_schema(df.schema)
    register_shapefiles(layer.sparkSession)
    partitioned_df = (
        _partition_lines_by_feed(df)
        if ("geometry", LINE_TYPE) in df.dtypes
        else _partition_by_feed(df)
    )
    with VersionedFolder(layer.sparkSession, root).publish(
        replaces=True, source=source
    ) as version:
        partitioned_df.write.save(
            version.path, FORMAT, "append", set_records=set_records
        )
    return version.path


def read_layer_source(spark: SparkSession, root: str) -> str | None:
    """Return the `source` metadata of the layer at `root`, or None if no version is committed."""
    versions = VersionedFolder(spark, root).versions()
    return versions[-1].notes["source"] if versions else None


def read_layer(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of the layer at `root`, with Shapefile field names as column names."""
    register_shapefiles(spark)
    return spark.read.load(VersionedFolder(spark, root).latest().path, FORMAT)
