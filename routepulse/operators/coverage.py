"""Compute the area within walking distance of frequent service.

The globe is partitioned into latitude bands, and each band into tiles a few walking radii wide.
Each distinct stop position is replicated to the tiles its circle intersects, and a task measures
the union of circles within one tile. Tiles do not overlap, so their areas can be summed, including
at the poles and across the antimeridian. Positions in a dense tile are salted across several tasks,
and the resulting covered intervals are merged per scanline row.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routepulse.functions.sphere import EARTH_RADIUS_M, is_placed
from routepulse.kernels.coverage import compute_covered_intervals
from routepulse.relational import with_columns, join_null_safe, over, aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value, spread

HEADWAY_LEVELS = (10, 30, 60, 1440)
MAX_PLACES_PER_TASK = 65_536

_TILE_RADII = 8
# Boundaries are off by at most half a row height: an area error under 0.4% for any union of circles.
_ROWS_PER_RADIUS = 256
_TILE_KEY = ("feed_id", "band", "columns", "column")
_INTERVAL_SCHEMA = (
    "feed_id string, band long, column long, max_headway int, "
    "row long, west double, east double, whole double"
)


def _assign_tiles(positions: DataFrame, radius: float, num_bands: int) -> DataFrame:
    """Explode each position into one row per tile that its circle may intersect.

    The output `lon` is relative to the tile's western edge.
    """
    band_height = f"{math.pi / num_bands}D"
    south, north = (
        f"floor((lat + pi() / 2 {sign} {radius}D) / {band_height})" for sign in "-+"
    )
    banded = with_columns(
        positions,
        band=f"explode(sequence(greatest({south}, 0), least({north}, {num_bands - 1})))",
        reach=f"IF(sin({radius}D) < cos(lat), asin(sin({radius}D) / cos(lat)), pi())",
    )
    banded = with_columns(
        banded,
        columns=f"ceil(2 * pi() * sin((band + 0.5D) * {band_height}) / {band_height})",
    )
    west, east = (f"floor((lon {sign} reach) * columns / (2 * pi()))" for sign in "-+")
    return with_columns(
        with_columns(banded, column=f"explode(sequence({west}, {east}))"),
        lon="lon - 2 * pi() * column / columns",
        column="pmod(column, columns)",
    )


def _split_large_tiles(tiled: DataFrame, places_per_task: int) -> DataFrame:
    """Add a `part` salt to each position. `parts` is null for tiles that fit in a single task."""
    part_counts = aggregate_by(
        tiled, _TILE_KEY, parts=f"ceil(count(*) / {int(places_per_task)})"
    )
    with_counts = join_null_safe(
        tiled, part_counts.where("parts > 1"), _TILE_KEY[1:], _TILE_KEY[:1], "left"
    )
    return with_columns(
        with_counts, part="pmod(xxhash64(lon, lat), coalesce(parts, 1))"
    )


def _compute_incremental_areas(intervals: DataFrame) -> DataFrame:
    """Compute the `area_km2` each interval adds to those starting further west in the same row."""
    row_key = ["feed_id", "band", "column", "max_headway", "row"]
    preceding_window = over(
        row_key, ["west", "east"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    added_fraction = (
        f"greatest(east - greatest(west, max(east) {preceding_window}), 0D)"
    )
    area = f"{added_fraction} * whole * {(EARTH_RADIUS_M / 1000) ** 2}D"
    return intervals.selectExpr("feed_id", "max_headway", f"{area} AS area_km2")


def compute_service_areas(
    frequencies: DataFrame,
    radius_m: float = 400,
    levels: Sequence[int] = HEADWAY_LEVELS,
    places_per_task: int = MAX_PLACES_PER_TASK,
) -> DataFrame:
    """Count qualifying stops and the area within `radius_m` of them, per feed and `max_headway`.

    A stop qualifies if its `headway` is at most `max_headway`. Rows with a null `feed_id` cover all
    feeds combined. Stops without a position are excluded. `places_per_task` is an approximate limit
    on the positions per task and does not affect the result.
    """
    levels, radius = sorted(set(map(int, levels))), radius_m / EARTH_RADIUS_M
    num_bands = math.ceil(math.pi / (_TILE_RADII * radius))
    stops = frequencies.where(
        f"{is_placed('geometry')} AND headway <= {levels[-1]}"
    ).selectExpr(
        "explode(array(feed_id, NULL)) AS feed_id",
        f"filter(array({', '.join(map(str, levels))}), level -> headway <= level) AS met",
        "radians(geometry.lon) AS lon",
        "radians(geometry.lat) AS lat",
    )
    stops = scratch_table(stops)
    schema = to_arrow_schema(StructType.fromDDL(_INTERVAL_SCHEMA))

    def measure_tile(key: tuple, positions: pa.Table) -> pa.Table:
        feed_id, band, num_columns, column, _ = (scalar.as_py() for scalar in key)
        centres = positions["lon"].to_numpy() + 1j * positions["lat"].to_numpy()
        layers = [centres[positions["level"].to_numpy() == level] for level in levels]
        height = math.pi / num_bands
        num_rows = _TILE_RADII * _ROWS_PER_RADIUS
        south = band * height - math.pi / 2
        covered = compute_covered_intervals(
            layers, radius, south, math.tau / num_columns, height, num_rows
        )
        is_split_tile = positions["parts"][0].is_valid
        tables = []
        for level, intervals in zip(levels, covered):
            intervals = intervals if is_split_tile else intervals.summed()
            key_values = {
                "feed_id": feed_id,
                "band": band,
                "column": column,
                "max_headway": level,
            }
            key_columns = {
                name: [value] * len(intervals.row) for name, value in key_values.items()
            }
            tables.append(pa.table(key_columns | intervals._asdict(), schema))
        return pa.concat_tables(tables)

    positions = aggregate_by(stops, ["feed_id", "lon", "lat"], level="min(met[0])")
    salted = _split_large_tiles(
        _assign_tiles(positions, radius, num_bands), places_per_task
    )
    keys = (*_TILE_KEY, "part")
    intervals = (
        spread(salted, *keys)
        .groupBy(*keys)
        .applyInArrow(pickle_by_value(measure_tile), _INTERVAL_SCHEMA)
    )
    areas = _compute_incremental_areas(intervals)
    stop_counts = stops.selectExpr(
        "feed_id", "explode(met) AS max_headway", "1L AS nstops"
    )
    return aggregate_by(
        stop_counts.unionByName(areas, allowMissingColumns=True),
        ["feed_id", "max_headway"],
        nstops="sum(nstops)",
        area_km2="sum(area_km2)",
    ).where("nstops > 0")
