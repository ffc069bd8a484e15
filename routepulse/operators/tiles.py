"""Clip line layers into a Web Mercator tile pyramid.

Each edge is split at tile column boundaries and then at tile row boundaries, so the cost scales
with the tiles it intersects rather than its bounding box. Clipping never groups by tile alone, so
the single tile at zoom 0 causes no skew. Features are range-partitioned by longitude up front,
so the much larger pyramid is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routepulse.functions.expressions import (
    array_sum,
    adjacent_pairs,
    map_adjacent_pairs,
)
from routepulse.relational import with_columns, aggregate_by
from routepulse.versions import VersionedFolder
from routepulse.workspace import get_shuffle_partitions

TILE_KEY = ("zoom", "tile_x", "tile_y")
TILE_PIXELS = 256
MAX_LATITUDE = 85.05


def _to_mercator(point: str) -> str:
    """Return SQL that projects a point to the Web Mercator unit square (north-west origin)."""
    lat = f"radians(least(greatest({point}.lat, -{MAX_LATITUDE}D), {MAX_LATITUDE}D))"
    y = f"(1 - ln(tan(pi() / 4 + {lat} / 2)) / pi()) / 2"
    return f"named_struct('x', ({point}.lon + 180) / 360, 'y', {y})"


def _at(axis: str, fraction: str) -> str:
    """Return SQL that interpolates from `a` to `b`, in tile units. Exact at both endpoints."""
    return f"IF({fraction} = 1, b.{axis}, a.{axis} + {fraction} * (b.{axis} - a.{axis})) * side"


def _split_at_tile_borders(edges: DataFrame, axis: str) -> DataFrame:
    """Split each edge's `enters` to `leaves` interval at the tile boundaries along one axis."""
    tile_col = f"tile_{axis}"
    delta = f"(b.{axis} - a.{axis})"
    first_tile, last_tile = (
        f"INT(least({_at(axis, end)}, side - 1))" for end in ("enters", "leaves")
    )
    edge_tiles = with_columns(
        edges, **{tile_col: f"explode(sequence({first_tile}, {last_tile}))"}
    )
    border_fractions = ", ".join(
        f"try_divide(({tile_col} + {n}) / side - a.{axis}, {delta})" for n in (0, 1)
    )
    return with_columns(
        edge_tiles,
        enters=f"greatest(enters, least({border_fractions}))",
        leaves=f"least(leaves, greatest({border_fractions}))",
    ).filter("enters < leaves")


def cut_into_tiles(layer: DataFrame, keys: Sequence[str], max_zoom: int) -> DataFrame:
    """Clip features to tiles at each zoom up to `max_zoom`, returning one row per feature and tile.

    `keys` identify a feature. Its `geometry` is replaced by `lines`: the clipped parts, in pixels
    from the tile's north-west corner. Zero-length intersections are dropped. Tile bounds are
    inclusive on the west and north.
    """
    columns = [column for column in layer.columns if column != "geometry"]
    feature_cols = [*columns, "_strip"]
    bucketed = with_columns(layer, _strip="floor(get(geometry, 0).lon * 100)")
    partitioned = bucketed.repartitionByRange(
        get_shuffle_partitions(layer.sparkSession), "_strip", *keys
    )
    projected = with_columns(
        partitioned, path=f"transform(geometry, p -> {_to_mercator('p')})"
    )
    edges = projected.selectExpr(
        *feature_cols, f"posexplode({adjacent_pairs('path')}) AS (edge, ends)"
    )
    edges = edges.selectExpr(
        *feature_cols, "edge", "inline(array(ends)) AS (a, b)"
    ).filter("a <> b")
    edges_by_zoom = with_columns(edges, zoom=f"explode(sequence(0, {int(max_zoom)}))")
    unclipped = with_columns(
        edges_by_zoom, side="pow(2, zoom)", enters="0D", leaves="1D"
    )

    def to_pixel(fraction: str) -> str:
        x, y = (
            f"({_at(axis, fraction)} - tile_{axis}) * {TILE_PIXELS}" for axis in "xy"
        )
        return f"named_struct('x', {x}, 'y', {y})"

    clipped_edge_expr = (
        f"struct(edge, {to_pixel('enters')} AS tail, {to_pixel('leaves')} AS head)"
    )
    clipped = aggregate_by(
        _split_at_tile_borders(_split_at_tile_borders(unclipped, "x"), "y"),
        [*TILE_KEY, *feature_cols],
        pieces=f"sort_array(collect_list({clipped_edge_expr}))",
    )
    breaks_expr = """filter(sequence(0, size(pieces)),
        i -> NOT get(pieces, i).tail <=> get(pieces, i - 1).head)"""
    line_lambda = (
        "(i, j) -> array_prepend(slice(pieces, i + 1, j - i).head, pieces[i].tail)"
    )
    return with_columns(clipped, breaks=breaks_expr).selectExpr(
        *TILE_KEY, *columns, f"{map_adjacent_pairs('breaks', line_lambda)} AS lines"
    )


def write_tiles(tiles: DataFrame, root: str) -> None:
    """Publish a tile pyramid, partitioned by zoom and sorted by tile key for data skipping.

    With the partitioning from `cut_into_tiles`, each file covers a narrow range of `tile_x`.
    """
    sorted_tiles = tiles.sortWithinPartitions(*TILE_KEY)
    folder = VersionedFolder(tiles.sparkSession, root)
    with folder.publish(replaces=True, columns=dict(tiles.dtypes)) as version:
        sorted_tiles.write.parquet(f"{version.path}/tiles", partitionBy="zoom")


def read_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest pyramid at `root`. Filter by `zoom`, `tile_x` and `tile_y` to get a tile."""
    folder = VersionedFolder(spark, root)
    return folder.read("tiles", folder.latest().notes["columns"])


def compute_tile_loads(tiles: DataFrame) -> DataFrame:
    """Compute per-tile segment and feed counts, max trips, and raw and trip-weighted pixel length."""
    length_expr = array_sum(
        map_adjacent_pairs("line", "(a, b) -> hypot(b.x - a.x, b.y - a.y)")
    )
    return aggregate_by(
        with_columns(
            tiles, pixels=array_sum(f"transform(lines, line -> {length_expr})")
        ),
        TILE_KEY,
        nsegments="count(*)",
        nfeeds="count(DISTINCT feed_id)",
        max_ntrips="max(ntrips)",
        length_px="sum(pixels)",
        trip_px="sum(pixels * ntrips)",
    )
