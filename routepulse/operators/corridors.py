"""Operators for finding streets shared by multiple routes."""

from pyspark.sql import DataFrame

from routepulse.functions.clock import frequency
from routepulse.operators.segments import ENDPOINT_ID_COLUMNS
from routepulse.operators.shapes import SHAPE_KEY, shape_edges
from routepulse.operators.trips import ROUTE_KEY
from routepulse.relational import with_columns, over, aggregate_by
from routepulse.workspace import materialize, spread

# The self-join for a link with more routes than this is split across multiple tasks.
ROUTES_PER_TILE = 500


def compute_edge_load(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the shapes, routes and trips on each directed edge. Coordinates must match exactly."""
    # Flag one route per shape so that shapes can be counted without a distinct aggregation.
    trip_counts = with_columns(
        aggregate_by(trips, [*SHAPE_KEY, "route_id"], ntrips="count(*)"),
        stands_for_shape=f"row_number() {over(SHAPE_KEY, ['route_id'])} = 1",
    )
    edges = shape_edges(shapes).filter("start_lat <> end_lat OR start_lng <> end_lng")
    return aggregate_by(
        edges.drop("seq").distinct().join(trip_counts.hint("merge"), list(SHAPE_KEY)),
        ["feed_id", "start_lat", "start_lng", "end_lat", "end_lng"],
        nshapes="count_if(stands_for_shape)",
        nroutes="count(DISTINCT route_id)",
        ntrips="sum(ntrips)",
        frequency=frequency("sum(ntrips)"),
    )


def find_shared_corridors(
    segments: DataFrame, tile_routes: int = ROUTES_PER_TILE
) -> DataFrame:
    """Return the route pairs in each feed that share links, with their Jaccard `overlap`.

    Routes are self-joined on shared links, so every generated pair appears in the result. To limit
    skew, the routes of a busy link are hashed into tiles, and each tile pair is a separate join key.
    """
    link_key = ["feed_id", *ENDPOINT_ID_COLUMNS]
    route_links = materialize(
        segments.filter("start_stop_id <> end_stop_id")
        .select(*link_key, "route_id")
        .distinct()
    )
    shared_links = aggregate_by(route_links, link_key, nroutes="count(*)").filter(
        "nroutes > 1"
    )
    num_tiles = f"ceil(nroutes / {int(tile_routes)})"
    tiled = route_links.join(shared_links, link_key).selectExpr(
        *link_key,
        "route_id",
        f"pmod(xxhash64(route_id), {num_tiles}) AS own_tile",
        f"explode(sequence(0, {num_tiles} - 1)) AS other_tile",
    )
    join_key = [*link_key, "tile_a", "tile_b"]
    side_a = spread(tiled.toDF(*link_key, "route_a", "tile_a", "tile_b"), *join_key)
    side_b = spread(tiled.toDF(*link_key, "route_b", "tile_b", "tile_a"), *join_key)
    pairs = side_a.join(side_b.hint("shuffle_hash"), join_key)
    shared_counts = aggregate_by(
        pairs.filter("route_a < route_b"),
        ["feed_id", "route_a", "route_b"],
        shared_links="count(*)",
    )
    link_counts = aggregate_by(route_links, ROUTE_KEY, nlinks="count(*)")
    return (
        shared_counts.join(
            link_counts.toDF("feed_id", "route_a", "links_a"), ["feed_id", "route_a"]
        )
        .join(link_counts.toDF("feed_id", "route_b", "links_b"), ["feed_id", "route_b"])
        .selectExpr(
            "feed_id",
            "route_a",
            "route_b",
            "links_a",
            "links_b",
            "shared_links",
            "shared_links / (links_a + links_b - shared_links) AS overlap",
        )
    )
