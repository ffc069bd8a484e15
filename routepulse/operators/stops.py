"""Stop point geometries and the parent station hierarchy."""

from pyspark.sql import DataFrame

from routepulse.functions.planar import is_valid_coordinate, point
from routepulse.functions.sphere import is_placed
from routepulse.relational import deduplicate_by_key, lookup_join, union_all
from routepulse.workspace import scratch_table

STOP_KEY = ("feed_id", "stop_id")


def stop_points(stops: DataFrame) -> DataFrame:
    """Deduplicate stops by key, keeping the row that sorts first, and add a point `geometry`.

    `geometry` is null if the coordinates are missing or invalid.
    """
    unique_stops = deduplicate_by_key(
        stops.filter("stop_id IS NOT NULL"),
        STOP_KEY,
        ["stop_name", "stop_lon", "stop_lat", "parent_station"],
    )
    coordinate_columns = ("stop_lon", "stop_lat")
    return unique_stops.selectExpr(
        *STOP_KEY,
        "stop_name",
        "parent_station",
        f"IF({is_valid_coordinate(*coordinate_columns)}, {point(*coordinate_columns)}, NULL) AS geometry",
    )


def get_geolocated_stops(stops: DataFrame) -> DataFrame:
    """Return the key and `geometry` of each stop with a known location."""
    return (
        stop_points(stops).filter(is_placed("geometry")).select(*STOP_KEY, "geometry")
    )


def filter_to_known_stops(df: DataFrame, stops: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where each of `columns` references an existing stop in the same feed."""
    for column in columns:
        stop_ids = stops.selectExpr("feed_id", f"stop_id AS {column}").distinct()
        df = lookup_join(df, stop_ids, ["feed_id", column], "semi")
    return df


def get_stop_parents(stops: DataFrame) -> DataFrame:
    """Return each stop's `parent_id`, or null if it has no parent among the known stops."""
    parent_refs = stop_points(stops).select(*STOP_KEY, "parent_station")
    parent_lookup = stops.selectExpr(
        "feed_id", "stop_id AS parent_station", "stop_id AS parent_id"
    )
    parents = lookup_join(
        parent_refs, parent_lookup.distinct(), ["feed_id", "parent_station"], "left"
    )
    return parents.select(*STOP_KEY, "parent_id")


def find_station_roots(stops: DataFrame) -> DataFrame:
    """Find each stop's root ancestor and `depth`, flagging stops without a root as `cyclic`.

    Uses pointer jumping, so a chain of length n takes O(log n) iterations. Once an iteration
    resolves no new stops, the remaining ones are either in a cycle or lead into one.
    """
    frontier = scratch_table(
        get_stop_parents(stops).selectExpr(
            *STOP_KEY,
            "coalesce(parent_id, stop_id) AS root_id",
            "IF(parent_id IS NULL, 0L, 1L) AS depth",
            "parent_id IS NULL AS arrived",
        )
    )
    resolved_dfs = []
    while not (
        frontier.filter("arrived").isEmpty() or frontier.filter("NOT arrived").isEmpty()
    ):
        ancestor_lookup = union_all([*resolved_dfs, frontier]).selectExpr(
            "feed_id", "stop_id AS root_id", "struct(root_id, depth, arrived) AS onward"
        )
        resolved_dfs.append(frontier.filter("arrived"))
        frontier = scratch_table(
            frontier.filter("NOT arrived")
            .join(ancestor_lookup, ["feed_id", "root_id"])
            .selectExpr(
                *STOP_KEY,
                "onward.root_id",
                "depth + onward.depth AS depth",
                "onward.arrived",
            )
        )
    return union_all([*resolved_dfs, frontier]).selectExpr(
        *STOP_KEY,
        "IF(arrived, root_id, NULL) AS root_id",
        "IF(arrived, CAST(depth AS INT), NULL) AS depth",
        "NOT arrived AS cyclic",
    )
