"""Entity resolution for physical stops that appear in multiple feeds.

Stops with the same normalised name and position are deduplicated into a *site*. Each pair of nearby
sites from different feeds is scored against a name similarity threshold that rises with distance.
Pairs are then merged greedily, best score first, provided the cluster contains each feed at most
once and stays within the radius. This keeps stops on opposite sides of a street separate, even when
a third feed's stop lies between them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.functions.names import name_similarity, tokenize_name
from routepulse.functions.sphere import cartesian_m, is_placed
from routepulse.operators.components import connected_components
from routepulse.operators.proximity import within_distance
from routepulse.operators.stops import STOP_KEY, stop_points
from routepulse.relational import with_columns, lookup_join, aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value, spread

# Name similarity thresholds at zero distance and at the full radius.
NEAR_SIMILARITY = 0.45
FAR_SIMILARITY = 0.9

_IS_MATCHABLE = f"size(name) > 0 AND {is_placed('geometry')}"


def _find_candidate_pairs(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return candidate site pairs `a`, `b` with their `margin` over the similarity threshold."""
    sites = sites.select("site", "name", "geometry", "feeds")
    nearby_pairs = within_distance(
        sites.toDF("a", "name_a", "point", "feeds_a"),
        sites.toDF("b", "name_b", "other", "feeds_b"),
        radius_m,
    )
    threshold = f"{NEAR_SIMILARITY}D + {FAR_SIMILARITY - NEAR_SIMILARITY}D * distance_m / {radius_m}D"
    margin = f"{name_similarity('name_a', 'name_b')} - ({threshold})"
    # explode() blocks predicate pushdown, so names are compared only after the cheaper filters.
    scored_pairs = nearby_pairs.filter(
        "a < b AND NOT arrays_overlap(feeds_a, feeds_b)"
    ).selectExpr("a", "b", f"explode(array({margin})) AS margin")
    return scored_pairs.filter("margin >= 0")


def _cluster_greedily(sites: pa.Table, links: pa.Table, radius_m: float) -> pa.Table:
    site_ids = sites["site"].to_pylist()
    positions = dict(zip(site_ids, sites["place"].to_pylist()))
    feeds = dict(zip(site_ids, map(set, sites["feeds"].to_pylist())))
    roots, members = {site_id: site_id for site_id in site_ids}, {
        site_id: [site_id] for site_id in site_ids
    }
    links = links.sort_by(
        [("margin", "descending"), ("a", "ascending"), ("b", "ascending")]
    )
    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        a, b = roots[a], roots[b]
        if not feeds[a].isdisjoint(feeds[b]):
            continue
        points_a, points_b = (
            np.array([positions[site_id] for site_id in members[root]])
            for root in (a, b)
        )
        if np.linalg.norm(points_a[:, None] - points_b, axis=2).max() <= radius_m:
            roots |= dict.fromkeys(members[b], a)
            members[a] += members.pop(b)
            feeds[a] |= feeds.pop(b)
    return pa.table(
        {"site": site_ids, "root": [roots[site_id] for site_id in site_ids]}
    )


def _cluster_sites(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return the `root` of each linked site, clustering each connected component independently."""
    links = scratch_table(_find_candidate_pairs(sites, radius_m))
    components = scratch_table(connected_components(links))
    position_expr = f"array({', '.join(cartesian_m('geometry'))})"
    site_positions = sites.selectExpr("site", "feeds", f"{position_expr} AS place")
    site_positions, links = (
        spread(df.join(components.toDF(key, "cluster"), key), "cluster").groupBy(
            "cluster"
        )
        for df, key in ((site_positions, "site"), (links, "a"))
    )
    cluster_component = pickle_by_value(
        lambda sites, links: _cluster_greedily(sites, links, radius_m)
    )
    return site_positions.cogroup(links).applyInArrow(
        cluster_component, "site string, root string"
    )


def match_stops(stops: DataFrame, radius_m: float = 100) -> DataFrame:
    """Return each stop with its match group's minimum stop key, feed count and stop count.

    Stops with no match in another feed, no name or no position form singleton groups.
    """
    name_and_position = (
        "concat(name, array(STRING(geometry.lon + 0D), STRING(geometry.lat + 0D)))"
    )
    site_key = (
        f"to_json(IF({_IS_MATCHABLE}, {name_and_position}, array(feed_id, stop_id)))"
    )
    tokenized_stops = with_columns(stop_points(stops), name=tokenize_name("stop_name"))
    site_stops = scratch_table(with_columns(tokenized_stops, site=site_key))
    sites = aggregate_by(
        site_stops.filter(_IS_MATCHABLE),
        ["site", "name", "geometry"],
        feeds="collect_set(feed_id)",
    )
    roots = _cluster_sites(scratch_table(sites), radius_m)

    clustered_stops = with_columns(
        lookup_join(site_stops, roots, ["site"], "left"), root="coalesce(root, site)"
    )
    clustered_stops = scratch_table(clustered_stops)
    match_groups = aggregate_by(
        clustered_stops,
        ["root"],
        leader="min(struct(feed_id, stop_id))",
        nfeeds="count(DISTINCT feed_id)",
        nstops="count(*)",
    )
    return lookup_join(
        clustered_stops, match_groups.filter("nfeeds > 1"), ["root"], "left"
    ).selectExpr(
        *STOP_KEY,
        "stop_name",
        "coalesce(leader.feed_id, feed_id) AS match_feed_id",
        "coalesce(leader.stop_id, stop_id) AS match_stop_id",
        "coalesce(nfeeds, 1) AS nfeeds",
        "coalesce(nstops, 1) AS nstops",
        "geometry",
    )
