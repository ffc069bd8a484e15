"""Group nearby, similarly named stops and platforms from overlapping feeds into places.

Two stops from different feeds match if their name similarity is at least 0.5, plus 0.01 for every
two metres between them at the default radius. Places are the connected components of these matches.
Unlike `matching`, which matches platforms one-to-one, a place may contain several stops from the
same feed.
"""

import unicodedata
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from routepulse.functions.sphere import is_placed
from routepulse.operators.components import connected_components
from routepulse.operators.proximity import within_distance
from routepulse.operators.stops import STOP_KEY, stop_points
from routepulse.relational import with_columns, lookup_join, aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value

# Name similarity threshold at zero distance. It rises linearly to 1 at the full radius.
MIN_NAME_SIMILARITY = 0.5


def letter_pairs(name: str | None) -> list[str]:
    """Return the character bigrams of a normalised name, numbering repeats to keep them unique."""
    normalized = unicodedata.normalize("NFKD", name or "").lower()
    bigram_counts = Counter(
        pairwise(c for c in normalized if c.isalpha() or c.isdigit())
    )
    return sorted(
        f"{a}{b}{n}" for (a, b), count in bigram_counts.items() for n in range(count)
    )


def _extract_name_bigrams(names: pa.Array) -> pa.Array:
    return pa.array(map(letter_pairs, names.to_pylist()), pa.list_(pa.string()))


def _find_matching_pairs(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return matching site pairs `a`, `b`. A site that appears in multiple feeds matches itself."""
    nearby_pairs = within_distance(
        sites.selectExpr(
            "site AS a", "geometry AS point", "pairs AS pairs_a", "feed AS feed_a"
        ),
        sites.selectExpr(
            "site AS b", "geometry AS other", "pairs AS pairs_b", "feed AS feed_b"
        ),
        radius_m,
    )
    dice_similarity = (
        "2 * size(array_intersect(pairs_a, pairs_b)) / (size(pairs_a) + size(pairs_b))"
    )
    threshold = f"{MIN_NAME_SIMILARITY}D + {1 - MIN_NAME_SIMILARITY}D * distance_m / {radius_m}D"
    # explode() blocks predicate pushdown, so names are compared only after the cheaper filters.
    compared_pairs = nearby_pairs.filter(
        "a <= b AND (feed_a = feed_b) IS NOT TRUE"
    ).selectExpr("a", "b", f"explode(array({dice_similarity} >= {threshold})) AS alike")
    return compared_pairs.filter("alike")


def find_shared_places(stops: DataFrame, radius_m: float = 100) -> DataFrame:
    """Return each stop with its place's minimum stop key, stop count and feed count.

    Similarity is the Dice coefficient of the name bigrams (see `letter_pairs`). Stops with the same
    bigrams and position are deduplicated into one *site* before comparison. Stops with no match in
    another feed, no position or fewer than two alphanumeric characters in their name form singleton
    places.
    """
    bigrams = arrow_udf(pickle_by_value(_extract_name_bigrams), "array<string>")(
        "stop_name"
    )
    is_matchable = f"size(pairs) > 0 AND {is_placed('geometry')}"
    name_and_position = (
        "concat(pairs, array(STRING(geometry.lon + 0D), STRING(geometry.lat + 0D)))"
    )
    site_key = f"sha1(to_json(IF({is_matchable}, {name_and_position}, array(feed_id, stop_id))))"
    tokenized_stops = stop_points(stops).select(
        *STOP_KEY, "geometry", bigrams.alias("pairs")
    )
    site_stops = scratch_table(with_columns(tokenized_stops, site=site_key))
    sites = aggregate_by(
        site_stops.filter(is_matchable),
        ["site", "pairs", "geometry"],
        feed="IF(min(feed_id) = max(feed_id), min(feed_id), NULL)",
    )
    roots = connected_components(
        _find_matching_pairs(scratch_table(sites), radius_m)
    ).toDF("site", "root")
    clustered_stops = lookup_join(site_stops, roots, ["site"], "left")
    singleton_key = "to_json(array(feed_id, stop_id))"
    clustered_stops = scratch_table(
        clustered_stops.selectExpr(
            *STOP_KEY, f"coalesce(root, {singleton_key}) AS root"
        )
    )
    places = aggregate_by(
        clustered_stops,
        ["root"],
        leader="min(struct(feed_id, stop_id))",
        nstops="count(*)",
        nfeeds="count(DISTINCT feed_id)",
    )
    return lookup_join(clustered_stops, places, ["root"]).selectExpr(
        *STOP_KEY,
        "leader.feed_id AS match_feed_id",
        "leader.stop_id AS match_stop_id",
        "nstops",
        "nfeeds",
    )
