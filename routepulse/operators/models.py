"""Models trained on timetable data: stop clustering and run time prediction."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from routepulse.feed import Feed
from routepulse.functions.expressions import array_sum, let
from routepulse.functions.sphere import great_circle_m
from routepulse.operators.calls import partition_by_route, trip_hops
from routepulse.operators.segments import ENDPOINT_ID_COLUMNS
from routepulse.operators.stops import STOP_KEY, get_geolocated_stops
from routepulse.operators.trips import ROUTE_KEY, TRIP_KEY, active_trips
from routepulse.packs import pack, unpack
from routepulse.relational import (
    with_columns,
    join_null_safe,
    lookup_join,
    aggregate_by,
)
from routepulse.workspace import run_concurrently, materialize, scratch_table

# Hold out 20% of trips from training. Hashing the trip ID makes the split deterministic.
HOLDOUT_CONDITION = "crc32(trip_id) % 5 = 0"

# Fallback levels for the median run time, in priority order: (grouping keys, minimum hop count).
_RUN_TIME_LEVELS = {
    "same_link": (("origin", "target", "route_type"), 1),
    "same_mode": (("distance_band", "route_type"), 3),
    "same_distance": (("distance_band",), 1),
}
_BANDS_PER_DOUBLING = 3


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Cluster stops by normalised `trips_by_hour` and return each stop's distance to its centroid.

    Runs k-means on the distinct distributions, weighted by stop count, and keeps the restart with
    the lowest training cost.
    """
    shares_expr = let(
        "total", array_sum("trips_by_hour"), "transform(trips_by_hour, n -> n / total)"
    )
    stops = materialize(profiles.selectExpr(*STOP_KEY, f"{shares_expr} AS shares"))
    if stops.isEmpty():
        return stops.selectExpr(*STOP_KEY, "0 AS cluster", "0D AS distance")
    distributions = materialize(aggregate_by(stops, ["shares"], nstops="count(*)"))
    features = distributions.withColumn("features", array_to_vector("shares"))
    fit_tasks = (
        partial(
            KMeans(k=num_clusters, weightCol="nstops", maxIter=100, seed=seed).fit,
            features,
        )
        for seed in range(num_restarts)
    )
    model = min(
        run_concurrently(stops.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    assignments = model.transform(features).selectExpr(
        "shares", "nstops", "prediction AS cluster"
    )
    hours = range(len(model.clusterCenters()[0]))
    weighted_means = ", ".join(
        f"sum(shares[{hour}] * nstops) / sum(nstops)" for hour in hours
    )
    # Safe to broadcast: there is only one row per cluster.
    centroids = broadcast(
        aggregate_by(assignments, ["cluster"], centre=f"array({weighted_means})")
    )
    squared_diffs = "zip_with(shares, centre, (a, b) -> pow(a - b, 2))"
    distances = with_columns(
        assignments.join(centroids, "cluster"),
        distance=f"sqrt({array_sum(squared_diffs)})",
    )
    return stops.join(distances, "shares").select(*STOP_KEY, "cluster", "distance")


def predict_run_times(feed: Feed, day: date) -> DataFrame:
    """Return `predicted_s` for every hop between two geolocated stops, including untimed hops.

    The prediction is the median of the most specific group with enough training hops, falling back
    from the same endpoint positions and mode to all hops. Medians minimise absolute error and are
    robust to outliers. They are computed from a histogram of each link's run times.
    """
    link_key = ["feed_id", *ENDPOINT_ID_COLUMNS, "route_type"]
    hop_columns = ["trip_id", "hop_no", "actual_s"]
    trips = scratch_table(
        active_trips(feed, day).select(*TRIP_KEY, "route_id", "route_type")
    )
    hops = trip_hops(feed.stop_times, trips, packed=True).filter(
        "start_stop_id <> end_stop_id"
    )
    hops = with_columns(hops, actual_s="INT(IF(run_s >= 0, run_s, NULL))")
    # A route's trips share links, so this ordering lets hops be counted and packed per partition.
    packed_columns = [*ENDPOINT_ID_COLUMNS, "hop_no", "actual_s"]
    hops = partition_by_route(
        hops.select(*trips.columns, *packed_columns), trips, packed=packed_columns
    )
    hops = hops.sortWithinPartitions(*ROUTE_KEY, *ENDPOINT_ID_COLUMNS, "trip_id")
    hops = scratch_table(hops.select(*link_key, *hop_columns))

    labelled_hops = with_columns(hops, run_s=f"IF({HOLDOUT_CONDITION}, NULL, actual_s)")
    histogram = aggregate_by(labelled_hops, [*link_key, "run_s"], nhops="count(*)")
    stop_points = get_geolocated_stops(feed.stops)
    for stop_column, position_column in zip(ENDPOINT_ID_COLUMNS, ("origin", "target")):
        histogram = lookup_join(
            histogram,
            stop_points.toDF("feed_id", stop_column, position_column),
            ["feed_id", stop_column],
        )
    band_expr = (
        f"floor({_BANDS_PER_DOUBLING} * log2(1 + {great_circle_m('origin', 'target')}))"
    )
    histogram = materialize(with_columns(histogram, distance_band=band_expr))

    training = histogram.filter("run_s IS NOT NULL")
    median_expr = "percentile(run_s, 0.5, nhops)"
    links = histogram.drop("run_s", "nhops").distinct()
    for level, (keys, min_hops) in _RUN_TIME_LEVELS.items():
        level_aggregate = {level: f"IF(sum(nhops) >= {min_hops}, {median_expr}, NULL)"}
        links = links.join(
            aggregate_by(training, keys, **level_aggregate), list(keys), "left"
        )
    global_median = training.selectExpr(f"coalesce({median_expr}, 0D)").first()[0]
    link_predictions = links.selectExpr(
        *link_key,
        f"coalesce({', '.join(_RUN_TIME_LEVELS)}, {global_median}D) AS predicted_s",
    )
    hop_predictions = join_null_safe(
        pack(hops, hop_columns),
        link_predictions,
        ["feed_id", *ENDPOINT_ID_COLUMNS],
        ["route_type"],
    )
    return unpack(hop_predictions, hop_columns).selectExpr(
        *TRIP_KEY,
        "hop_no",
        f"{HOLDOUT_CONDITION} AS held_out",
        "BIGINT(actual_s) AS actual_s",
        "predicted_s",
    )
