"""Check approximate and ML-based jobs against their accuracy guarantees."""

import math
import zlib
from statistics import fmean, median

import numpy as np
import pytest

from routepulse.operators.models import cluster_profiles, predict_run_times
from routepulse.plans import routes, stops, timetable
from routepulse.plans.sql import build_query
from tests.brute_force import group_by_keys
from tests.helpers import run_reference_sql, rows, collect_sorted_tuples
from tests.samples import MONDAY, TOWN_CSV_FILES, make_town_feed


def test_network_size_is_within_five_percent(spark, data):
    calls = run_reference_sql(
        data, "running_calls", {"chosen_dates": build_query("service_days")}
    )
    calls_by_day = group_by_keys(
        calls + [call | {"service_date": None} for call in calls],
        "feed_id",
        "service_date",
    )
    estimates = collect_sorted_tuples(timetable.approx_network_size(spark, data))
    assert len(estimates) == len(calls_by_day)
    for feed_id, day, *approx_counts in estimates:
        for estimate, columns in zip(
            approx_counts, (["trip_id"], ["stop_id"], ["route_id", "stop_id"])
        ):
            exact_count = len(group_by_keys(calls_by_day[feed_id, day], *columns))
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_gap_quantiles_are_within_one_percent_rank_error(spark, data):
    gaps = [
        gap for gap in run_reference_sql(data, "bus_departure_gaps") if gap["gap_s"]
    ]
    gaps_by_hour = group_by_keys(
        (gap | {"hour": gap["departure_s"] // 3600 % 24} for gap in gaps),
        "feed_id",
        "hour",
    )
    estimates = collect_sorted_tuples(routes.approx_gap_quantiles(spark, data))
    assert len(estimates) == len(gaps_by_hour)
    for feed_id, hour, ngaps, *quantiles in estimates:
        sorted_gaps = sorted(gap["gap_s"] for gap in gaps_by_hour[feed_id, hour])
        assert ngaps == len(sorted_gaps)
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            min_rank = math.floor((probability - 0.01) * ngaps)
            max_rank = math.ceil((probability + 0.01) * ngaps)
            assert estimate in sorted_gaps[max(min_rank - 1, 0) : max_rank]


def reference_kmeans_cost(vectors: np.ndarray, rng) -> float:
    centroids = rng.choice(np.unique(vectors, axis=0), 5, replace=False)
    for _ in range(100):
        squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [vectors[labels == cluster].mean(axis=0) for cluster in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_cluster_cost_is_close_to_reference_kmeans(spark, odd_data):
    profiles = sorted(
        run_reference_sql(odd_data, "stop_hourly_profile"),
        key=lambda p: (p["feed_id"], p["stop_id"]),
    )
    *keys, clusters, distances = zip(
        *collect_sorted_tuples(stops.stop_profile_clusters(spark, odd_data))
    )
    assert list(zip(*keys)) == [(p["feed_id"], p["stop_id"]) for p in profiles]

    counts, clusters = np.array([p["trips_by_hour"] for p in profiles]), np.array(
        clusters
    )
    vectors = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(vectors)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98
    rng = np.random.default_rng(0)
    assert np.square(distances).sum() <= 1.2 * min(
        reference_kmeans_cost(vectors, rng) for _ in range(10)
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    counts = [("town", "a", [1, 1]), ("town", "b", [5, 5]), ("town", "c", [0, 3])]
    profiles = spark.createDataFrame(counts, ["feed_id", "stop_id", "trips_by_hour"])
    _, clusters, distances = zip(
        *collect_sorted_tuples(cluster_profiles(profiles).drop("feed_id"))
    )
    assert clusters[0] == clusters[1] != clusters[2] and distances == (0, 0, 0)
    assert cluster_profiles(profiles.filter("false")).isEmpty()


def test_run_time_model_beats_median_baseline_on_held_out_trips(spark, data):
    missing_geometries = (None, {"lon": 0, "lat": 0})
    located_stops = group_by_keys(
        (
            s
            for s in run_reference_sql(data, "stop_points")
            if s["geometry"] not in missing_geometries
        ),
        "feed_id",
        "stop_id",
    )
    expected = sorted(
        (
            hop["feed_id"],
            hop["trip_id"],
            hop["hop_no"],
            zlib.crc32(hop["trip_id"].encode()) % 5 == 0,
        )
        + (hop["run_s"] if hop["run_s"] is not None and hop["run_s"] >= 0 else None,)
        for hop in run_reference_sql(data, "trip_hops")
        if hop["start_stop_id"] != hop["end_stop_id"]
        and all(
            (hop["feed_id"], hop[column]) in located_stops
            for column in ("start_stop_id", "end_stop_id")
        )
    )
    predictions = collect_sorted_tuples(routes.run_time_model(spark, data))
    assert [row[:-1] for row in predictions] == expected
    assert all(0 <= predicted < math.inf for *_, predicted in predictions)

    labelled_rows = [row[3:] for row in predictions if row[4] is not None]
    baseline = median(actual for held_out, actual, _ in labelled_rows if not held_out)
    errors = [
        (abs(actual - predicted), abs(actual - baseline))
        for held_out, actual, predicted in labelled_rows
        if held_out
    ]
    model_mae, baseline_mae = map(fmean, zip(*errors))
    assert model_mae <= 0.85 * baseline_mae


def test_held_out_run_times_do_not_leak_into_training(spark):
    held_out_id = next(
        trip_id for n in range(99) if zlib.crc32((trip_id := f"x{n}").encode()) % 5 == 0
    )
    feed = make_town_feed(
        spark,
        trips=f"{TOWN_CSV_FILES['trips'].splitlines()[0]}\n{held_out_id},r1,wk,0,\n",
        stop_times=TOWN_CSV_FILES["stop_times"].replace("t1,", f"{held_out_id},"),
    )
    predictions = rows(predict_run_times(feed, MONDAY))
    assert [(row["actual_s"], row["predicted_s"]) for row in predictions] == [
        (300, 0)
    ] * 2
