"""Check vehicle duties and travel times against brute-force reference implementations."""

from functools import partial
from itertools import pairwise, permutations, product
from statistics import mean

import pytest

from routepulse.plans.network import stop_accessibility
from routepulse.plans.routes import vehicle_duties
from tests.brute_force import (
    group_by_keys,
    propagate_min_labels,
    haversine_metres,
    index_stops_with_geometry,
)
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    read_live_folders,
    rows,
    collect_sorted_tuples,
)


def may_follow(prev_trip: dict, next_trip: dict) -> bool:
    return (
        prev_trip["end_station"] == next_trip["start_station"]
        and prev_trip["end_s"] <= next_trip["start_s"]
    )


def reference_min_fleet_size(trips: list[dict]) -> int:
    """Return the minimum fleet size using bipartite matching with augmenting paths.

    Each trip matched to a successor saves one vehicle.
    """
    successors = [[j for j, b in enumerate(trips) if may_follow(a, b)] for a in trips]
    predecessors: dict[int, int] = {}

    def try_augment(i: int, visited: set[int]) -> bool:
        for j in sorted(successors[i], key=predecessors.__contains__):
            if j not in visited:
                visited.add(j)
                if j not in predecessors or try_augment(predecessors[j], visited):
                    predecessors[j] = i
                    return True
        return False

    return sum(not try_augment(i, set()) for i in range(len(trips)))


def test_duties_are_feasible_and_minimise_fleet_size(spark, odd_data):
    duties_df = vehicle_duties(spark, odd_data)
    assert_same_rows(
        duties_df.drop("duty_id", "trip_no", "fleet"),
        run_reference_sql(odd_data, "trip_spans"),
    )
    assert collect_sorted_tuples(duties_df, "max(trip_no)")[0][0] > 4
    for trips in group_by_keys(rows(duties_df), "feed_id").values():
        duties = group_by_keys(
            sorted(trips, key=lambda trip: trip["trip_no"]), "duty_id"
        )
        assert (
            {trip["fleet"] for trip in trips}
            == {len(duties)}
            == {reference_min_fleet_size(trips)}
        )
        for (duty_id,), duty_trips in duties.items():
            assert [trip["trip_no"] for trip in duty_trips] == list(
                range(1, len(duty_trips) + 1)
            )
            assert duty_trips[0]["trip_id"] == duty_id and all(
                may_follow(*p) for p in pairwise(duty_trips)
            )


def ride(departure_s: int, arrival_s: int, time_s: int) -> int | None:
    return arrival_s if time_s <= departure_s else None


def reference_travel_times(data_dir: str) -> dict[tuple, dict[tuple, int]]:
    """Return the shortest travel time from each served stop to each stop it can reach in time.

    Each stop has two labels: `alighted` for arrival by vehicle and `there` for arrival by any
    means, including a walk.
    """
    points = index_stops_with_geometry(run_reference_sql(data_dir, "stop_points"))
    calls = [
        c | {"at": (c["feed_id"], c["stop_id"])}
        for c in run_reference_sql(data_dir, "stop_events")
    ]
    calls = [
        call
        for call in calls
        if call["stop_sequence"] is not None and call["at"] in points
    ]
    served_stops = {call["at"] for call in calls}
    edges = [
        (("alighted", a), ("there", b), int(-(-metres // 1)).__add__)
        for a, b in product(served_stops, served_stops)
        if (metres := haversine_metres(points[a]["geometry"], points[b]["geometry"]))
        <= 400
    ]
    edges += [
        (
            ("there", a["at"]),
            ("alighted", b["at"]),
            partial(ride, a["departure_s"], b["arrival_s"]),
        )
        for trip in group_by_keys(calls, "feed_id", "trip_id").values()
        for a, b in permutations(trip, 2)
        if a["stop_sequence"] < b["stop_sequence"]
        and 28800 <= (a["departure_s"] or 0) <= (b["arrival_s"] or 0) <= 31500
    ]
    return {
        origin: {
            stop: time_s - 28800
            for (state, stop), time_s in propagate_min_labels(
                {("alighted", origin): 28800}, edges
            ).items()
            if state == "there" and stop != origin and time_s <= 31500
        }
        for origin in served_stops
    }


def test_accessibility_and_travel_time_matrix_match_reference(
    spark, odd_data, tmp_path
):
    expected = reference_travel_times(odd_data)
    actual = collect_sorted_tuples(
        stop_accessibility(spark, odd_data, output_dir=str(tmp_path)).drop("geometry")
    )
    assert actual == [
        (
            *origin,
            *(
                sum(time <= limit for time in times.values())
                for limit in (900, 1800, 2700)
            ),
            pytest.approx(mean(times.values())) if times else None,
        )
        for origin, times in sorted(expected.items())
    ]
    (folder,) = read_live_folders(tmp_path)
    pairs = sorted(
        (*a, *b, time) for a, times in expected.items() for b, time in times.items()
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/matrix")) == pairs
    assert any(from_feed != to_feed for from_feed, _, to_feed, _, _ in pairs)
