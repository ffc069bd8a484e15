"""Check graph jobs against brute force. Small block sizes force large feeds to be partitioned."""

import random
from itertools import permutations

import pytest
from routepulse.operators.components import connected_components, assign_link_blocks
from routepulse.operators.graphs import assign_blocks
from routepulse.operators.stops import find_station_roots
from routepulse.plans import network as jobs
from routepulse.sources.tables import load_feed
from tests import brute_force
from tests.brute_force import group_by_keys
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    rows,
    collect_sorted_tuples,
)
from tests.samples import table

DEPARTURE_TIME_S = 8 * 3600


@pytest.fixture(scope="module")
def feed(spark, odd_data):
    return load_feed(spark, odd_data)


@pytest.fixture(scope="module")
def known(odd_data):
    return {
        (stop["feed_id"], stop["stop_id"]): stop
        for stop in run_reference_sql(odd_data, "stop_points")
    }


@pytest.fixture(scope="module")
def calls(odd_data, known):
    return [
        call
        for call in run_reference_sql(odd_data, "stop_events")
        if (call["feed_id"], call["stop_id"]) in known
    ]


@pytest.fixture(scope="module")
def hops(odd_data, known):
    endpoints = [
        ((hop["feed_id"], hop["start_stop_id"]), (hop["feed_id"], hop["end_stop_id"]))
        for hop in run_reference_sql(odd_data, "trip_hops")
    ]
    return [
        (start, end)
        for start, end in endpoints
        if start in known and end in known and start != end
    ]


@pytest.fixture(scope="module")
def origins(odd_data):
    return {
        row["feed_id"]: row["stop_id"]
        for row in run_reference_sql(odd_data, "max_stop_trips")
    }


def build_ride_edges(calls, make_transition):
    trips = group_by_keys(
        (call for call in calls if call["stop_sequence"] is not None),
        "feed_id",
        "trip_id",
    )
    return [
        (
            (feed_id, boarding["stop_id"]),
            (feed_id, alighting["stop_id"]),
            make_transition(boarding["departure_s"], alighting["arrival_s"]),
        )
        for (feed_id, _), trip in trips.items()
        for boarding, alighting in permutations(trip, 2)
        if boarding["stop_sequence"] < alighting["stop_sequence"]
    ]


def make_origins_df(spark, origins):
    return spark.createDataFrame(
        list(origins.items()), "feed_id string, origin_id string"
    )


def test_network_components_match_reference(spark, odd_data, calls, hops):
    labels = {(call["feed_id"], call["stop_id"]): call["stop_id"] for call in calls}
    edges = [
        (*endpoints, lambda label: label)
        for hop in hops
        for endpoints in (hop, hop[::-1])
    ]
    memberships = [
        (*stop, label)
        for stop, label in brute_force.propagate_min_labels(labels, edges).items()
    ]
    expected = [
        (*row, sum(other[::2] == row[::2] for other in memberships))
        for row in memberships
    ]
    assert collect_sorted_tuples(jobs.network_components(spark, odd_data)) == sorted(
        expected
    )


def test_connected_components_across_multiple_blocks(spark):
    rng = random.Random(0)
    links = [(n, n + 1) for n in range(600) if n % 200] + [
        (1000, n) for n in range(1000, 1300)
    ]
    links += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    graph = spark.createDataFrame(links, "a int, b int")
    components = group_by_keys(
        rows(connected_components(graph, block_links=150)), "root"
    )
    edges = [
        (*endpoints, lambda label: label)
        for link in links
        for endpoints in (link, link[::-1])
    ]
    expected = brute_force.propagate_min_labels(
        {node: node for link in links for node in link}, edges
    )
    members = [[row["node"] for row in component] for component in components.values()]
    node_labels = [(node, min(nodes)) for nodes in members for node in nodes]
    assert sorted(node_labels) == sorted(expected.items())


def test_skewed_hubs_and_routes_are_split_across_blocks(spark):
    hub_links = spark.range(4000).selectExpr("-1 - id % 4 AS a", "id AS b")
    calls = hub_links.selectExpr(
        "'' AS feed_id", "STRING(least(b, 9)) AS route_id", "b AS trip_id"
    )
    for blocks in (
        assign_link_blocks(hub_links, [], 0, 100),
        assign_blocks(calls, "trip_id", 100),
    ):
        assert collect_sorted_tuples(
            blocks.groupBy("block").count(), "max(count) <= 400"
        ) == [(True,)]


def test_centrality_matches_reference_pagerank(spark, odd_data, hops):
    expected = [
        {"feed_id": feed_id, "stop_id": stop, "score": score}
        for feed_id in {start[0] for start, _ in hops}
        for stop, score in brute_force.page_rank(
            [(start[1], end[1]) for start, end in hops if start[0] == feed_id],
            iterations=20,
        ).items()
    ]
    assert_same_rows(jobs.stop_centrality(spark, odd_data), expected)


def test_station_roots_handle_long_chains_and_cycles(spark, feed, known):
    parents = {f"c{n}": f"c{n + 1}" for n in range(20)} | {
        "x": "y",
        "y": "x",
        "z": "x",
        "me": "me",
    }
    hierarchy_df = table(
        spark,
        "stops",
        ({"stop_id": s, "parent_station": p} for s, p in parents.items()),
    )
    parent_by_stop = {("town", stop): parent for stop, parent in parents.items()}
    parent_by_stop |= {key: stop["parent_station"] for key, stop in known.items()}

    def find_root(feed_id, stop):
        for depth in range(len(parent_by_stop)):
            if (feed_id, parent_by_stop[feed_id, stop]) not in parent_by_stop:
                return stop, depth, False
            stop = parent_by_stop[feed_id, stop]
        return None, None, True

    expected = sorted((*stop, *find_root(*stop)) for stop in parent_by_stop)
    assert (
        collect_sorted_tuples(find_station_roots(feed.stops.union(hierarchy_df)))
        == expected
    )
