"""Tests for matching the same physical stop across feeds. All names are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from routepulse import load_feed
from routepulse.operators.matching import match_stops
from tests.brute_force import group_by_keys
from tests.helpers import rows
from tests.samples import save

DEGREES_PER_METRE = 1 / 111_195


def run_stop_matching(spark, folder, input_stops: list[tuple]) -> set[frozenset]:
    """Match (feed, id, name, x, y) stops, with x and y in metres, and return the matched ID groups."""
    records = [
        dict(
            feed_id=feed,
            stop_id=stop,
            stop_name=name,
            stop_lon=x * DEGREES_PER_METRE,
            stop_lat=y * DEGREES_PER_METRE,
        )
        for feed, stop, name, x, y in input_stops
    ]
    results = rows(
        match_stops(load_feed(spark, save(folder, {"stops": records})).stops)
    )
    assert len(results) == len(input_stops)
    groups = group_by_keys(results, "match_feed_id", "match_stop_id")
    for canonical_key, members in groups.items():
        assert canonical_key == min(
            (stop["feed_id"], stop["stop_id"]) for stop in members
        )
        assert {(stop["nfeeds"], stop["nstops"]) for stop in members} == {
            (len(members),) * 2
        }
    return {
        frozenset(stop["stop_id"] for stop in g) for g in groups.values() if len(g) > 1
    }


def test_name_similarity_threshold_increases_with_distance(spark, tmp_path):
    matches = [
        ("Zentralbahnhof", "Centralbahnhof", 3),
        ("Kings Cross", "Kingscross", 3),
        ("新宿駅西口", "JR新宿駅西口", 3),
        ("Łódź Straße", "STRASSE, LODZ", 80),
        ("Old Market", "Exampleton, Old Market", 60),
        ("Old Market", "Old Markte", 60),
        ("Old Market Road", "Old Mkt Rd", 10),
        ("Airport Gate 1", "airport-gate1", 95),
        ("Goethestr. Nord", "Goethestraße Nord", 3),
    ]
    non_matches = [
        ("Park", "Park Hospital East Gate", 90),
        ("Old Market", "Exampleton, Old Market", 95),
        ("Airport Gate 1", "Airport Gate 2", 5),
        ("Harbour North", "Harbour South", 5),
        ("Old Market", "Old Market", 110),
        ("Dock II", "Dock III", 95),
        ("Oak Road", "Oakland Road", 95),
        ("Bahnhof Ost", "Bahnhof Oberstadt", 95),
        (None, None, 0),
        ("?", "?", 0),
    ]
    input_stops = [
        (feed, f"{feed} {n}", name, 5000 * (n + 1) + offset_m, 0)
        for n, (bus_name, rail_name, distance_m) in enumerate(matches + non_matches)
        for feed, name, offset_m in (
            ("bus", bus_name, 0),
            ("rail", rail_name, distance_m),
        )
    ]
    input_stops += [(feed, "unplaced", "Depot", 0, 0) for feed in ("bus", "rail")]
    expected = {frozenset([f"bus {n}", f"rail {n}"]) for n in range(len(matches))}
    assert run_stop_matching(spark, tmp_path, input_stops) == expected


def test_group_has_one_stop_per_feed_and_stays_within_radius(spark, tmp_path):
    street_stops = [
        ("bus", "north", 0, 10),
        ("bus", "south", 0, -10),
        ("tram", "copy", 0, 10),
    ]
    street_stops += [("rail", "up", 3, 12), ("rail", "down", 3, -12)]
    long_chain = [
        ("bus", "a", 0, 0),
        ("rail", "b", 55, 0),
        ("tram", "c", 122, 0),
        ("bus", "d", 180, 0),
    ]
    short_chain = [("bus", "x", 0, 0), ("rail", "y", 50, 0), ("tram", "z", 110, 0)]
    input_stops = [
        (feed, stop, "High Street", 5000 * n + x, y)
        for n, stops in enumerate([street_stops, long_chain, short_chain], 1)
        for feed, stop, x, y in stops
    ]
    expected = [("north", "up", "copy"), ("south", "down"), "ab", "cd", "xy"]
    assert run_stop_matching(spark, tmp_path, input_stops) == set(
        map(frozenset, expected)
    )


def test_precision_and_recall_against_ground_truth(spark, tmp_path):
    rng, input_stops = random.Random(0), []
    name_transforms = [
        str,
        str.upper,
        lambda name: name.replace(" ", ""),
        lambda name: ", ".join(name.split()[::-1]),
        lambda name: f"Exampleton, {name}",
        lambda name: name.replace(rng.choice(name), "x", 1),
    ]
    for number in range(400):
        stem = "".join(
            rng.choices(["bar", "den", "fol", "kim", "lux", "mor", "tav", "wes"], k=3)
        )
        name = (
            f"{stem.title()} {rng.choice(['Lane', 'Mill', 'North', 'South', 'Square'])}"
        )
        x = rng.uniform(1000, 3000)
        y = rng.uniform(1000, 3000)
        for feed in rng.sample("abcd", rng.randint(1, 4)):
            name_variant = rng.choice(name_transforms)(name)
            input_stops.append(
                (
                    feed,
                    f"{number}/{feed}",
                    name_variant,
                    rng.gauss(x, 6),
                    rng.gauss(y, 6),
                )
            )
    ids = sorted(stop[1] for stop in input_stops)
    true_pairs = {(a, b) for a, b in combinations(ids, 2) if a[:-1] == b[:-1]}
    matched_pairs = {
        p
        for g in run_stop_matching(spark, tmp_path, input_stops)
        for p in combinations(sorted(g), 2)
    }
    assert len(matched_pairs & true_pairs) >= max(
        0.99 * len(matched_pairs), 0.9 * len(true_pairs)
    )
