import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.llm.queries import simhash_groups
from routepulse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from routepulse.llm.vantage import (
    VantagePointTree,
    build_forest_levels,
    cluster_close_points,
)
from tests import helpers
from tests.helpers import rows, collect_sorted_tuples
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    make_documents,
    make_duplicate_documents,
    prose,
    add_conflicting_columns,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels, edges = list(range(num_nodes)), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_by_brute_force(points: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return reference_connected_components(
        len(points), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def make_near_duplicate_fingerprints(seed: int, num_centres: int) -> np.ndarray:
    """Generate random fingerprints, each with a neighbour 1-6 bits away, plus one dense cluster."""
    rng = random.Random(seed)

    def flip_bits(point: int, num_bits: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    points = [rng.getrandbits(64) for _ in range(num_centres)] + [0, 2**64 - 1]
    points += [flip_bits(point, rng.randint(1, 6)) for point in points]
    points += [flip_bits(points[0], rng.randint(2, 5)) for _ in range(num_centres // 2)]
    return np.array(list(dict.fromkeys(points)), np.uint64)


@given(st.text("aAbÄä \t\n\x0b\x1c\xa0😀", max_size=40))
@settings(deadline=None)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = prose(0, 35_000) + " tail" * 36_000
    assert compute_fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(
        "tail tail tail tail"
    )


@pytest.mark.parametrize(
    "distance, trees, slice_bits",
    [(4, 4, 4), (4, 1, 64), (4, 5, 2), (3, 2, 8), (0, 1, 4), (6, 4, 3)],
)
def test_forest_clusters_match_brute_force(distance, trees, slice_bits):
    points = make_near_duplicate_fingerprints(trees, 600)
    all_indices = np.arange(len(points))
    edges = [
        edge
        for levels in build_forest_levels(distance, trees, slice_bits)
        for edge in enumerate(
            cluster_close_points(points, all_indices, levels, leaf_size=1).tolist()
        )
    ]
    assert reference_connected_components(len(points), edges) == cluster_by_brute_force(
        points, distance
    )


def test_distance_bounds_prune_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    tree = VantagePointTree(points, build_forest_levels(4, 4, 4)[0], leaf_size=12)
    leaf_sizes = np.bincount(tree.leaf_of, minlength=tree.leaves)
    num_comparisons = sum(
        leaf_sizes[leaves].sum() for _, leaves, _ in tree.reach(points[:500])
    )
    assert num_comparisons < 0.02 * 500 * len(points)


def test_finds_edges_across_shard_boundaries(spark):
    points = make_near_duplicate_fingerprints(9, 1000)
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in signed_points], "fingerprint long"
    )
    edges = collect_sorted_tuples(
        find_spanning_edges(fingerprints_df, SimHashConfig(shard_size=100))
    )
    index_by_point = {point: index for index, point in enumerate(signed_points)}
    actual = reference_connected_components(
        len(points), [(index_by_point[a], index_by_point[b]) for a, b in edges]
    )
    assert actual == cluster_by_brute_force(points, 4)


def test_simhash_groups_match_brute_force(spark, data):
    ids, texts = zip(
        *collect_sorted_tuples(
            spark.read.parquet(f"{data}/documents.parquet"), "doc_id", "text"
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = cluster_by_brute_force(np.array(fingerprints, np.uint64), 4)
    expected = [
        (i, f"{fingerprint:016x}", ids[root])
        for i, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert collect_sorted_tuples(simhash_groups(spark, data)) == expected


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = prose(1, 20_000)
    other_text = prose(2, 50)
    edge_cases = [
        (5, long_text),
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (None, other_text),
    ]
    edge_cases += [(None, other_text), (9, None), (8, ""), (7, " \n")]
    docs_df = add_conflicting_columns(
        make_documents(spark, edge_cases), "fingerprint", "component_id"
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 7)],
        *[(None, 3), (None, None), (None, None)],
    ]
    deduplicated_rows = rows(drop_near_duplicates(docs_df))
    assert sorted(str(row["doc_id"]) for row in deduplicated_rows) == ["3", "7", "None"]
    assert all(row in rows(docs_df) for row in deduplicated_rows)


def test_duplicates_are_reduced_map_side_before_single_text_shuffle(spark, capsys):
    with helpers.settings(spark, LARGE_DATA_SETTINGS):
        deduplicated_df = drop_near_duplicates(
            make_duplicate_documents(spark, "one and the same", 8000)
        )
        deduplicated_df.explain()
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
        )
        deduplicated_df.explain("formatted")
        assert len(re.findall(r"Exchange\nInput.*text#", capsys.readouterr().out)) == 1
        assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
            (0, "one and the same")
        ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
