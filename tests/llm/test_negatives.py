import math
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from routepulse.llm import negatives
from routepulse.llm.gnat import (
    RoutingTree,
    Rows,
    TopKSearch,
    BoundedVectorSpace,
    GnatTree,
)
from routepulse.llm.negatives import Mining, TreeLayout, mine_hard_negatives
from routepulse.llm.queries import TRAINING_TRIPLES_SQL, training_triples
from routepulse.llm.vectors import visit_blocks
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label string"
TINY_TREE_LAYOUT = TreeLayout(degree=4, leaf_size=8, block_rows=60)


def reference_triples(
    records: list[tuple], anchor_stride: int, mining: Mining = Mining()
) -> list[tuple]:
    rows_by_id = {
        i: ([math.floor(256 * c) for c in vector], label)
        for i, vector, label in records
    }
    triples = []
    for anchor in (i for i in rows_by_id if i % anchor_stride == 0):
        scores = {
            i: sum(a * b for a, b in zip(rows_by_id[anchor][0], x))
            for i, (x, _) in rows_by_id.items()
        }
        ranked = sorted(set(rows_by_id) - {anchor}, key=lambda i: (-scores[i], i))
        candidates = [i for i in ranked if rows_by_id[i][1] != rows_by_id[anchor][1]]
        for positive in [
            i for i in ranked if rows_by_id[i][1] == rows_by_id[anchor][1]
        ][: mining.positives]:
            low, high = (
                scores[positive] * p for p in (mining.low_percent, mining.high_percent)
            )
            negative_ids = [i for i in candidates if low <= 100 * scores[i] <= high][
                : mining.negatives
            ]
            triples += [
                (anchor, positive, rank, i, scores[positive], scores[i])
                for rank, i in enumerate(negative_ids, 1)
            ]
    return sorted(triples)


def run_verified_search(vectors: np.ndarray, windows: np.ndarray, k: int) -> TopKSearch:
    """Run a top-k search and verify its results against a full scan.

    The first `len(windows)` rows are the anchors, each with its own (low, high) score windows.
    """
    rows = Rows(np.arange(len(vectors))[::-1], np.arange(len(vectors)) % 3, vectors)
    space = BoundedVectorSpace(float((vectors.astype(float) ** 2).sum(axis=1).max()))
    anchors = rows.take(np.arange(len(windows)))
    search = TopKSearch(
        space, anchors, windows[..., 0], windows[..., 1], k, same_label=False
    )
    GnatTree(space, rows, degree=6, leaf_size=10).answer(search)
    expected = []
    for anchor_id, label, vector, anchor_windows in zip(*anchors, windows):
        scores = vectors @ vector
        for window_index, (low, high) in enumerate(anchor_windows):
            is_candidate = (rows.labels != label) & (low <= scores) & (scores <= high)
            top_k = sorted(zip(-scores[is_candidate], rows.ids[is_candidate]))[:k]
            expected += [(anchor_id, window_index, i, -score) for score, i in top_k]
    assert list(zip(*search.found())) == expected
    return search


@pytest.mark.parametrize("largest", [0, 2, 300, 10**9])
@pytest.mark.parametrize("width", [1, 4])
def test_tree_search_is_exact_when_scores_equal_window_bounds(largest, width):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (600, width))
    scores = vectors[:40] @ vectors[rng.integers(600, size=8)].T
    run_verified_search(vectors, scores.reshape(40, 4, 2), k=3)


def test_range_pruning_skips_most_pairs_in_structured_data():
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 2 * np.pi, 5000)
    circle = np.floor(1000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    search = run_verified_search(circle, np.tile([[500_000, 950_000]], (50, 1, 1)), k=3)
    assert search.scored_pairs < 0.2 * 50 * 5000


def test_tree_stays_shallow_for_equidistant_points():
    run_verified_search(np.eye(700, dtype=np.int64), np.zeros((5, 1, 2), np.int64), k=2)


@pytest.mark.parametrize("sampled", [0, 40, 2000])
def test_routing_tree_grows_with_sample_and_never_prunes_matching_rows(sampled):
    vectors = np.random.default_rng(2).integers(-300, 301, (6000, 3))
    vectors[::3] = vectors[0]
    space = BoundedVectorSpace(float((vectors**2).sum(axis=1).max()))
    points = space.lift(vectors)
    routing_tree = RoutingTree(points[:sampled], cell_size=4, degree=4)
    cells = routing_tree.cells_of(points)
    ranges = routing_tree.empty_ranges()
    assert routing_tree.cells >= max(sampled // 8, 1)
    for batch in np.array_split(np.arange(len(points)), 3):
        routing_tree.widen(ranges, points[batch], cells[batch])

    scores = vectors[:30] @ vectors.T
    upper_bounds = scores[:, -2:]
    anchors = Rows(np.arange(30), np.zeros(30), vectors[:30])
    visited = np.zeros((30, routing_tree.cells), bool)
    for cell, anchor_indices in routing_tree.route(
        ranges, TopKSearch(space, anchors, upper_bounds - 50, upper_bounds, 1, False)
    ):
        visited[anchor_indices, cell] = True
    score_gaps = upper_bounds[:, None] - scores[..., None]
    assert visited[:, cells][((0 <= score_gaps) & (score_gaps <= 50)).any(axis=2)].all()
    assert sampled < 2000 or visited.mean() < 0.7


def test_stored_embeddings_match_reference_sql(spark, data):
    path = f"{data}/embeddings.parquet"
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW labelled AS FROM '{path}'")
        expected = pa.table(db.sql(TRAINING_TRIPLES_SQL)).to_pylist()
    assert len(expected) > 100
    assert_same_rows(training_triples(spark.read.parquet(path)), expected)


def test_prunes_distant_blocks_and_splits_duplicate_vectors(spark, monkeypatch):
    rng, calls = np.random.default_rng(1), []
    angles = np.append(rng.uniform(0, 2 * np.pi, 800), [1.0] * 400)
    records = [
        (i, [math.cos(a), math.sin(a)], "aab"[i % 3]) for i, a in enumerate(angles)
    ]

    def spy_visit_blocks(indexed_df, probes_df, *args):
        calls.append(
            (
                collect_sorted_tuples(indexed_df.groupBy("block").count(), "count"),
                probes_df.count(),
            )
        )
        return visit_blocks(indexed_df, probes_df, *args)

    monkeypatch.setattr(negatives, "visit_blocks", spy_visit_blocks)
    df = spark.createDataFrame(records, SCHEMA)
    result_df = mine_hard_negatives(
        df, col("vec_id") % 20 == 0, layout=TINY_TREE_LAYOUT
    )
    assert collect_sorted_tuples(result_df) == reference_triples(records, 20)
    for block_sizes, _ in calls:
        assert (
            np.sum(block_sizes) == len(records)
            and np.max(block_sizes) < 2 * TINY_TREE_LAYOUT.block_rows
        )
    block_sizes, probe_count = calls[-1]
    assert probe_count < 0.7 * 60 * len(block_sizes)


def test_blocks_probed_per_anchor_stay_bounded_as_structured_data_grows(
    spark, monkeypatch
):
    probe_counts = []

    def spy_visit_blocks(indexed_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return visit_blocks(indexed_df, probes_df, *args)

    monkeypatch.setattr(negatives, "visit_blocks", spy_visit_blocks)
    for size, layout in [
        (1000, TINY_TREE_LAYOUT),
        (20_000, TINY_TREE_LAYOUT),
        (1000, replace(TINY_TREE_LAYOUT, sample_bytes=1)),
    ]:
        angles = np.random.default_rng(size).uniform(0, 2 * np.pi, size)
        circle = 1000 * np.column_stack([np.cos(angles), np.sin(angles)])
        records = [
            (i, vector, "abc"[i % 3]) for i, vector in enumerate(circle.tolist())
        ]
        is_anchor = col("vec_id") % (size // 20) == 0
        result_df = mine_hard_negatives(
            spark.createDataFrame(records, SCHEMA), is_anchor, layout=layout
        )
        assert collect_sorted_tuples(result_df) == reference_triples(
            records, size // 20
        )
    small_table_probes, large_table_probes, probes_without_routing = probe_counts[1::2]
    assert large_table_probes < 2 * small_table_probes < probes_without_routing


def test_handles_edge_case_and_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], "a"),
        (1, [100 / 256], "a"),
        (2, [0.0, 1.0], "a"),
        (3, [-1.0], "a"),
    ]
    valid_rows += [(10 + n, [n / 256, 0.0, 7.0], "b") for n in (49, 50, 95, 96)]
    valid_rows += [
        (4, [], "b"),
        (5, [-0.7], "b"),
        (6, [0.0], "alone"),
        (7, [4e6], "c"),
        (8, [5e6], "c"),
    ]
    valid_rows += [(9, [3e6], "b")]
    invalid_rows = [
        (None, [0.3], "b"),
        (20, [0.3], None),
        (21, None, "b"),
        (22, [0.3, None], "b"),
    ]
    invalid_rows += [
        (23, [0.3, math.nan], "b"),
        (24, [math.inf], "a"),
        (25, [1e30], "a"),
    ]
    invalid_rows += [valid_rows[0], (1, [5.0], "a")]
    df = add_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA),
        "x",
        "cell",
        "is_anchor",
    )
    mining = Mining(positives=4, negatives=2)
    actual = collect_sorted_tuples(mine_hard_negatives(df, lit(True), mining))
    assert actual == reference_triples(valid_rows, 1, mining)
    assert [row[3] for row in actual if row[0] == 0] == [105, 60, 4, 6]
    assert mine_hard_negatives(df, lit(False)).count() == 0
    assert mine_hard_negatives(df.limit(0), lit(True)).count() == 0
