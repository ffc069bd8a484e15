from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from routepulse.llm import neighbours
from routepulse.llm.kmeans_tree import KMeansTree
from routepulse.llm.leaf_search import SearchBlock
from routepulse.llm.neighbours import (
    TreeSearchConfig,
    VectorIndex,
    find_nearest_neighbours,
)
from routepulse.llm.queries import embedding_neighbours
from routepulse.llm.vectors import visit_blocks
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_k = sorted(set(vectors) - {query_id}, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]
    return results


def assert_recall(actual: list[tuple], vectors: dict, query_ids, k: int):
    expected = exact_neighbours(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    scores = [np.dot(vectors[query_id], vectors[i]) for query_id, _, i, _ in actual]
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_best_bin_first_visits_every_leaf_once():
    sample = np.random.default_rng(0).normal(size=(500, 5))
    tree = KMeansTree(
        np.vstack([sample, sample[:1].repeat(300, axis=0)]), 4, 10, seed=0
    )
    assert sorted(tree.best_bins(sample[3])) == list(range(tree.leaves))
    assert tree.leaves >= 50 and KMeansTree(np.ones((99, 2)), 4, 10, seed=0).leaves == 1


def test_recall_on_stored_embeddings(spark, data):
    vectors = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{data}/embeddings.parquet"), "vec_id", "embedding"
        )
    )
    query_ids = [i for i in vectors if i % 20 == 0]
    assert_recall(
        collect_sorted_tuples(embedding_neighbours(spark, data)), vectors, query_ids, 20
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 12)).repeat(75, axis=0) + 0.2 * rng.normal(
        size=(3000, 12)
    )
    vectors = dict(enumerate((points * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    queries_df = df.filter("vec_id % 20 = 0")
    config = TreeSearchConfig(
        leaf_size=16, sample_size=1500, calibration_queries=60, block_rows=400
    )
    index = VectorIndex(df, 12, config)
    probe_count = index.calibrated_visits(queries_df, 10)
    assert probe_count < index.tree.leaves / 4 and index.sizes.sum() == 3000
    actual = collect_sorted_tuples(
        index.nearest(queries_df, probe_count, 10).drop("leaf")
    )
    assert_recall(actual, vectors, range(0, 3000, 20), 10)


def test_leaf_priorities_are_non_increasing_in_best_bin_order():
    sample = np.random.default_rng(0).normal(size=(500, 5))
    tree = KMeansTree(sample, 4, 10, seed=0)
    for query, priorities in zip(sample[:20], tree.promises(sample[:20])):
        assert (np.diff(priorities[list(tree.best_bins(query))]) <= 0).all()


@pytest.mark.parametrize("rows", [500, 5000])
def test_subleaf_count_scales_with_row_count(rows):
    points = np.random.default_rng(0).normal(size=(rows, 6))
    table = pa.table(
        {"vec_id": range(rows), "embedding": list(points), "leaf": [0] * rows}
    )
    block = SearchBlock(
        table, 6, 5, 100, partial(KMeansTree, branching=4, leaf_size=20, seed=0)
    )
    assert len(block.twig_starts) > rows / 20 and np.diff(block.twig_starts).max() < 100


def test_recall_holds_with_small_sample_and_vectors_are_shuffled_once_per_pass(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def spy_visit_blocks(indexed_df, *args):
        shuffled_row_counts.append(indexed_df.count())
        return visit_blocks(indexed_df, *args)

    monkeypatch.setattr(neighbours, "visit_blocks", spy_visit_blocks)
    points = np.random.default_rng(4).normal(size=(6000, 8))
    df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    config = TreeSearchConfig(
        leaf_size=8, leaf_rows=24, sample_size=300, block_rows=400
    )
    actual = collect_sorted_tuples(
        find_nearest_neighbours(df.filter("vec_id < 2000"), df, 10, config)
    )
    scores = points[:2000] @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, i)
        for query_id, top_k in enumerate(np.argsort(scores)[:, -10:])
        for i in top_k
    }
    assert len(actual) == len(expected) and len(
        {row[::2] for row in actual} & expected
    ) >= 0.9 * len(expected)
    assert shuffled_row_counts == [6000, 6000]


def test_small_index_is_split_into_multiple_shards(spark):
    points = np.random.default_rng(3).normal(size=(3000, 4))
    df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = VectorIndex(df, 4, TreeSearchConfig())
    assert np.bincount(index.shard_of, index.sizes).max() < len(points) / 4


def test_splits_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = {i: [0.1, 0.7, 0.3] for i in range(150)} | {150: [-1.0, 0.0, 0.0]}
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = find_nearest_neighbours(df, df, 3, TreeSearchConfig(block_rows=40))
    expected = exact_neighbours(vectors, vectors, 3)
    assert [row[:3] for row in collect_sorted_tuples(result_df)] == [
        row[:3] for row in expected
    ]


def test_score_rounding_is_independent_of_block_assignment(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=37) * (1 + 2e-16 * rng.integers(-3, 4, (150, 37))).repeat(
        2, axis=0
    )
    df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    queries_df = df.filter("vec_id % 20 = 0")
    index = VectorIndex(df, 37, TreeSearchConfig(block_rows=70))
    ranking = collect_sorted_tuples(
        index.nearest(queries_df, index.tree.leaves, len(points))
    )
    top_k = collect_sorted_tuples(index.nearest(queries_df, index.tree.leaves, 3))
    assert top_k == [row for row in ranking if row[1] <= 3]
    scores = {(query_id, i): score for query_id, _, i, score, _ in ranking}
    assert all(
        scores.get((query_id, i ^ 1), score) == score
        for (query_id, i), score in scores.items()
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [-3.0], 3: [0.0, 1.0, 5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    records = [
        *valid_vectors.items(),
        (1, [1.0, 2.0]),
        (1, [9.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(records, SCHEMA), "leaf", "score", "query_id"
    )
    result_df = find_nearest_neighbours(
        df, df, 20, TreeSearchConfig(leaf_size=1, recall=0)
    )
    assert collect_sorted_tuples(result_df) == exact_neighbours(
        valid_vectors, valid_vectors, 20
    )
    single_row_df = df.filter("vec_id = 2")
    assert find_nearest_neighbours(single_row_df, single_row_df, 20).count() == 0
    assert find_nearest_neighbours(df, df.limit(0), 20).count() == 0
