"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

A k-means tree is fitted on a sample, and every vector is assigned to a leaf. A sample of queries is
first searched exactly; the number of leaves to probe is then increased until those queries reach
the target recall. Clustered vectors need few probes. Unstructured vectors require probing most
leaves, as with any index.

Adjacent leaves are grouped into shards, and large shards are split into blocks. Each block is
shuffled once. Its task splits oversized leaves into subtrees and streams the queries through them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from routepulse.llm.kmeans_tree import KMeansTree
from routepulse.llm.leaf_search import SearchBlock
from routepulse.llm.texts import sizes_to_offsets
from routepulse.llm.vectors import (
    ALL_FINITE,
    QueryHandler,
    as_matrix,
    choose_block_size,
    slice_batches,
    visit_blocks,
)
from routepulse.relational import with_columns, over, aggregate_by
from routepulse.workspace import (
    create_empty_table,
    scratch_table,
    pickle_by_value,
    spread,
)

_NEIGHBOUR_SCHEMA = {
    "query_id": "long",
    "rank": "int",
    "vec_id": "long",
    "score": "double",
}
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int, promise double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for building and searching the index.

    At most `sample_size` vectors and `calibration_queries` queries are collected to the driver.
    Leaves are fitted to `leaf_size` vectors and split further if assigned more than `leaf_rows`.
    Each task holds about `block_rows` vectors at a time, or fewer if needed to give every task a
    block.
    """

    recall: float = 0.95
    branching: int = 16
    leaf_size: int = 96
    leaf_rows: int = 512
    sample_size: int = 1 << 15
    calibration_queries: int = 256
    block_rows: int = 1 << 15
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and null, empty, zero or non-finite vectors, then deduplicate by id."""
    valid_vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {ALL_FINITE} AND exists(embedding, x -> x <> 0)"
    )
    return scratch_table(
        aggregate_by(valid_vectors, ["vec_id"], embedding="min(embedding)")
    )


def _sample(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    ids = (
        vectors.select("vec_id")
        .orderBy(xxhash64(lit(seed), "vec_id"), "vec_id")
        .limit(size)
    )
    return vectors.join(broadcast(ids), "vec_id", "semi")


class VectorIndex:
    """A k-means tree index that materializes `vectors` with their leaf assignments.

    Each id must have exactly one vector of at most `width` finite elements.
    """

    def __init__(self, vectors: DataFrame, width: int, config: TreeSearchConfig):
        self.grow = partial(
            KMeansTree,
            branching=config.branching,
            leaf_size=config.leaf_size,
            seed=config.seed,
        )
        sample = _sample(vectors, config.sample_size, config.seed).toArrow()
        tree = self.grow(as_matrix(sample["embedding"], width))

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaf_of(as_matrix(batch["embedding"], width))
                yield batch.append_column("leaf", pa.array(leaves))

        schema = vectors.selectExpr("*", "int(NULL) AS leaf").schema
        self.stored = scratch_table(
            vectors.mapInArrow(pickle_by_value(assign_leaves), schema)
        )
        self.sizes = np.zeros(tree.leaves, np.int64)
        for leaf, size in self.stored.groupBy("leaf").count().collect():
            self.sizes[leaf] = size
        block_rows = choose_block_size(
            vectors.sparkSession, self.sizes.sum(), config.block_rows
        )
        self.shard_of = np.unique(
            sizes_to_offsets(self.sizes)[:-1] // block_rows, return_inverse=True
        )[1]
        blocks_per_shard = np.maximum(
            np.round(np.bincount(self.shard_of, self.sizes) / block_rows), 1
        )
        self.first_blocks = sizes_to_offsets(blocks_per_shard.astype(int))
        self.tree = tree
        self.width = width
        self.search = config

    def _route(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Return one row per query and block, with the `leaves` to probe.

        `bar` is the lowest priority among all leaves the query probes, or -inf for a full scan.
        """
        tree = self.tree
        width = self.width
        leaf_sizes = self.sizes.tolist()
        leaf_to_shard = self.shard_of
        block_offsets = self.first_blocks.tolist()

        def select_leaves(query: np.ndarray) -> np.ndarray:
            leaves, num_candidates = [], 0
            for leaf in (
                tree.best_bins(query)
                if num_probes < tree.leaves
                else range(tree.leaves)
            ):
                leaves.append(leaf)
                num_candidates += leaf_sizes[leaf]
                if len(leaves) >= num_probes and num_candidates > k:
                    break
            return np.sort(leaves)

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            query_matrix = as_matrix(batch["embedding"], width)
            row_indices = []
            routes = []
            for row_index, (query, priorities) in enumerate(
                zip(query_matrix, tree.promises(query_matrix))
            ):
                leaves = select_leaves(query)
                min_priority = (
                    priorities[leaves].min() if len(leaves) < tree.leaves else -np.inf
                )
                shards, starts = np.unique(leaf_to_shard[leaves], return_index=True)
                for shard, shard_leaves in zip(shards, np.split(leaves, starts[1:])):
                    blocks = range(block_offsets[shard], block_offsets[shard + 1])
                    routes += [(block, shard_leaves, min_priority) for block in blocks]
                row_indices += [row_index] * (len(routes) - len(row_indices))
            columns = [*batch.take(row_indices).columns, *map(pa.array, zip(*routes))]
            return pa.record_batch(
                columns, [*batch.column_names, "block", "leaves", "bar"]
            )

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(route_batch, slice_batches(batches, _QUERY_BATCH_SIZE))

        repartitioned = spread(
            queries.withColumnRenamed("vec_id", "query_id"), "query_id"
        )
        route_columns = (
            "bigint(NULL) AS block",
            "array(bigint(NULL)) AS leaves",
            "double(NULL) AS bar",
        )
        return repartitioned.mapInArrow(
            pickle_by_value(route_partition),
            repartitioned.selectExpr("*", *route_columns).schema,
        )

    def nearest(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Return each query's top `k` neighbours from its first `num_probes` leaves.

        More leaves are probed if needed to cover `k` other vectors. The `leaf` struct holds the
        leaf where the neighbour was found (`number`) and the priority of its node (`promise`).
        """
        leaf_rows = self.search.leaf_rows
        make_block = partial(
            SearchBlock, width=self.width, k=k, leaf_rows=leaf_rows, grow=self.grow
        )

        def build_block_index(block_vectors: pa.Table) -> QueryHandler:
            block = make_block(block_vectors)
            return lambda query_batch: map(
                block.best, slice_batches([query_batch], _QUERY_BATCH_SIZE)
            )

        # The sample size bounds the number of leaves, and therefore the size of these literals.
        start, end = (
            f"from_json('{self.first_blocks[self.shard_of + n].tolist()}', 'array<long>')[leaf]"
            for n in (0, 1)
        )
        indexed_rows = with_columns(
            self.stored, block=f"{start} + pmod(xxhash64(vec_id), {end} - {start})"
        )
        candidates = visit_blocks(
            indexed_rows,
            self._route(queries, num_probes, k),
            build_block_index,
            _CANDIDATE_SCHEMA,
        )
        rank_expr = f"row_number() {over(['query_id'], ['score DESC', 'vec_id'])}"
        ranked = with_columns(candidates, rank=rank_expr).filter(col("rank") <= k)
        return ranked.selectExpr(
            *_NEIGHBOUR_SCHEMA, "struct(leaf AS number, promise) AS leaf"
        )

    def calibrated_visits(self, queries: DataFrame, k: int) -> int:
        """Return how many leaves to probe so sampled recall meets the target with a safety margin."""
        sample = _sample(queries, self.search.calibration_queries, self.search.seed)
        ground_truth = (
            self.nearest(sample, self.tree.leaves, k)
            .select("query_id", "leaf.*")
            .toArrow()
        )
        query_ids, leaves, neighbour_priorities = (
            column.to_numpy() for column in ground_truth.columns
        )
        sample = sample.toArrow().sort_by("vec_id")
        query_matrix, probe_ranks = as_matrix(sample["embedding"], self.width), []
        for query_id, query, priorities in zip(
            sample["vec_id"], query_matrix, self.tree.promises(query_matrix)
        ):
            if (query_mask := query_ids == query_id.as_py()).any():
                # A neighbour is found once its leaf is probed and the priority threshold has
                # dropped to that of its sub-leaf.
                probe_order = list(self.tree.best_bins(query))
                threshold_ranks = np.searchsorted(
                    -priorities[probe_order[:-1]], -neighbour_priorities[query_mask]
                )
                probe_ranks.append(
                    np.maximum(
                        np.argsort(probe_order)[leaves[query_mask]], threshold_ranks
                    )
                )
        if not probe_ranks:
            return 1
        counts, probe_ranks, num_probes = (
            [len(ranks) for ranks in probe_ranks],
            np.concatenate(probe_ranks),
            1,
        )
        while num_probes < self.tree.leaves:
            recalls = (
                np.add.reduceat(probe_ranks < num_probes, sizes_to_offsets(counts)[:-1])
                / counts
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(counts))
                >= self.search.recall
            ):
                break
            num_probes = math.ceil(1.05 * num_probes)
        return num_probes


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Find each query's approximate top `k` neighbours by inner product.

    Both inputs have `vec_id` and `embedding`; the result has `query_id`, `rank`, `vec_id` and
    `score`. A query never matches its own id, and returns all other vectors if there are fewer than
    `k`. Scores are exact, in double precision, with ties broken by the smaller `vec_id`.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or contains a null or
    non-finite element. Duplicate ids are reduced to their smallest vector. Shorter vectors are
    zero-padded. Returns an empty DataFrame if either input is empty.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    widths = [
        df.selectExpr("max(size(embedding))").first()[0] for df in (queries, vectors)
    ]
    if None in widths or k < 1:
        return create_empty_table(vectors.sparkSession, _NEIGHBOUR_SCHEMA)
    index = VectorIndex(vectors, max(widths), config)
    return index.nearest(queries, index.calibrated_visits(queries, k), k).drop("leaf")
