"""Task-local nearest-neighbour search over a single block of stored vectors."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from routepulse.llm.kmeans_tree import KMeansTree
from routepulse.llm.texts import sizes_to_offsets
from routepulse.llm.vectors import as_matrix

_PAIR_BATCH_SIZE = 1024
_SETS_PER_NEIGHBOUR = 8


def _limit_duplicate_vectors(table: pa.Table, width: int, limit: int) -> pa.Table:
    """Sort by `leaf` and keep the `limit` lowest IDs per duplicate vector, as those win ties."""
    table = table.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    keys = np.column_stack([table["leaf"], as_matrix(table["embedding"], width)])
    keys = keys.view(f"V{keys[0].nbytes}").ravel()
    order = np.argsort(keys, kind="stable")
    excess_rows = order[limit:][keys[order[limit:]] == keys[order[:-limit]]]
    return table.take(np.delete(np.arange(len(table)), excess_rows))


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    """Score (query, vector) pairs in a fixed summation order so that duplicates tie exactly."""
    scores = np.empty(len(row))
    for start in range(0, len(row), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "pd,pd->p", queries[row[batch]], vectors[column[batch]]
        )
    return scores


def _top_k_candidates(
    scores: np.ndarray, tolerance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices covering each row's top `k` and scores within `tolerance`."""
    # The maxima of disjoint column sets give a cheap lower bound on the k-th best score.
    num_sets = min(_SETS_PER_NEIGHBOUR * k, scores.shape[1])
    maxima = (
        scores[:, : scores.shape[1] // num_sets * num_sets]
        .reshape(len(scores), -1, num_sets)
        .max(axis=1)
    )
    thresholds = np.fmax(
        -np.sort(-maxima, axis=1)[:, min(k, num_sets) - 1] - tolerance,
        np.finfo(float).min,
    )
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1])


class SearchBlock:
    """A block of (`vec_id`, `embedding`, `leaf`) rows indexed for `k`-nearest-neighbour search.

    Any leaf of the shared tree with more than `leaf_rows` rows in this block is split into a
    subtree built by `grow`, so the number of leaves scales with the table. The resulting final
    leaves are called subleaves, and `twig_starts` holds their row offsets.
    """

    def __init__(
        self,
        table: pa.Table,
        width: int,
        k: int,
        leaf_rows: int,
        grow: Callable[[np.ndarray], KMeansTree],
    ):
        # Keep k + 1 duplicates because one of the top matches may be the query itself.
        table = _limit_duplicate_vectors(
            table.select(["vec_id", "embedding", "leaf"]), width, k + 1
        )
        vectors = as_matrix(table["embedding"], width)
        order = np.arange(len(table))
        self._leaves, starts = np.unique(table["leaf"], return_index=True)
        self._subtrees: list[tuple[KMeansTree | None, np.ndarray]] = []
        for start, end in pairwise([*starts, len(table)]):
            subtree, sizes = None, [end - start]
            if end - start > leaf_rows:
                subleaves = (subtree := grow(vectors[start:end])).leaf_of(
                    vectors[start:end]
                )
                order[start:end] = start + np.argsort(subleaves, kind="stable")
                sizes = np.bincount(subleaves, minlength=subtree.leaves)
            self._subtrees.append((subtree, start + sizes_to_offsets(sizes)))
        self._vectors = vectors[order]
        self._ids = table["vec_id"].to_numpy()[order]
        self._leaf_of = table["leaf"].to_numpy()
        self._k = k
        self.twig_starts = np.concatenate(
            [offsets[:-1] for _, offsets in self._subtrees]
        )

    def _rough_scores(
        self, queries: np.ndarray, probes: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate scores per (query, vector) and priorities per (query, subleaf).

        Vectors that a query does not probe score -inf.
        """
        leaf_ids = probes["leaves"].flatten().to_numpy()
        thresholds = probes["bar"].to_numpy()
        by_leaf = np.argsort(leaf_ids, kind="stable")
        query_rows = np.repeat(
            np.arange(len(queries)), probes["leaves"].value_lengths()
        )[by_leaf]
        spans = (
            np.searchsorted(leaf_ids[by_leaf], self._leaves, s)
            for s in ("left", "right")
        )

        scores = np.full((len(queries), len(self._ids)), -np.inf)
        priorities = np.full((len(queries), len(self.twig_starts)), np.inf)
        subleaf = 0
        for (subtree, offsets), first, last in zip(self._subtrees, *spans):
            rows = query_rows[first:last]
            if subtree:
                subtree_priorities = _ensure_min_candidates(
                    subtree.promises(queries[rows]), np.diff(offsets), self._k
                )
                priorities[rows, subleaf : subleaf + subtree.leaves] = (
                    subtree_priorities
                )
            for start, end in pairwise(offsets):
                active = (
                    rows[priorities[rows, subleaf] >= thresholds[rows]]
                    if subtree
                    else rows
                )
                scores[active, start:end] = queries[active] @ self._vectors[start:end].T
                subleaf += 1
        return scores, priorities

    def best(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top `k` in its `leaves`, skipping subleaves with priority < `bar`.

        Matrix multiplication is fast, but its rounding depends on a vector's position. It is only
        used to prune vectors that miss the top `k` despite any rounding; the rest are rescored.
        """
        vectors = self._vectors
        ids = self._ids
        width = self._vectors.shape[1]
        queries = as_matrix(probes["embedding"], width)
        query_ids = probes["query_id"].to_numpy()
        approx_scores, priorities = self._rough_scores(queries, probes)
        error_bound = 4 * width * np.finfo(float).eps * np.abs(vectors).max(axis=0)
        row, column = _top_k_candidates(
            approx_scores, np.abs(queries) @ error_bound, self._k + 1
        )
        not_self = query_ids[row] != ids[column]
        row, column = row[not_self], column[not_self]
        scores = _inner_products(queries, vectors, row, column)
        ranked = np.lexsort([ids[column], -scores, row])
        top_k = ranked[np.arange(len(row)) - np.searchsorted(row, row) < self._k]
        row, column = row[top_k], column[top_k]
        return pa.record_batch(
            {
                "query_id": query_ids[row],
                "vec_id": ids[column],
                "score": scores[top_k],
                "leaf": self._leaf_of[column],
                "promise": priorities[
                    row, np.searchsorted(self.twig_starts, column, "right") - 1
                ],
            }
        )


def _ensure_min_candidates(
    priorities: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Give each query's top subleaves infinite priority until they cover more than `k` vectors."""
    order = np.argsort(-priorities, axis=1)
    rows, ranks = np.nonzero(sizes[order].cumsum(axis=1) - sizes[order] <= k)
    priorities[rows, order[rows, ranks]] = np.inf
    return priorities
