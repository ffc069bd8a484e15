"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner-product range search.

An extra coordinate projects all stored vectors onto a sphere, and queries are padded with 0. The
query-to-vector distance then decreases as the inner product increases, so a score window maps to an
annulus around the query. Each node assigns its vectors to the nearest of several split points and
stores the distance range from every split point to every subtree. A subtree is pruned if one of its
ranges rules out every annulus. Distances are used only for pruning; leaves get exact integer scores.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Exclusive upper bound on squared norms, and therefore on all scores.
MAX_SCORE = 1 << 62

# Distances come from a difference of squares, so allow this rounding error relative to the norms.
_ROUNDING_TOLERANCE = 1e-5
_CANDIDATES_PER_SPLIT = 3
_MAX_ROUTING_DEPTH = 24
_SENTINEL_ID = np.iinfo(np.int64).max


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("vd,vd->v", vectors, vectors)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = _squares(points)[:, None] + _squares(others) - 2 * points @ others.T
    return np.sqrt(np.maximum(squared, 0))


def select_split_points(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `count` distinct points by farthest-first traversal of a random sample."""
    candidates = points[rng.permutation(len(points))[: _CANDIDATES_PER_SPLIT * count]]
    selected = []
    min_sq_dists = np.full(len(candidates), np.inf)
    while len(selected) < count and min_sq_dists.max() > 0:
        selected.append(candidates[min_sq_dists.argmax()])
        min_sq_dists = np.minimum(min_sq_dists, _squares(candidates - selected[-1]))
    return np.array(selected)


class BoundedVectorSpace(NamedTuple):
    """The space of vectors whose squared norm is at most `squared_radius`."""

    squared_radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        extra_coord = np.sqrt(np.maximum(self.squared_radius - _squares(vectors), 0))
        return np.column_stack([vectors, extra_coord])


class SplitNode(NamedTuple):
    """Distances from split point `i` to subtree `j` span `nearest[i, j]` to `farthest[i, j]`."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to each subtree."""
        lower = np.zeros((len(queries), self.nearest.shape[1]))
        upper = np.full(lower.shape, np.inf)
        for dist, near, far in zip(
            pairwise_distances(self.points, queries)[..., None], *self[1:]
        ):
            lower = np.maximum(lower, np.maximum(dist - far, near - dist))
            upper = np.minimum(upper, dist + far)
        return lower, upper


class Rows(NamedTuple):
    """Integer `vectors` with their `ids` and `labels`."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> "Rows":
        return Rows(*(column[indices] for column in self))


class TopKSearch:
    """Tracks the top `k` rows for each anchor and score window.

    `lows` and `highs` are inclusive bounds indexed by (anchor, window). Once a window has `k`
    results, its lower bound is raised to the k-th best score, which narrows the annulus. Rows must
    have the anchor's label if `same_label` is true, and a different label otherwise.
    """

    def __init__(
        self,
        space: BoundedVectorSpace,
        anchors: Rows,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self.anchors = anchors
        self.lows = lows.copy()
        self.highs = highs
        self.queries = np.pad(anchors.vectors.astype(float), ((0, 0), (0, 1)))
        self.scores = np.full((lows.size, k), -MAX_SCORE)
        self.ids = np.full((lows.size, k), _SENTINEL_ID)
        self.scored_pairs = 0
        self._same_label = same_label
        self._squared_sums = (_squares(self.queries) + space.squared_radius)[:, None]
        # float64 matmul is much faster, and is exact as long as every sum fits in 53 bits.
        self._exact_type = (
            float if self._squared_sums.max(initial=0) < 2**53 else np.int64
        )

    def meets(
        self, active: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return whether each `active` anchor has an annulus that overlaps its distance bounds."""
        sums = self._squared_sums[active]
        lows = self.lows[active]
        highs = self.highs[active]
        inner, outer = (
            np.sqrt(np.maximum(sums - 2.0 * score, 0)) for score in (highs, lows)
        )
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(sums)
        overlaps = (lower[:, None] <= outer + tolerance) & (
            upper[:, None] >= inner - tolerance
        )
        return (overlaps & (lows <= highs)).any(axis=1)

    def score_leaf(self, active: np.ndarray, leaf: Rows) -> None:
        anchors = self.anchors.take(active)
        lows = self.lows[active]
        highs = self.highs[active]
        products = np.matmul(anchors.vectors, leaf.vectors.T, dtype=self._exact_type)
        self.scored_pairs += products.size
        min_scores = np.where(lows <= highs, lows, MAX_SCORE).min(axis=1, keepdims=True)
        label_mask = (anchors.labels[:, None] == leaf.labels) == self._same_label
        row, column = np.nonzero(
            (products >= min_scores.astype(self._exact_type)) & label_mask
        )
        scores = products[row, column, None].astype(np.int64)
        ids = leaf.ids[column, None]

        slots = active[row, None] * lows.shape[1] + np.arange(lows.shape[1])
        eligible = (
            (scores >= lows[row])
            & (scores <= highs[row])
            & (ids != anchors.ids[row, None])
        )
        is_better = (scores > self.scores[slots, -1]) | (ids < self.ids[slots, -1])
        pair, window = np.nonzero(eligible & is_better)
        self._keep_best(slots[pair, window], scores[pair, 0], ids[pair, 0])

    def _keep_best(
        self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated = np.unique(slots)
        k = self.scores.shape[1]
        slots = np.append(slots, updated.repeat(k))
        scores = np.append(scores, self.scores[updated])
        ids = np.append(ids, self.ids[updated])
        ranked = np.lexsort([ids, -scores, slots])
        top_k = ranked[np.searchsorted(slots[ranked], updated)[:, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self.lows.flat[updated] = np.maximum(
            self.lows.flat[updated], self.scores[updated, -1]
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor ID, window index, row ID and score of every match."""
        slots, ranks = np.nonzero(self.scores > -MAX_SCORE)
        anchors, windows = np.divmod(slots, self.lows.shape[1])
        ids = self.ids[slots, ranks]
        scores = self.scores[slots, ranks]
        return self.anchors.ids[anchors], windows, ids, scores


class _Node(NamedTuple):
    split: SplitNode
    subtrees: list["_Node | Rows"]


class GnatTree:
    """An index of `rows` with up to `degree` split points per node and `leaf_size` rows per leaf."""

    def __init__(
        self,
        space: BoundedVectorSpace,
        rows: Rows,
        degree: int,
        leaf_size: int,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)

        def build_subtree(rows: Rows, points: np.ndarray) -> _Node | Rows:
            if len(points) <= leaf_size:
                return rows
            fanout = min(degree, math.ceil(len(points) / leaf_size))
            split_points = select_split_points(points, fanout, rng)
            dists = pairwise_distances(points, split_points)
            branches = dists.argmin(axis=1)
            if np.bincount(branches).max() > len(points) - max(
                fanout, len(points) // degree
            ):
                # No hyperplane separates duplicate or equidistant points, so split at random.
                # The distance ranges are valid for any assignment.
                branches = rng.permutation(len(points)) % fanout
            groups = [
                np.flatnonzero(branches == branch) for branch in np.unique(branches)
            ]
            ranges = (
                [agg(dists[idx], axis=0) for idx in groups] for agg in (np.min, np.max)
            )
            split = SplitNode(split_points, *map(np.column_stack, ranges))
            return _Node(
                split, [build_subtree(rows.take(idx), points[idx]) for idx in groups]
            )

        self._root = build_subtree(rows, space.lift(rows.vectors))

    def answer(self, search: TopKSearch) -> None:
        """Run `search` for all anchors in one traversal, pruning subtrees per anchor."""

        def visit(node: _Node | Rows, active: np.ndarray) -> None:
            if isinstance(node, Rows):
                return search.score_leaf(active, node)
            lower, upper = node.split.bounds(search.queries[active])
            for branch in np.argsort(lower.sum(axis=0)):
                remaining = active[
                    search.meets(active, lower[:, branch], upper[:, branch])
                ]
                if len(remaining):
                    visit(node.subtrees[branch], remaining)

        visit(self._root, np.arange(len(search.queries)))


class _Fork(NamedTuple):
    """An internal node of a routing tree.

    Branch `j` covers the cells from `borders[j]` up to, but excluding, `borders[j + 1]`.
    `below[j]` is its child node, or None if the branch is a single cell.
    """

    points: np.ndarray
    first_pair: int
    borders: list[int]
    below: list["_Fork | None"]

    def own(self, ranges: np.ndarray) -> np.ndarray:
        """Return this node's view of the tree's ranges, indexed by (split point, branch)."""
        fanout = len(self.points)
        return ranges[self.first_pair : self.first_pair + fanout**2].reshape(
            fanout, fanout
        )

    def only(self, branches: np.ndarray) -> np.ndarray:
        return branches[:, None] == np.arange(len(self.points))


class RoutingTree:
    """The upper levels of a tree too large for a single task. Its leaves are called `cells`.

    Split points are drawn from a sample, and subtrees are split until they hold about `cell_size`
    sampled rows. Distance ranges for the (split point, subtree) `pairs` are computed over all rows.
    """

    def __init__(self, sample: np.ndarray, cell_size: int, degree: int, seed: int = 0):
        self.cells = self.pairs = 0
        rng = np.random.default_rng(seed)

        def build_subtree(points: np.ndarray, depth: int) -> _Fork | None:
            fanout = (
                min(degree, round(len(points) / cell_size))
                if depth < _MAX_ROUTING_DEPTH
                else 1
            )
            if (
                fanout < 2
                or len(split_points := select_split_points(points, fanout, rng)) < 2
            ):
                self.cells += 1
                return None
            node = _Fork(split_points, self.pairs, [self.cells], [])
            self.pairs += len(split_points) ** 2
            branches = pairwise_distances(points, split_points).argmin(axis=1)
            for branch in range(len(split_points)):
                node.below.append(build_subtree(points[branches == branch], depth + 1))
                node.borders.append(self.cells)
            return node

        self._root = build_subtree(sample, 0)

    def _descend(
        self, num_rows: int, mask_fn: Callable[[_Fork, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell, row indices), routing rows down the branches selected by `mask_fn`."""
        stack = [(self._root, 0, np.arange(num_rows))]
        while stack:
            node, cell, rows = stack.pop()
            if len(rows) and node is None:
                yield cell, rows
            elif len(rows):
                stack += zip(
                    node.below,
                    node.borders,
                    (rows[mask] for mask in mask_fn(node, rows).T),
                )

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a cell by following the nearest split point at each level."""

        def select_nearest(node: _Fork, rows: np.ndarray) -> np.ndarray:
            return node.only(
                pairwise_distances(points[rows], node.points).argmin(axis=1)
            )

        cells = np.zeros(len(points), np.int64)
        for cell, rows in self._descend(len(points), select_nearest):
            cells[rows] = cell
        return cells

    def empty_ranges(self) -> np.ndarray:
        """Return the initial minimum and maximum distance of each pair, before any row is added."""
        return np.repeat([[np.inf], [-np.inf]], self.pairs, axis=1)

    def widen(self, ranges: np.ndarray, points: np.ndarray, cells: np.ndarray) -> None:
        """Expand `ranges` in place to cover `points` at every ancestor of their `cells`."""

        def update_ranges(node: _Fork, rows: np.ndarray) -> np.ndarray:
            dists = pairwise_distances(points[rows], node.points)
            branches = np.searchsorted(node.borders, cells[rows], "right") - 1
            np.minimum.at(node.own(ranges[0]).T, branches, dists)
            np.maximum.at(node.own(ranges[1]).T, branches, dists)
            return node.only(branches)

        for _ in self._descend(len(points), update_ranges):
            pass

    def route(
        self, ranges: np.ndarray, search: TopKSearch
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell, anchor indices) for the anchors that are not pruned above that cell."""

        def select_reachable(node: _Fork, active: np.ndarray) -> np.ndarray:
            split = SplitNode(node.points, *map(node.own, ranges))
            lower, upper = split.bounds(search.queries[active])
            return np.column_stack(
                [search.meets(active, *bounds) for bounds in zip(lower.T, upper.T)]
            )

        return self._descend(len(search.queries), select_reachable)
