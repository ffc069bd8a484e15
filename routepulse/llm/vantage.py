"""Vantage-point trees over 64-bit fingerprints.

Each node partitions its points into rings by Hamming distance to a vantage point. By the triangle
inequality, a query at distance `d` from that point is at least `|d - r|` from every point in ring
`r`. Over all 64 bits this prunes almost nothing, because nearly all distances are close to 32. Each
level therefore measures distance on a disjoint bit slice, and lower bounds are summed along a path.

The search is split across several trees. Each starts at a different bit offset and limits a path to
a prorated share of the maximum distance. By the cycle lemma, any close pair stays within that limit
in at least one tree (Qin and Xiao, "Pigeonring", 2018), so there are no false negatives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from routepulse.kernels.components import union_components
from routepulse.llm.texts import sizes_to_offsets

FINGERPRINT_BITS = 64

_MAX_FRONTIER_SIZE = 1 << 16


class TreeLevel(NamedTuple):
    """The bit mask for one level and the maximum cumulative distance allowed after it."""

    mask: int
    allowance: int


def build_forest_levels(
    max_distance: int, num_trees: int, slice_bits: int
) -> list[list[TreeLevel]]:
    """Build the levels of each tree in a forest that finds all pairs within `max_distance`."""
    segments = np.array_split(np.arange(FINGERPRINT_BITS), num_trees)
    return [
        [
            TreeLevel(
                sum(1 << bit for bit in bits.tolist()), step * max_distance // num_trees
            )
            for step, segment in enumerate(segments[start:] + segments[:start], 1)
            for bits in np.array_split(segment, math.ceil(len(segment) / slice_bits))
        ]
        for start in range(num_trees)
    ]


class VantagePointTree:
    """A tree over `points`, split until leaves hold at most `leaf_size` points or levels run out.

    Every ring has a child node, even if empty, so any fingerprint maps to exactly one leaf.
    """

    def __init__(self, points: np.ndarray, levels: list[TreeLevel], leaf_size: int):
        self.levels = levels
        self.leaf_of = np.zeros(len(points), np.int64)
        self.leaves = 0
        # Per depth: each node's internal-node index, or the bitwise complement of its leaf index.
        self._codes: list[np.ndarray] = []
        self._vantages: list[np.ndarray] = []

        point_ids = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        num_nodes = 1
        for depth in range(len(levels) + 1):
            is_internal = (np.bincount(nodes, minlength=num_nodes) > leaf_size) & (
                depth < len(levels)
            )
            codes = np.where(
                is_internal,
                np.cumsum(is_internal) - 1,
                ~(self.leaves + np.cumsum(~is_internal) - 1),
            )
            self._codes.append(codes)
            self.leaves += int((~is_internal).sum())
            nodes = codes[nodes]
            self.leaf_of[point_ids[nodes < 0]] = ~nodes[nodes < 0]
            point_ids = point_ids[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if not len(point_ids):
                break
            vantage_points = points[point_ids[np.unique(nodes, return_index=True)[1]]]
            self._vantages.append(vantage_points)
            num_rings = levels[depth].mask.bit_count() + 1
            nodes = nodes * num_rings + self._distances(depth, points[point_ids], nodes)
            num_nodes = len(vantage_points) * num_rings

    def _distances(
        self, depth: int, points: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        diff_bits = (points ^ self._vantages[depth][nodes]) & np.uint64(
            self.levels[depth].mask
        )
        return np.bitwise_count(diff_bits).astype(np.int16)

    def reach(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, leaf, lower bound) for all leaves that are not pruned.

        The bound is 0 only for the leaf that the query itself maps to.
        """
        zeros = np.zeros(len(queries), np.int16)
        stack = [(0, np.arange(len(queries)), zeros, zeros)]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (depth, *(column[_MAX_FRONTIER_SIZE:] for column in frontier))
                )
            query_ids, nodes, bounds = (
                column[:_MAX_FRONTIER_SIZE] for column in frontier
            )
            nodes = self._codes[depth][nodes]
            if (is_leaf := nodes < 0).any():
                yield query_ids[is_leaf], ~nodes[is_leaf], bounds[is_leaf]
            if is_leaf.all():
                continue
            query_ids = query_ids[~is_leaf]
            nodes = nodes[~is_leaf]
            bounds = bounds[~is_leaf]
            rings = np.arange(self.levels[depth].mask.bit_count() + 1, dtype=np.int16)
            distances = self._distances(depth, queries[query_ids], nodes)
            bounds = bounds[:, None] + np.abs(distances[:, None] - rings)
            row, ring = np.nonzero(bounds <= self.levels[depth].allowance)
            children = nodes[row] * len(rings) + ring
            stack.append((depth + 1, query_ids[row], children, bounds[row, ring]))


def cluster_close_points(
    points: np.ndarray,
    indexed_ids: np.ndarray,
    levels: list[TreeLevel],
    leaf_size: int = 12,
) -> np.ndarray:
    """Return the lowest index in each point's connected component, without storing the pairs.

    Only pairs with an endpoint in `indexed_ids` (indices into `points`) are searched. A pair is
    close, and so connected, if its distance is within the `allowance` of the last level.
    """
    tree = VantagePointTree(points[indexed_ids], levels, leaf_size)
    indexed_ids = indexed_ids[np.argsort(tree.leaf_of, kind="stable")]
    indexed_points = points[indexed_ids]
    leaf_offsets = sizes_to_offsets(np.bincount(tree.leaf_of, minlength=tree.leaves))
    roots = np.arange(len(points))
    for query_ids, leaves, _ in tree.reach(points):
        cursor = leaf_offsets[leaves]
        end = leaf_offsets[leaves + 1]
        while (has_next := cursor < end).any():
            query_ids = query_ids[has_next]
            cursor = cursor[has_next]
            end = end[has_next]
            is_close = (
                np.bitwise_count(points[query_ids] ^ indexed_points[cursor])
                <= levels[-1].allowance
            )
            src = query_ids[is_close]
            dst = indexed_ids[cursor[is_close]]
            if (roots[src] != roots[dst]).any():
                roots = union_components(roots, src, dst)
            cursor = cursor + 1
    return roots
