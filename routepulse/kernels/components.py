"""Connected components of a bounded-size block of edges, using vectorized union-find."""

import numpy as np


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return `roots`, the smallest node in each node's component, updated for new edges `a`-`b`."""
    roots, a, b = roots.copy(), roots[a], roots[b]
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots


def find_component_roots(
    endpoints: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct node and its component's lowest-ranked node, as `endpoints` indices.

    `endpoints` holds the source node ids of all edges, followed by their destination node ids.
    `ranks` is aligned with it.
    """
    _, first_indices, nodes = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    roots = union_components(
        np.arange(len(rank_order)), *np.split(np.argsort(rank_order)[nodes], 2)
    )
    return first_indices[rank_order], first_indices[rank_order[roots]]
