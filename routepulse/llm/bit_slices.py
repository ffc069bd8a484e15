"""Exact sums of products of integer columns, computed with popcounts over their bit planes."""

import numpy as np

_WORD_BITS = 64


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack unsigned (row, column) values into a (column, plane, word) array, 64 rows per word."""
    n_rows, n_columns = values.shape
    bit_depth = int(values.max(initial=0)).bit_length()
    padded = np.zeros(
        (n_columns, n_rows + -n_rows % _WORD_BITS),
        np.min_scalar_type((1 << bit_depth) - 1),
    )
    padded[:, :n_rows] = values.T
    planes = np.empty((n_columns, bit_depth, padded.shape[1] // _WORD_BITS), np.uint64)
    for plane in range(bit_depth):
        planes[:, plane] = np.packbits(padded & (1 << plane) != 0, axis=1).view(
            np.uint64
        )
    return planes


def _weighted_popcounts(planes: np.ndarray) -> np.ndarray:
    """Return the columns' Gram matrix. Each bit set in both planes p and q adds 2**(p + q)."""
    n_columns, bit_depth, n_words = planes.shape
    exact_dtype = (
        np.int64 if _WORD_BITS * n_words << 2 * bit_depth < 1 << 63 else object
    )
    weights = np.array([1 << plane for plane in range(bit_depth)], exact_dtype)
    upper = np.zeros((n_columns, n_columns), exact_dtype)
    for column, plane in np.ndindex(n_columns, bit_depth):
        popcounts = np.bitwise_count(planes[column, plane] & planes[column:]).sum(
            2, np.uint32
        )
        upper[column, column:] += popcounts.astype(exact_dtype) @ weights << plane
    return (upper + np.triu(upper, 1).T).astype(object)


def compute_moments(values: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of (1, *row) over int64 rows, as Python integers.

    The first row of the result holds the row count and the column sums. Each column is shifted to
    start at 0, so its range determines how many bit planes it needs. The shifts are undone exactly.
    """
    shifts = np.append(0, values.min(axis=0))
    shifted = np.column_stack([np.ones(len(values), np.int64), values]) - shifts
    sums = _weighted_popcounts(to_bit_planes(shifted.view(np.uint64)))
    shifts = shifts.astype(object)
    cross_terms = np.outer(shifts, sums[0])
    return sums + cross_terms + cross_terms.T + sums[0, 0] * np.outer(shifts, shifts)
