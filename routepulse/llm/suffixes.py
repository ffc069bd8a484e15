"""Maximal repeat detection in integer sequences, using suffix and LCP arrays.

Sequences are concatenated and processed as a batch. Repeats never cross a sequence boundary or
match across sequences.
"""

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffix_array[tied][sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, step = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        step = max(1, min(2 * step, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = lengths[active, None] + np.arange(step)
        a, b = (
            symbols.take(start[active, None] + offsets, mode="clip")
            for start in (left, right)
        )
        has_mismatch = (mismatches := a != b).any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        active = active[~has_mismatch]
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    pair starting at that symbol. Only the remaining (irreducible) pairs are compared directly
    (Karkkainen, Manzini and Puglisi, 2009).
    """
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    is_irreducible = symbols[current - 1] != symbols[previous - 1]
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[current] += _match_lengths(symbols, current, previous)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _find_repeat_candidates(
    symbols: np.ndarray, sequence_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a superset of the positions inside repeats of at least `min_length` symbols."""
    hashes, width = symbols.astype(np.uint64), 1
    while 2 * width <= min_length:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
    position_bits = np.uint64(len(symbols).bit_length())
    hashes += sequence_ids[: len(hashes)].astype(np.uint64) << np.uint64(32)
    hashes *= np.uint64(_HASH_MULTIPLIER)
    hashes = (hashes >> position_bits << position_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    hashes.sort()
    duplicate_idx = np.flatnonzero((hashes[1:] ^ hashes[:-1]) >> position_bits == 0)
    is_candidate = np.zeros(len(symbols), bool)
    for indices in (duplicate_idx, duplicate_idx + 1):
        is_candidate[
            hashes[indices] & ((np.uint64(1) << position_bits) - np.uint64(1))
        ] = True
    for shift in (1 << power for power in range(width.bit_length() - 1)):
        is_candidate[shift:] |= is_candidate[:-shift].copy()
    return np.flatnonzero(is_candidate)


def find_maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (sequence, start, end) for each maximal repeat occurrence not contained in another.

    Sequence `i` is `symbols[offsets[i]:offsets[i + 1]]`, and symbols must be below 2**32. Repeats
    have at least `min_length` symbols and may overlap themselves. Both starts and ends are in
    ascending order.
    """
    sequence_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    positions = _find_repeat_candidates(symbols, sequence_ids, min_length)
    if not len(positions):
        return positions, positions, positions
    sequence_ids = sequence_ids[positions].astype(np.int64)

    # Give each sequence a disjoint alphabet, and end each contiguous run with a unique sentinel.
    run_ends = (
        np.flatnonzero(
            np.append((np.diff(positions) > 1) | (np.diff(sequence_ids) > 0), True)
        )
        + 1
    )
    text = np.insert(
        sequence_ids << 32 | symbols[positions], run_ends, ~np.arange(len(run_ends))
    )
    positions = np.insert(positions, run_ends, 0)
    suffix_array = build_suffix_array(text)
    lcp = build_lcp_array(text, suffix_array)

    # The deepest LCP interval containing a suffix gives the longest repeat starting there. That
    # repeat is maximal unless a longer one starts one position earlier and extends it to the left.
    repeat_lengths = np.empty(len(text), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    is_maximal = (repeat_lengths >= min_length) & (
        repeat_lengths >= np.append(0, repeat_lengths[:-1])
    )
    return (
        text[is_maximal] >> 32,
        positions[is_maximal],
        positions[is_maximal] + repeat_lengths[is_maximal],
    )


def merge_spans(
    sequence_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans from `find_maximal_repeats` within each sequence."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (starts[1:] > ends[:-1]) | (
        sequence_ids[1:] != sequence_ids[:-1]
    )
    return (
        sequence_ids[is_group_start],
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )
