"""Graph algorithms that run within a single task on a bounded-size block of a graph."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

RelaxFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps all labels and the frontier mask of just-improved nodes to nodes and candidate labels."""

# Larger than any clock time in seconds, but small enough to keep floating-point sums exact.
_NOT_BOARDED_PENALTY = 2.0**24


def encode_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode columns together; return the shared dictionary and per-column indices."""
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in columns]
    ).dictionary_encode()
    split_points = np.cumsum([len(column) for column in columns[:-1]], dtype=int)
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy().astype(int), split_points
    )


def _relax_until_converged(
    stop_ids: pa.Array, seed_nodes: np.ndarray, seeds: pa.Table, relax: RelaxFn
) -> pa.Table:
    labels = np.full(len(stop_ids), np.inf)
    nodes = seed_nodes
    candidates = seeds["label"].to_numpy()
    while (improved := candidates < labels[nodes]).any():
        np.minimum.at(labels, nodes[improved], candidates[improved])
        frontier = np.zeros(len(stop_ids), bool)
        frontier[nodes[improved]] = True
        nodes, candidates = relax(labels, frontier)
    return pa.table({"stop_id": stop_ids, "label": labels}).filter(np.isfinite(labels))


def shortest_distances(links: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute the shortest distance to each stop over directed edges weighted by `length`."""
    stop_ids, (src, dst, seed_nodes) = encode_nodes(
        links["start"], links["end"], seeds["stop_id"]
    )
    lengths = links["length"].to_numpy()

    def relax(labels: np.ndarray, frontier: np.ndarray):
        out_edges = np.flatnonzero(frontier[src])
        return dst[out_edges], labels[src[out_edges]] + lengths[out_edges]

    return _relax_until_converged(stop_ids, seed_nodes, seeds, relax)


def _ride(calls: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function giving each stop time the minimum over its trip's lower `stop_sequence`s."""
    _, (trips,) = encode_nodes(calls["trip_id"])
    sequences = calls["stop_sequence"].to_numpy()
    order = np.lexsort([sequences, trips])
    trips, sequences = trips[order], sequences[order]
    is_group_start = np.append(
        True, (trips[1:] != trips[:-1]) | (sequences[1:] != sequences[:-1])
    )
    previous = (
        np.maximum.accumulate(np.where(is_group_start, np.arange(len(order)), 0)) - 1
    )
    has_previous = (previous >= 0) & (trips[previous] == trips)
    # Offset each trip below all earlier trips, so a single running minimum resets at every trip.
    offsets = trips * 2 * _NOT_BOARDED_PENALTY

    def prefix_min(values: np.ndarray) -> np.ndarray:
        running_min = (
            np.minimum.accumulate(
                np.minimum(values[order], _NOT_BOARDED_PENALTY) - offsets
            )
            + offsets
        )
        result = np.empty(len(order))
        result[order] = np.where(
            has_previous, running_min[previous], _NOT_BOARDED_PENALTY
        )
        return np.where(result < _NOT_BOARDED_PENALTY, result, np.inf)

    return prefix_min


def earliest_times(calls: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute the earliest arrival at each stop. Null times become NaN and fail all comparisons."""
    stop_ids, (stops, seed_nodes) = encode_nodes(calls["stop_id"], seeds["stop_id"])
    arrivals = calls["arrival_s"].to_numpy()
    departures = calls["departure_s"].to_numpy()
    prefix_min = _ride(calls)

    def relax(labels: np.ndarray, _: np.ndarray):
        boarding_times = prefix_min(
            np.where(labels[stops] <= departures, departures, np.inf)
        )
        return stops, np.where(boarding_times <= arrivals, arrivals, np.inf)

    return _relax_until_converged(stop_ids, seed_nodes, seeds, relax)


def least_boardings(calls: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute the minimum number of boardings needed to reach each stop, ignoring times."""
    stop_ids, (stops, seed_nodes) = encode_nodes(calls["stop_id"], seeds["stop_id"])
    prefix_min = _ride(calls)
    return _relax_until_converged(
        stop_ids,
        seed_nodes,
        seeds,
        lambda labels, _: (stops, prefix_min(labels[stops] + 1)),
    )


def compute_stop_pagerank(links: pa.Table, damping: float, iterations: int) -> pa.Table:
    """Compute each stop's weighted PageRank `score` from the complete edge list of one network."""
    stop_ids, (src, dst) = encode_nodes(links["start"], links["end"])
    weights = links["weight"].to_numpy()
    num_nodes = len(stop_ids)
    transition_probs = damping * weights / np.bincount(src, weights, num_nodes)[src]
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        inflows = np.bincount(dst, scores[src] * transition_probs, num_nodes)
        scores = inflows + (1 - inflows.sum()) / num_nodes
    return pa.table({"stop_id": stop_ids, "score": scores})
