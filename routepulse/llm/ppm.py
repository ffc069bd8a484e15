"""Byte-level prediction by partial matching (PPM) with a static model.

Implements method C with exclusion (Moffat, 1990): a context's escape count is its number of
distinct successors, and a shorter context excludes the bytes already ruled out by a longer one.
Each context tree node is a byte string packed into an integer, prefixed with a sentinel 1 bit.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from routepulse.llm.texts import BATCH_BYTES, sizes_to_offsets, batch_texts

MAX_ORDER = 6

# Pads the context before a text's first byte. This byte never occurs in valid UTF-8.
_START_MARKER = b"\xff"


def iter_ngram_blocks(
    texts: Sequence[bytes], order: int, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded-size blocks of n-grams, packing each byte with the `order` bytes before it.

    Each block is `(ngrams, starts, text_indices)`. The run of n-grams beginning at `starts[i]`
    belongs to text `text_indices[i]`.
    """
    spans = [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(0, len(text), max_bytes)
    ]
    text_indices = np.array([text_index for text_index, _ in spans])
    chunk_offset = 0
    chunks = (
        _START_MARKER * (order - start)
        + texts[text_index][max(start - order, 0) : start + max_bytes]
        for text_index, start in spans
    )
    for block in batch_texts(chunks, max_bytes):
        data = np.frombuffer(b"".join(block), np.uint8)
        ngrams = data[: len(data) - order].astype(np.int64)
        for offset in range(1, order + 1):
            ngrams <<= 8
            ngrams |= data[offset : len(data) - order + offset]
        sizes = np.array([len(chunk) for chunk in block])
        cross_chunk_indices = sizes_to_offsets(sizes)[1:-1, None] - np.arange(
            1, order + 1
        )
        starts = sizes_to_offsets(sizes - order)[:-1]
        ngrams = np.delete(ngrams, cross_chunk_indices.ravel())
        yield ngrams, starts, text_indices[chunk_offset : chunk_offset + len(block)]
        chunk_offset += len(block)


def _suffix_node(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the node for the last `length` bytes of each n-gram or node."""
    sentinel_bit = np.int64(1) << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _lookup_sorted(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return indices, keys[indices] == targets


class ContextTree:
    """N-gram counts for one language. `nodes` must include every suffix of each node."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(nodes)
        self.nodes = nodes[sort_order]
        self.counts = counts[sort_order].astype(float)
        self.contexts, context_indices, self.escapes = np.unique(
            self.nodes >> 8, return_inverse=True, return_counts=True
        )
        self.totals = np.bincount(context_indices, self.counts)
        # Exclusion counts: the total count of each context's successors in the next shorter context.
        orders = np.searchsorted(
            1 << 8 * np.arange(2, MAX_ORDER + 2), self.nodes, side="right"
        )
        suffix_indices, _ = _lookup_sorted(self.nodes, _suffix_node(self.nodes, orders))
        self.ruled_out = np.bincount(
            context_indices, np.where(orders > 0, self.counts[suffix_indices], 1)
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given its context."""
        probabilities = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1) if len(self.nodes) else ():
            nodes = _suffix_node(ngrams[pending], length)
            context_indices, context_found = _lookup_sorted(self.contexts, nodes >> 8)
            active = pending[context_found]
            context_indices = context_indices[context_found]
            node_indices, node_found = _lookup_sorted(self.nodes, nodes[context_found])
            weights = np.where(
                node_found, self.counts[node_indices], self.escapes[context_indices]
            )
            total = (
                self.totals[context_indices]
                - excluded[active]
                + self.escapes[context_indices]
            )
            probabilities[active] *= weights / total
            excluded[active] = self.ruled_out[context_indices]
            pending = np.delete(pending, np.flatnonzero(context_found)[node_found])
        probabilities[pending] /= 256 - excluded[pending]
        return -np.log2(probabilities)
