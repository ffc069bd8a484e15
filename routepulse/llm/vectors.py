"""Helpers for converting embeddings to NumPy and querying blocks of stored vectors."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routepulse.relational import with_columns
from routepulse.workspace import pickle_by_value, get_shuffle_partitions, spread

# Quantized coordinates are in units of 1 / QUANTIZATION_SCALE.
QUANTIZATION_SCALE = 256

ALL_FINITE = "forall(embedding, c -> c IS NOT NULL AND abs(double(c)) < double('inf'))"

_MIN_BLOCK_SIZE = 512

QueryHandler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
"""Maps a batch of queries against one block to batches of results."""


def quantize_embedding(scale: int = QUANTIZATION_SCALE) -> str:
    """Return SQL for `floor(scale * embedding)`, which is null unless all elements are finite."""
    return f"IF({ALL_FINITE}, transform(embedding, c -> floor({int(scale)} * double(c))), NULL)"


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten()
    return matrix


def choose_block_size(spark: SparkSession, num_rows: int, max_size: int) -> int:
    """Return the stored rows per block: `max_size`, or fewer if that gives every task a block."""
    return min(
        max_size,
        max(math.ceil(num_rows / get_shuffle_partitions(spark)), _MIN_BLOCK_SIZE),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def _split_by_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sort_keys = batch["turn"].to_numpy()
        boundaries = np.flatnonzero(sort_keys[1:] != sort_keys[:-1]) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def visit_blocks(
    stored_df: DataFrame,
    queries_df: DataFrame,
    build_index: Callable[[pa.Table], QueryHandler],
    schema: str,
) -> DataFrame:
    """Index the stored rows of each numbered `block` once and stream its queries through the index.

    Each stored row is shuffled once regardless of the number of queries, and a task holds only one
    block and one batch of queries in memory at a time.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stored_key, stored_batches = None, []
        for sort_key, group in groupby(
            _split_by_turn(batches), lambda batch: batch["turn"][0].as_py()
        ):
            if sort_key % 2 == 0:
                stored_key, stored_batches = sort_key, list(group)
            elif stored_key == sort_key - 1:
                handler = build_index(pa.Table.from_batches(stored_batches))
                yield from (result for batch in group for result in handler(batch))

    combined_df = with_columns(stored_df, turn="2L * block").unionByName(
        with_columns(queries_df, turn="2L * block + 1"), allowMissingColumns=True
    )
    sorted_df = spread(combined_df, "block").sortWithinPartitions("turn")
    return sorted_df.mapInArrow(pickle_by_value(process_partition), schema)
