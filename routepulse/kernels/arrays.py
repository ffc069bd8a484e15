"""Arrow and NumPy helpers for point arrays and grouped rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign batches sorted by numeric `keys` to group boundaries; yield each with group ids."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        key_arrays = [table[key].to_numpy() for key in keys]
        group_ids = np.append(
            0, np.cumsum(np.any([c[1:] != c[:-1] for c in key_arrays], axis=0))
        )
        if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
            yield table[:last_group_start], group_ids[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending), np.zeros(sum(map(len, pending)), int)


def sum_by_key(table: pa.Table, sum_cols: Sequence[str]) -> pa.Table:
    """Sum `sum_cols`, grouping by all other columns."""
    keys = [name for name in table.column_names if name not in sum_cols]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in sum_cols]
    )
    return sums.rename_columns({f"{name}_sum": name for name in sum_cols}).select(
        table.column_names
    )


def collect_lists_by_key(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by `keys` and collect every other column into a list, preserving row order."""
    indexed = table.select(keys).append_column("_row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    row_ids = groups["_row_list"].combine_chunks()
    values = table.drop_columns(keys).take(row_ids.values)
    lists = (
        pa.ListArray.from_arrays(row_ids.offsets, c.combine_chunks())
        for c in values.columns
    )
    return pa.table(
        [*groups.select(keys).columns, *lists], [*keys, *values.column_names]
    )


def to_complex_points(points: pa.StructArray) -> np.ndarray:
    """Convert `struct<lon, lat>` points to complex numbers `lon + lat*i`."""
    lon = points.field("lon").to_numpy()
    lat = points.field("lat").to_numpy()
    return np.column_stack([lon, lat]).view(complex).ravel()


def flatten_lines(lines: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lines into an array of complex points and an array of line offsets."""
    sizes = lines.value_lengths().fill_null(0).to_numpy()
    return to_complex_points(lines.flatten()), np.append(0, np.cumsum(sizes))


def to_point_structs(points: np.ndarray) -> pa.StructArray:
    """Convert complex points to `struct<lon, lat>`."""
    return pa.StructArray.from_arrays([points.real, points.imag], ["lon", "lat"])


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, matching Spark's results bit for bit."""
    return np.sqrt(vectors.real**2 + vectors.imag**2)


def project_onto_edges(
    offsets: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Project points, given as offsets from each edge's start, onto the edge vectors.

    Return the fraction along each edge of the nearest point, and the distance to that point.
    """
    squared_lengths = edges.real**2 + edges.imag**2
    dot_products = offsets.real * edges.real + offsets.imag * edges.imag
    fractions = np.clip(
        dot_products / np.where(squared_lengths > 0, squared_lengths, 1), 0, 1
    )
    return fractions, norms(offsets - fractions * edges)
