"""Pack nearby rows with the same key into one row of arrays to reduce join and shuffle size.

Narrow rows are mostly key and padding. A packed row stores the key once and each column's values
contiguously. Packing neither sorts nor shuffles, so a key may produce several packed rows. Input
can be in any order, but the savings are greater when it is clustered by key.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.kernels.arrays import collect_lists_by_key, sum_by_key
from routepulse.workspace import pickle_by_value

# Number of Arrow batches buffered per task, which also bounds the size of a packed row.
_BATCHES = 6


def pack(
    df: DataFrame, columns: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Collect `columns` into arrays, grouping nearby rows by all remaining columns.

    Within a group, rows that differ only in `sum_columns` are merged by summing those columns,
    which must be BIGINT.
    """
    keys = [name for name in df.columns if name not in columns]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(filter(len, batches), _BATCHES):
            table = pa.Table.from_batches(chunk)
            table = sum_by_key(table, sum_columns) if sum_columns else table
            yield from collect_lists_by_key(table, keys).to_batches()

    schema = df.selectExpr(
        *keys, *(f"array({name}) AS {name}" for name in columns)
    ).schema
    return df.select(*keys, *columns).mapInArrow(
        pickle_by_value(pack_batches), schema.toNullable()
    )


def unpack(packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the arrays built by `pack` back into rows, preserving the current partitioning."""
    keys = (f"`{name}`" for name in packed_df.columns if name not in columns)
    return packed_df.selectExpr(
        *keys, f"inline_outer(arrays_zip({', '.join(columns)}))"
    )
