"""Helpers for tokenizing texts and passing them to NumPy code in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from routepulse.workspace import pickle_by_value

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 1 << 20

MetricsFn = Callable[[list[bytes]], Mapping[str, Sequence]]
"""A function that maps a batch of UTF-8 texts to named columns with one value per text."""


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text `i` has the words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def batch_texts(
    texts: Iterable[bytes], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Group consecutive texts into batches of about `batch_bytes` bytes, never splitting a text."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def annotate_documents(
    docs: DataFrame,
    make_metrics_fn: Callable[[], MetricsFn],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed from each full `text` without a shuffle.

    Each task calls `make_metrics_fn` once and applies the returned function to batches from
    `batch_texts`. Null texts are treated as empty.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metrics_fn = make_metrics_fn()
        for batch in batches:
            for texts in batch_texts((text.as_py() for text in batch), batch_bytes):
                metrics = metrics_fn(texts)
                arrays = [pa.array(metrics[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    metrics_col = arrow_udf(pickle_by_value(compute_metrics), schema)(text_bytes())
    # Wrap the UDF in a generator so a downstream filter on its output does not evaluate it twice.
    return docs.drop(*schema.names).select("*", inline(array(metrics_col)))
