"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

_PASSTHROUGH_PREFIX = "row:"


def carried(name: str) -> str:
    """Return the quoted name of a passthrough column, as prefixed by `wrap_columns`."""
    return f"`{_PASSTHROUGH_PREFIX}{name.replace('`', '``')}`"


def wrap_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add the given working `columns`, prefixing the input columns to avoid name collisions."""
    prefixed_names = (f"{_PASSTHROUGH_PREFIX}{name}" for name in docs.columns)
    return docs.select("*", *columns.values()).toDF(*prefixed_names, *columns)


def unwrap_columns(wrapped: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append `result_cols`, replacing same-named columns in place."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in wrapped.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    restored_cols = [
        name.lower() if name.lower() in result_cols else col(carried(name)).alias(name)
        for name in names
    ]
    lowercase_names = {name.lower() for name in names}
    return wrapped.select(
        *restored_cols, *(name for name in result_cols if name not in lowercase_names)
    )


def document_key() -> Column:
    """Build a non-null join key from `doc_id` and a hash of `text`."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))
