"""Builders for small synthetic corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row:text",
    "key",
    "place",
    "lines",
    "origin",
    "draw",
    "copy",
    "body",
    "a.b `c",
)

# Settings that make small tables use the same join strategies as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, count: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    )


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, source[, lang]])` rows, in up to three partitions."""
    padded = [(*row, None, None) for row in rows]
    records = [
        (r[0], r[1], r[3], r[2], None if r[1] is None else len(r[1])) for r in padded
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def make_duplicate_documents(spark, text: str, num_copies: int) -> DataFrame:
    """Build `num_copies` identical rows with the `make_documents` schema, in eight partitions."""
    return spark.range(0, num_copies, 1, 8).select(
        when(col("id") >= 0, lit(0).cast("long")).alias("doc_id"),
        when(col("id") >= 0, text).alias("text"),
        lit(None).cast("string").alias("lang"),
        when(col("id") >= 0, "heap").alias("source"),
        lit(len(text)).cast("long").alias("n_chars"),
    )


def add_conflicting_columns(table: DataFrame, *extra_columns: str) -> DataFrame:
    return table.select(
        "*",
        *(lit("theirs").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )
