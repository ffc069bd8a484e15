"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated before the search. The top levels of each tree are fitted on a sample
and partition the fingerprints into shards of bounded size. A fingerprint is also replicated to
other shards that may contain a match. Each shard builds the rest of the tree and emits a spanning
forest instead of all matching pairs. Sampling affects only the partitioning: no match is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from routepulse.llm.rows import carried, document_key, unwrap_columns, wrap_columns
from routepulse.llm.texts import annotate_documents
from routepulse.llm.vantage import (
    FINGERPRINT_BITS,
    VantagePointTree,
    build_forest_levels,
    cluster_close_points,
)
from routepulse.operators.components import connected_components
from routepulse.relational import with_columns, salted_lookup_join, aggregate_by
from routepulse.workspace import (
    scratch_table,
    pickle_by_value,
    get_shuffle_partitions,
    spread,
)

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_SAMPLES_PER_SHARD = 32
_MIN_SHARD_SIZE = 512


@dataclass(frozen=True)
class SimHashConfig:
    """Matching and partitioning settings for near-duplicate search.

    Only `shingle_words` and `max_distance` affect the result. `shard_size` is the approximate
    maximum number of fingerprints per shard, and `max_sample` caps the number collected to the
    driver. A smaller `slice_bits` gives deeper trees, which helps beyond a billion documents.
    """

    shingle_words: int = 4
    max_distance: int = 4
    trees: int = 4
    slice_bits: int = 4
    shard_size: int = 1 << 17
    max_sample: int = 1 << 22

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.trees <= FINGERPRINT_BITS
        ):
            raise ValueError(f"Not a usable search: {self}")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased first. A text with fewer than `shingle_words` words is treated as a single shingle,
    and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, num_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : stop + i] for i in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Add a `fingerprint` column containing the SimHash of the full `text`."""

    def fingerprint_batch(texts: list[bytes]) -> dict[str, list[int]]:
        return {
            "fingerprint": [compute_fingerprint(text, shingle_words) for text in texts]
        }

    return annotate_documents(docs, lambda: fingerprint_batch, "fingerprint long")


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`a`, `b`) that span the near-duplicate graph of distinct fingerprints.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    """
    forest = build_forest_levels(config.max_distance, config.trees, config.slice_bits)
    row_count = max(fingerprints.count(), 1)
    rows_per_task = math.ceil(
        row_count * config.trees / get_shuffle_partitions(fingerprints.sparkSession)
    )
    shard_size = min(config.shard_size, max(rows_per_task, _MIN_SHARD_SIZE))
    fraction = min(_SAMPLES_PER_SHARD / shard_size, config.max_sample / row_count, 0.5)
    sample = (
        fingerprints.select("fingerprint")
        .sample(fraction, seed=0)
        .limit(config.max_sample)
    )
    sample_points = _to_uint64(sample.toArrow()["fingerprint"])
    routing_trees = [
        VantagePointTree(sample_points, levels, math.ceil(shard_size * fraction))
        for levels in forest
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_uint64(batch["fingerprint"])
            for tree_id, tree in enumerate(routing_trees):
                point_idx, shard, bound = map(np.concatenate, zip(*tree.reach(points)))
                home_by_point = np.empty(len(points), np.int64)
                home_by_point[point_idx[bound == 0]] = shard[bound == 0]
                home = home_by_point[point_idx]
                # Replicate in only one direction per shard pair, using parity to balance the load.
                emit_mask = (home == shard) | (
                    (home < shard) == ((home + shard) % 2 == 0)
                )
                columns = {
                    "tree": np.full(len(point_idx), tree_id),
                    "shard": shard,
                    "fingerprint": points[point_idx].view(np.int64),
                    "resident": home == shard,
                }
                yield pa.record_batch(columns).filter(emit_mask)

    def find_shard_edges(key: tuple, shard: pa.Table) -> pa.Table:
        points = _to_uint64(shard["fingerprint"])
        roots = cluster_close_points(
            points, np.flatnonzero(shard["resident"]), forest[key[0].as_py()]
        )
        edges = {"a": points.view(np.int64), "b": points[roots].view(np.int64)}
        return pa.table(edges).filter(edges["a"] != edges["b"])

    assignments = fingerprints.select("fingerprint").mapInArrow(
        pickle_by_value(assign_shards),
        "tree long, shard long, fingerprint long, resident boolean",
    )
    shards = spread(assignments, "tree", "shard").groupBy("tree", "shard")
    return shards.applyInArrow(pickle_by_value(find_shard_edges), "a long, b long")


def _compute_keyed_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    return scratch_table(
        with_fingerprints(keyed_docs, config.shingle_words).drop("text")
    )


def _assign_component_roots(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Map each distinct `fingerprint` to its minimum document key (`least`) and component `root`."""
    min_key_expr = "min(struct(key.doc_id IS NULL AS anonymous, key))"
    distinct = scratch_table(
        aggregate_by(fingerprints, ["fingerprint"], least=min_key_expr)
    )
    roots = connected_components(find_spanning_edges(distinct, config))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints match when their Hamming distance is at most `max_distance`, and `component_id` is
    the smallest `doc_id` in the connected component. Null and blank texts have fingerprint 0, which
    is matched like any other. Duplicate rows are preserved. Rows with a null id are also matched;
    a component with only null ids has a null `component_id`. Columns other than `doc_id` and `text`
    are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_keyed_fingerprints(docs, config)
    with_roots = scratch_table(_assign_component_roots(fingerprints, config))
    component_ids = aggregate_by(
        with_roots, ["root"], component_id="min(least.key.doc_id)"
    )
    components = salted_lookup_join(
        with_roots.drop("least"), component_ids, ["root"], "fingerprint"
    )
    return salted_lookup_join(fingerprints, components, ["fingerprint"], "key").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The retained row has the smallest `doc_id` (nulls last). Exact duplicates are also removed.
    """
    with_roots = _assign_component_roots(
        _compute_keyed_fingerprints(docs, config), config
    )
    retained_keys = aggregate_by(with_roots, ["root"], key="min(least).key").select(
        "key"
    )
    row_hash = f"xxhash64(string(struct({', '.join(map(carried, docs.columns))})))"
    row_number = f"row_number() OVER (PARTITION BY key ORDER BY {row_hash})"
    # Spark deduplicates rows within each task before the shuffle. The join reuses that shuffle
    # only if both join keys have exactly the same type.
    wrapped = wrap_columns(
        docs, key=document_key().cast(retained_keys.schema["key"].dataType)
    )
    return unwrap_columns(
        with_columns(wrapped, place=row_number)
        .filter("place = 1")
        .join(retained_keys, "key")
    )
