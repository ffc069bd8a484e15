"""Mine hard negatives for contrastive training: rows of another label scoring just below a positive.

Rows that score almost as high as the positive are often mislabelled, and rows far below it provide
no training signal, so negatives come from a score window between the two. The search is exact.

A routing tree (the top levels of a GNAT) partitions the table into cells and gets deeper as the
table grows. Its split points come from a sample, but its distance ranges are aggregated over all
rows. Negatives found in the sample tighten an anchor's search bounds, and the anchor is routed only
to cells that the ranges cannot prune. Each cell is split into blocks of bounded size, and each task
builds local subtrees for its blocks. Positives do not need the routing tree: an anchor is sent only
to the blocks that contain its label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from routepulse.llm.gnat import (
    MAX_SCORE,
    RoutingTree,
    Rows,
    TopKSearch,
    BoundedVectorSpace,
    GnatTree,
)
from routepulse.llm.texts import sizes_to_offsets
from routepulse.llm.vectors import (
    QUANTIZATION_SCALE,
    QueryHandler,
    as_matrix,
    choose_block_size,
    slice_batches,
    quantize_embedding,
    visit_blocks,
)
from routepulse.relational import with_columns, over, aggregate_by
from routepulse.workspace import create_empty_table, scratch_table, pickle_by_value

_TRIPLE_SCHEMA = {
    "anchor_id": "long",
    "positive_id": "long",
    "rank": "int",
    "negative_id": "long",
    "positive_score": "long",
    "negative_score": "long",
}
_INDEX_COLUMNS = ("vec_id", "label", "x")
_ROW_BATCH_SIZE = 2048
_SAMPLES_PER_CELL = 16


@dataclass(frozen=True)
class Mining:
    """Mining settings. Negatives score `low_percent` to `high_percent` of the positive's score."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = QUANTIZATION_SCALE


@dataclass(frozen=True)
class TreeLayout:
    """Index tuning parameters. These never affect the results.

    The routing tree is built from a sample of 16 vectors per block, capped at `sample_bytes`. Only
    the sampled vectors are collected to the driver. Each task holds about `block_rows` indexed
    vectors at a time.
    """

    sample_bytes: int = 64 << 20
    degree: int = 16
    leaf_size: int = 512
    block_rows: int = 1 << 16
    seed: int = 0


def _rows(table: pa.Table | pa.RecordBatch, width: int) -> Rows:
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    return Rows(ids, labels, as_matrix(table["x"], width, np.int64))


def _search(
    space: BoundedVectorSpace,
    width: int,
    batch: pa.RecordBatch,
    k: int,
    same_label: bool,
) -> TopKSearch:
    window_counts = batch["lows"].value_lengths().to_numpy()
    lows, highs = (
        as_matrix(batch[name], window_counts.max(), np.int64)
        for name in ("lows", "highs")
    )
    # Pad anchors that have fewer windows with empty ones (low > high).
    lows[np.arange(window_counts.max()) >= window_counts[:, None]] = 1
    return TopKSearch(space, _rows(batch, width), lows, highs, k, same_label)


class GnatIndex:
    """Exact top-k index over materialized `rows` of `vec_id`, `label`, `x` and `squared_length`."""

    def __init__(self, rows: DataFrame, layout: TreeLayout):
        stats = rows.selectExpr(
            "count(*)", "max(size(x))", "max(squared_length)"
        ).first()
        self.size = stats[0]
        self._width = stats[1]
        self._sphere = BoundedVectorSpace(stats[2])
        self._rows = rows.select(*_INDEX_COLUMNS)
        self._layout = layout
        self._block_rows = choose_block_size(
            rows.sparkSession, self.size, layout.block_rows
        )
        max_cells = layout.sample_bytes // (
            _SAMPLES_PER_CELL * 8 * ((self._width or 0) + 2)
        )
        self._cells = max(min(math.ceil(self.size / self._block_rows), max_cells), 1)

    def best_of_label(self, anchors: DataFrame, k: int) -> DataFrame:
        """Return the top `k` rows with the same label as each anchor, excluding the anchor."""
        cell_expr = f"pmod(label, {self._cells})"
        indexed_rows = with_columns(self._rows, cell=cell_expr)
        windows = {"lows": f"array({-MAX_SCORE}L)", "highs": f"array({MAX_SCORE}L)"}
        queries = with_columns(anchors, cell=cell_expr, **windows)
        return self._best(indexed_rows, queries, self._cells, k, same_label=True)

    def best_of_others(self, anchors: DataFrame, k: int) -> DataFrame:
        """Return the top `k` rows of other labels per anchor and score window (`lows` to `highs`)."""
        space = self._sphere
        width = self._width
        layout = self._layout
        sample = self._sample()
        routing_tree = RoutingTree(
            space.lift(sample.vectors), _SAMPLES_PER_CELL, layout.degree, layout.seed
        )

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(
                routing_tree.cells_of(space.lift(as_matrix(vectors, width)))
            )

        # Materialize the assignments so each row stays in the cell whose ranges include it, even
        # if recomputing would round a tie differently.
        assigned = self._rows.withColumn(
            "cell", arrow_udf(pickle_by_value(assign_cells), "long")("x")
        )
        indexed_rows = scratch_table(assigned)
        sample_tree = GnatTree(
            space, sample, layout.degree, layout.leaf_size, layout.seed
        )
        queries = self._routed(
            anchors,
            k,
            sample_tree,
            routing_tree,
            self._ranges(indexed_rows, routing_tree),
        )
        return self._best(
            indexed_rows, queries, routing_tree.cells, k, same_label=False
        )

    def _sample(self) -> Rows:
        """Sample rows by id hash, filtering first to keep the single-task sort small."""
        sample_size = _SAMPLES_PER_CELL * self._cells
        id_hash = pmod(xxhash64(lit(self._layout.seed), "vec_id"), lit(self.size))
        sampled = (
            self._rows.filter(id_hash < 2 * sample_size)
            .orderBy(id_hash, "vec_id")
            .limit(sample_size)
        )
        return _rows(sampled.toArrow(), self._width)

    def _ranges(self, indexed_rows: DataFrame, routing_tree: RoutingTree) -> np.ndarray:
        """Aggregate the routing tree's distance ranges over all rows, using their assigned `cell`."""
        space, width = self._sphere, self._width

        def compute_partition_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_ranges = routing_tree.empty_ranges()
            for batch in slice_batches(batches, _ROW_BATCH_SIZE):
                points = space.lift(as_matrix(batch["x"], width))
                routing_tree.widen(local_ranges, points, batch["cell"].to_numpy())
            seen_pairs = np.flatnonzero(np.isfinite(local_ranges[0]))
            yield pa.record_batch(
                {
                    "pair": seen_pairs,
                    "near": local_ranges[0, seen_pairs],
                    "far": local_ranges[1, seen_pairs],
                }
            )

        cell_vectors = indexed_rows.select("cell", "x")
        partial_ranges = cell_vectors.mapInArrow(
            pickle_by_value(compute_partition_ranges),
            "pair long, near double, far double",
        )
        merged_ranges = aggregate_by(
            partial_ranges, ["pair"], near="min(near)", far="max(far)"
        ).toArrow()
        pairs, *bounds = (column.to_numpy() for column in merged_ranges.columns)
        ranges = routing_tree.empty_ranges()
        ranges[:, pairs] = bounds
        return ranges

    def _routed(
        self,
        anchors: DataFrame,
        k: int,
        sample_tree: GnatTree,
        routing_tree: RoutingTree,
        ranges: np.ndarray,
    ) -> DataFrame:
        """Return one row per anchor and `cell` that may overlap one of its score windows.

        `sample_tree` contains only indexed rows, so anything scoring below its top `k` can be pruned.
        """
        space, width = self._sphere, self._width

        def route_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _ROW_BATCH_SIZE):
                sample_tree.answer(search := _search(space, width, batch, k, False))
                window_counts = batch["lows"].value_lengths().to_numpy()
                lows = search.lows[
                    np.arange(window_counts.max()) < window_counts[:, None]
                ]
                lows = pa.ListArray.from_arrays(sizes_to_offsets(window_counts), lows)
                narrowed = batch.set_column(
                    batch.column_names.index("lows"), "lows", lows
                )
                for cell, anchor_indices in routing_tree.route(ranges, search):
                    yield narrowed.take(anchor_indices).append_column(
                        "cell", pa.repeat(cell, len(anchor_indices))
                    )

        return anchors.mapInArrow(
            pickle_by_value(route_anchors),
            with_columns(anchors, cell="bigint(NULL)").schema,
        )

    def _best(
        self,
        indexed_rows: DataFrame,
        queries: DataFrame,
        num_cells: int,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        space = self._sphere
        width = self._width
        layout = self._layout

        def build_block_index(block: pa.Table) -> QueryHandler:
            tree = GnatTree(
                space, _rows(block, width), layout.degree, layout.leaf_size, layout.seed
            )

            def search_block(anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
                for batch in slice_batches([anchors], _ROW_BATCH_SIZE):
                    tree.answer(search := _search(space, width, batch, k, same_label))
                    yield pa.record_batch(
                        [*search.found()], ["anchor_id", "slot", "id", "score"]
                    )

            return search_block

        blocks_per_cell = np.ones(num_cells, int)
        for cell, row_count in indexed_rows.groupBy("cell").count().collect():
            blocks_per_cell[cell] = max(round(row_count / self._block_rows), 1)
        block_offsets = (
            f"array({', '.join(map(str, sizes_to_offsets(blocks_per_cell)))})"
        )
        start = f"{block_offsets}[int(cell)]"
        end = f"{block_offsets}[int(cell) + 1]"
        candidates = visit_blocks(
            with_columns(
                indexed_rows, block=f"{start} + pmod(hash(vec_id), {end} - {start})"
            ).drop("cell"),
            with_columns(queries, block=f"explode(sequence({start}, {end} - 1))").drop(
                "cell"
            ),
            build_block_index,
            "anchor_id long, slot long, id long, score long",
        )
        rank_expr = f"row_number() {over(['anchor_id', 'slot'], ['score DESC', 'id'])}"
        return with_columns(candidates, rank=rank_expr).filter(col("rank") <= k)


def prepare_labelled_vectors(
    vectors: DataFrame, is_anchor: Column, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Quantize vectors, drop invalid rows and deduplicate by id, as input for `GnatIndex`."""
    rows = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL").select(
        col("vec_id").cast("long").alias("vec_id"),
        expr(f"explode(array({quantize_embedding(scale)})) AS x"),
        "label",
        is_anchor.alias("is_anchor"),
    )
    valid_rows = rows.filter("x IS NOT NULL")
    deduplicated = aggregate_by(
        valid_rows, ["vec_id"], row="min(struct(x, label, is_anchor))"
    )
    with_norms = deduplicated.selectExpr(
        "vec_id",
        "xxhash64(row.label) AS label",
        "row.x",
        "row.is_anchor",
        "aggregate(row.x, 0D, (total, c) -> total + double(c) * c) AS squared_length",
    )
    return scratch_table(with_norms).filter(col("squared_length") < float(MAX_SCORE))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: Mining = Mining(),
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Mine (anchor, positive, negative) triples from rows of `vec_id`, `embedding` and `label`.

    The score is the exact inner product of two vectors quantized as `floor(scale * embedding)`.
    Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives
    are the top-ranked other rows with the same label. Each positive is paired with the top-ranked
    rows of other labels in its score window, with a 1-based `rank`. A positive with no negatives,
    such as one whose score is below zero, produces no rows.

    Rows are dropped if the id, label or vector is null, if an element is null or non-finite, or if
    the vector's norm is too large for scores to fit in 63 bits. Shorter vectors are zero-padded.
    Duplicate ids are reduced to the row with the smallest vector and label. Empty input returns an
    empty DataFrame.
    """
    if min(config.positives, config.negatives, layout.degree - 1) < 1:
        raise ValueError(
            "Mining needs a positive, a negative, and two split points per node"
        )
    if not 0 <= config.low_percent <= config.high_percent <= 100:
        raise ValueError("The window must lie within 0 to 100 percent")
    rows = prepare_labelled_vectors(vectors, is_anchor, config.scale)
    index = GnatIndex(rows, layout)
    anchors = rows.filter("is_anchor").select(*_INDEX_COLUMNS)
    if not index.size:
        return create_empty_table(vectors.sparkSession, _TRIPLE_SCHEMA)

    positives = index.best_of_label(anchors, config.positives).selectExpr(
        "anchor_id", "rank - 1L AS slot", "id AS positive_id", "score AS positive_score"
    )
    positives = scratch_table(positives)
    one_percent = "positive_score * 0.01BD"
    window_expr = f"""struct(slot, bigint(ceil({one_percent} * {int(config.low_percent)})) AS low,
        bigint(floor({one_percent} * {int(config.high_percent)})) AS high)"""
    windows = aggregate_by(
        positives, ["anchor_id"], windows=f"sort_array(collect_list({window_expr}))"
    )
    bounds = ("windows.low AS lows", "windows.high AS highs")
    windows = windows.selectExpr("anchor_id AS vec_id", *bounds)
    negatives = index.best_of_others(anchors.join(windows, "vec_id"), config.negatives)
    negatives = negatives.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    return negatives.join(positives, ["anchor_id", "slot"]).select(*_TRIPLE_SCHEMA)
