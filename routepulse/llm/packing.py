"""Pack documents into training sequences of several allowed lengths, with minimal splitting.

A document is split only if it exceeds the longest sequence length. Pieces are hash-partitioned into
shards of bounded size, each with a representative length distribution, and each shard is packed
independently using best-fit decreasing. Only ids and lengths are shuffled.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, regexp_extract_all

from routepulse.llm.texts import WHITESPACE, WORD_PATTERN, word_count
from routepulse.relational import with_columns, expand_range, aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value, spread

CAPACITIES = (512, 1024, 2048, 4096)
SHARD_PIECES = 4096

_PIECE_COLUMNS = ("doc_id", "copy", "piece", "start", "length")


class Packing(NamedTuple):
    """Bin packing result: `bins` and `offsets` per item, `capacities` and `fills` per bin."""

    bins: np.ndarray
    offsets: np.ndarray
    capacities: np.ndarray
    fills: np.ndarray


def sequence_cost(capacity: int) -> float:
    """Return the default cost of a sequence, in tokens: fixed overhead + length + attention."""
    return 128 + capacity + capacity**2 / 49152


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack items into variable-sized bins using best-fit decreasing.

    `lengths` must be positive and sorted ascending. `costs` maps each allowed capacity to its cost.

    Items are placed longest first, each in the open bin (of any capacity) that leaves the least
    free space. If none fits, a new bin is opened with the capacity that has the lowest cost per
    token when filled with whole pending items, excluding those reserved for an earlier bin.
    Finally, each bin is resized to the cheapest capacity that holds its contents. Ties are broken
    by the earlier bin and the smaller capacity.
    """
    capacities = sorted(costs)
    unreserved = list(range(len(lengths)))
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    fills: list[int] = []
    open_bins: list[tuple[int, int]] = []

    def get_feasible_capacities(num_tokens: int) -> list[int]:
        return capacities[bisect_left(capacities, num_tokens) :]

    def evaluate_capacity(capacity: int, length: int) -> tuple[float, int, list[int]]:
        """Fill a trial bin greedily; return cost per token, capacity and `unreserved` indices used."""
        free_space = capacity - length
        end = len(unreserved)
        indices = []
        while end := bisect_right(
            unreserved, free_space, hi=end, key=lengths.__getitem__
        ):
            indices.append(end := end - 1)
            free_space -= lengths[unreserved[end]]
        return costs[capacity] / (capacity - free_space), capacity, indices

    for item, length in reversed(list(enumerate(lengths))):
        if unreserved and unreserved[-1] == item:
            unreserved.pop()
        if (best_fit_index := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space, indices = min(
                evaluate_capacity(capacity, length)
                for capacity in get_feasible_capacities(length)
            )
            for index in indices:
                del unreserved[index]
            bin_id = len(fills)
            fills.append(0)
        bins[item], offsets[item] = bin_id, fills[bin_id]
        fills[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    final_capacities = [
        min(get_feasible_capacities(fill), key=costs.get) for fill in fills
    ]
    return Packing(
        bins, offsets, np.array(final_capacities, np.int64), np.array(fills, np.int64)
    )


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] | Mapping[int, float] = CAPACITIES,
    size: Column | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Compute the packing layout, with one row per document piece.

    Each `piece` (0-based) covers tokens `start` to `start + length` of `doc_id` and is placed at
    `offset` in `sequence_id`. That sequence has room for `capacity` tokens, of which `filled` are
    used. `capacities` lists the allowed sequence lengths, or maps them to their costs. `size` is a
    document's token count and defaults to the word count of `text`.

    Duplicate rows, such as those produced by mixing, are all packed and distinguished by `copy`
    (0-based), as are rows with a null id and the same size. A document with no tokens gets one row
    with length 0 and no sequence. Empty input returns an empty DataFrame. The result does not
    depend on row order or partitioning.
    """
    if not isinstance(capacities, Mapping):
        capacities = {capacity: sequence_cost(capacity) for capacity in capacities}
    costs = dict(capacities)
    if min(costs, default=0) < 1:
        raise ValueError("Packing needs at least one capacity, and only positive ones")
    max_capacity = max(costs)

    token_count = greatest(word_count() if size is None else size, lit(0)).cast("long")
    doc_sizes = docs.select("doc_id", token_count.alias("size"))
    doc_sizes = aggregate_by(doc_sizes, ["doc_id", "size"], copies="count(*)")
    doc_sizes = scratch_table(
        with_columns(doc_sizes, pieces=f"greatest(size - 1, 0) div {max_capacity} + 1")
    )
    num_pieces = doc_sizes.selectExpr("sum(copies * pieces)").first()[0] or 1
    copies = expand_range(doc_sizes, "0", "copies - 1", "copy")
    pieces = with_columns(
        expand_range(copies, "0", "pieces - 1", "piece"),
        start=f"piece * {max_capacity}",
        length=f"least(size - piece * {max_capacity}, {max_capacity})",
    ).select(*_PIECE_COLUMNS)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        sort_keys = [(column, "ascending") for column in ("length", *_PIECE_COLUMNS)]
        shard = shard.select(_PIECE_COLUMNS).sort_by(sort_keys)
        packing = pack_best_fit(shard["length"].to_pylist(), costs)
        placements = {
            "sequence_id": key[0].as_py() << 32 | packing.bins,
            "offset": packing.offsets,
            "capacity": packing.capacities[packing.bins],
            "filled": packing.fills[packing.bins],
        }
        return pa.table(dict(zip(_PIECE_COLUMNS, shard.columns)) | placements)

    shard_expr = f"pmod(xxhash64({', '.join(_PIECE_COLUMNS)}), {math.ceil(num_pieces / shard_pieces)})"
    shards = spread(
        with_columns(pieces.filter("length > 0"), shard=shard_expr), "shard"
    )
    columns = (*_PIECE_COLUMNS[1:], "sequence_id", "offset", "capacity", "filled")
    schema = doc_sizes.selectExpr(
        "doc_id", *(f"size AS `{column}`" for column in columns)
    ).schema
    packed = shards.groupBy("shard").applyInArrow(pickle_by_value(pack_shard), schema)
    return packed.unionByName(pieces.filter("length = 0"), allowMissingColumns=True)


def build_sequence_texts(layout: DataFrame, docs: DataFrame) -> DataFrame:
    """Return `sequence_id`, `capacity` and the pieces' `texts` for a layout packed by word count.

    Each word keeps its trailing whitespace. Each id, including null, should map to a single text;
    if there are several, the lexicographically smallest is used.
    """
    nonempty_pieces = with_columns(layout.filter("length > 0"), key="struct(doc_id)")
    placement_expr = "struct(sequence_id, capacity, `offset`, start, length)"
    placements = aggregate_by(
        nonempty_pieces, ["key", "copy"], places=f"collect_list({placement_expr})"
    )
    texts = aggregate_by(
        docs.selectExpr("struct(doc_id) AS key", "text"), ["key"], text="min(text)"
    )
    words = regexp_extract_all("text", lit(f"{WORD_PATTERN}[{WHITESPACE}]*"), 0)
    tokenized = placements.join(texts, "key").select("places", words.alias("words"))
    piece_expr = "struct(`offset`, array_join(slice(words, int(start + 1), int(length)), '') AS text)"
    return aggregate_by(
        tokenized.selectExpr("words", "inline(places)"),
        ["sequence_id", "capacity"],
        texts=f"sort_array(collect_list({piece_expr})).text",
    )
