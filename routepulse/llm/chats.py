"""Render chat logs as training texts, dropping intermediate snapshots of each conversation.

A service that logs the full history with every request stores each conversation once per turn.
A rolling hash identifies every prefix of every conversation, and a conversation is dropped if its
hash matches a proper prefix. Hashes are sums of position-keyed terms, so even a single very long
conversation is hashed in parallel. Deduplication uses only digests; texts are shuffled once, for
rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, replace, struct, transform, translate

from routepulse.functions.expressions import array_sum, let
from routepulse.relational import (
    with_columns,
    materialize_range_partitions,
    number_rows,
    with_running_total,
    aggregate_by,
)
from routepulse.workspace import scratch_table

UNKNOWN_ROLE = "unknown"

_TURN_CHUNK_SIZE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, newline, text, `closing` and newline.

    Defaults to ChatML. The model is trained on the text and `closing` of `trained_role` turns.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def _defused(self, text: Column) -> Column:
        """Escape template markers in `text` by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render(self, role: Column, text: Column) -> Column:
        """Return a struct of the turn's `head`, `body` and whether the body is `trained` on."""
        sanitized_role = translate(self._defused(role), "\n", " ")
        return struct(
            concat(lit(self.opening), sanitized_role, lit("\n")).alias("head"),
            concat(self._defused(text), lit(self.closing)).alias("body"),
            (role == self.trained_role).alias("trained"),
        )


def _add_turn_keys(turns: DataFrame) -> DataFrame:
    """Return each row's `conversation`, `text` and a `slot` key that identifies and orders turns."""
    normalized = turns.selectExpr(
        "conv_id", "turn", "role", "coalesce(string(text), '') AS text"
    )
    slot_expr = f"""struct(turn IS NULL AS unnumbered, turn,
        coalesce(string(role), '{UNKNOWN_ROLE}') AS role, unhex(md5(text)) AS digest)"""
    return normalized.selectExpr(
        "struct(conv_id AS id) AS conversation", f"{slot_expr} AS slot", "text"
    )


def _assign_turn_positions(turns: DataFrame) -> DataFrame:
    partitioned = materialize_range_partitions(
        _add_turn_keys(turns).drop("text").distinct(), ["conversation", "slot"]
    )
    return scratch_table(
        number_rows(partitioned, ["conversation"], ["_range"], ["slot"], "position")
    )


def _drop_prefix_conversations(positions: DataFrame) -> DataFrame:
    # Each term has 88 bits, so sums over billions of turns still fit in a decimal.
    hashed = with_columns(
        positions, hash="md5(concat(position, ':', hex(slot.digest), slot.role))"
    )
    high, low = (
        f"CAST(conv(substr(hash, {start}, 11), 16, 10) AS DECIMAL(14))"
        for start in (1, 12)
    )
    terms = hashed.selectExpr(
        "conversation", "_range", "position", f"{high} * {16**11}BD + {low} AS term"
    )
    prefix_hashes = with_running_total(
        terms, "term", ["conversation"], ["_range"], ["position"], "prefix"
    )
    proper_prefixes = prefix_hashes.selectExpr(
        "position - 1 AS n_turns", "prefix - term AS prefix"
    )

    conversation_hashes = aggregate_by(
        terms, ["conversation"], n_turns="count(*)", prefix="sum(term)"
    )
    deduplicated = aggregate_by(
        conversation_hashes,
        ["n_turns", "prefix"],
        conv_id="min(conversation.id)",
        n_logged="count(*)",
    )
    maximal = deduplicated.join(
        proper_prefixes.distinct(), ["n_turns", "prefix"], "anti"
    )
    return maximal.select("conv_id", "n_turns", "n_logged")


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the `conv_id` and `n_turns` of each conversation that is not a prefix of another.

    `turns` has `conv_id`, `turn`, `role` and `text`. Turns are compared by role and text; turn
    numbers only determine order. Identical conversations are deduplicated to the one with the
    smallest id and counted in `n_logged`.

    Duplicate rows count once. Turns with equal numbers are ordered by role, then by the MD5 of
    their text, and null numbers sort last. A null role becomes `unknown` and a null text becomes
    empty. All rows with a null `conv_id` form one conversation.
    """
    return _drop_prefix_conversations(_assign_turn_positions(turns))


def _start_offsets(sizes: str) -> str:
    """Build SQL for the start offsets (exclusive prefix sums) of segments with the given `sizes`.

    Offsets are computed in chunks because each append copies the array.
    """
    base_offset = array_sum("slice(sizes, 1, at)", "0L")
    chunk_offsets = f"""aggregate(slice(sizes, at + 1, {_TURN_CHUNK_SIZE - 1}), array({base_offset}),
        (starts, size) -> array_append(starts, element_at(starts, -1) + size))"""
    chunks = f"transform(sequence(0, size(sizes) - 1, {_TURN_CHUNK_SIZE}), at -> {chunk_offsets})"
    return let("sizes", sizes, f"flatten({chunks})")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render each maximal conversation with `template`.

    Nulls, ties and duplicates are handled as in `find_maximal_conversations`.

    Returns `conv_id`, `part`, `n_turns`, `n_logged`, `text` and `trained_spans`: the (start, end)
    code point ranges, end exclusive, on which the loss is computed. By default each conversation is
    one row with `part` 0, regardless of length. If `part_turns` is set, longer conversations are
    split into multiple parts. Text is never truncated, and empty input produces empty output.
    """
    positions = _assign_turn_positions(turns)
    maximal = with_columns(
        _drop_prefix_conversations(positions), conversation="struct(conv_id AS id)"
    )
    if part_turns is None:
        # Spark drops a constant join key, which would stop the join from reusing the text shuffle.
        join_keys = ["conversation"]
        maximal = with_columns(maximal, part="0L")
        keyed_turns = _add_turn_keys(turns)
    else:
        join_keys = ["conversation", "part"]
        part_size = int(part_turns)
        maximal = with_columns(
            maximal, part=f"explode(sequence(0, (n_turns - 1) div {part_size}))"
        )
        overflow_turns = positions.selectExpr(
            "conversation", "slot", f"(position - 1) div {part_size} AS part"
        )
        overflow_turns = scratch_table(overflow_turns.filter("part > 0"))
        keyed_turns = (
            _add_turn_keys(turns)
            .join(overflow_turns, ["conversation", "slot"], "left")
            .fillna(0, "part")
        )
    parts = aggregate_by(
        keyed_turns, join_keys, turns="sort_array(collect_set(struct(slot, text)))"
    )
    rendered_turns = transform(
        "turns", lambda turn: template.render(turn["slot"]["role"], turn["text"])
    )
    turn_offsets = _start_offsets(
        "transform(pieces, p -> length(p.head) + length(p.body) + 1L)"
    )
    body_start = "starts[i] + length(p.head)"
    span_expr = f"struct({body_start} AS start, {body_start} + length(p.body) AS end)"
    rendered = parts.join(maximal, join_keys).withColumn("pieces", rendered_turns)
    return with_columns(rendered, starts=turn_offsets).selectExpr(
        "conversation.id AS conv_id",
        "part",
        "bigint(size(pieces)) AS n_turns",
        "n_logged",
        r"array_join(transform(pieces, p -> concat(p.head, p.body, '\n')), '') AS text",
        f"array_compact(transform(pieces, (p, i) -> if(p.trained, {span_expr}, NULL))) AS trained_spans",
    )
