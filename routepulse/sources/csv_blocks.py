"""Parse CSV files whose columns vary from file to file.

Spark's CSV source resolves columns by position, cannot read zip archives, and cannot split a file
with line breaks inside quoted fields. Instead, a task only decodes a file and splits it into small
blocks of complete records, each with a copy of the header. Blocks are ordinary rows, so Spark can
distribute them regardless of file size and parse, validate and cast them with built-in functions.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.functions.clock import CLOCK_PATTERN
from routepulse.functions.expressions import let
from routepulse.relational import with_columns, aggregate_by
from routepulse.schemas import FEED_TABLES

BLOCK_CHARS = 32 * 1024

# RFC 4180 patterns, written to behave identically in Python and Java and to avoid backtracking.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_COMPLETE_RECORDS = re.compile(rf"(?:{_RECORD}\r?\n)*+")
_HEADER = re.compile(rf"(?:\r?\n)*+({_RECORD})\r?\n")
_INSIDE_QUOTES = re.compile(rf'(?:{_FIELD},)*+"(?:[^"]++|"")*+')
_OUTSIDE_QUOTES = re.compile(rf"{_RECORD}\r?")

_BLOCKS_PER_BATCH = 256


def _regex_for_numbers_below(limit: int) -> str:
    """Build a regex that matches unsigned integers below `limit`."""
    digits = str(limit)
    same_length_patterns = (
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(same_length_patterns)})"


_PATTERN_BY_TYPE = {
    "bigint": f"[+-]?{_regex_for_numbers_below(2**63)}|-0*{2**63}",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": "[01]",
}
_CLOCK_FIELD_PATTERN = f" *+(?:{CLOCK_PATTERN} *+)?"
_CLOCK_COLUMNS = ("arrival_time", "departure_time")


class CsvError(ValueError):
    """Raised when a file is not UTF-8, has no header, or has malformed quoting."""


def _read_through_next_quote(text_stream: io.TextIOWrapper, block_chars: int) -> str:
    """Read chunks until one contains a quote. Buffer them compressed, as the field may never close."""
    compressed_chunks = []
    while '"' not in (chunk := text_stream.read(block_chars)):
        if not chunk:
            raise CsvError("a quote is left open")
        compressed_chunks.append(zlib.compress(chunk.encode(), 1))
    return "".join(zlib.decompress(part).decode() for part in compressed_chunks) + chunk


def _iter_record_chunks(
    text_stream: io.TextIOWrapper, block_chars: int
) -> Iterator[str]:
    pending, at_eof = "", False
    while not at_eof:
        read_size = max(block_chars, len(pending))
        chunk = text_stream.read(read_size)
        at_eof = len(chunk) < read_size
        pending += f"{chunk}\n" if at_eof else chunk
        end = (
            _COMPLETE_RECORDS.match(pending).end()
            if '"' in pending
            else pending.rfind("\n") + 1
        )
        yield pending[:end]
        pending = pending[end:]
        if '"' in pending and not _OUTSIDE_QUOTES.fullmatch(pending):
            if not _INSIDE_QUOTES.fullmatch(pending):
                raise CsvError("text follows a closing quote")
            pending += _read_through_next_quote(text_stream, block_chars)


def split_into_blocks(
    stream: BinaryIO, block_chars: int = BLOCK_CHARS, header: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield `(header, body)` blocks of complete records. A header-only file still yields one block.

    If `header` is given, the stream is a later part of the file and starts at a record boundary.
    """
    text_stream = io.TextIOWrapper(
        stream, encoding="utf-8-sig" if header is None else "utf-8", newline=""
    )
    try:
        for body in _iter_record_chunks(text_stream, block_chars):
            if header is None and (header_match := _HEADER.match(body)):
                header, body = header_match[1], body[header_match.end() :]
            if header is not None:
                yield header, body
    except UnicodeDecodeError as error:
        raise CsvError("the text is not UTF-8") from error
    if header is None:
        raise CsvError("there is no header")


def batch_blocks(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group block rows into Arrow record batches of bounded size for `mapInArrow`."""
    rows = iter(rows)
    while batch := list(islice(rows, _BLOCKS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)


def _fields(record: str) -> str:
    unquote_expr = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return rf"""IF(contains({record}, '"'),
        transform(regexp_extract_all(concat({record}, ','), r'\G({_FIELD}),'), f -> {unquote_expr}),
        split({record}, ','))"""


def _parse_records_expr(body: str) -> str:
    records_expr = rf"""IF(contains({body}, '"'),
        regexp_extract_all({body}, r'\G({_RECORD})\r?\n'),
        split(replace({body}, '\r\n', '\n'), '\n'))"""
    return f"transform(array_remove({records_expr}, ''), record -> {_fields('record')})"


def _declared_columns_expr() -> str:
    map_entries = (
        f"'{table}', '{' '.join(columns)}'" for table, columns in FEED_TABLES.items()
    )
    return f"split(map({', '.join(map_entries)})[table_name], ' ')"


def resolve_block_columns(blocks_df: DataFrame) -> DataFrame:
    """Resolve the columns of each block (`table_name`, `header`, `body`) against its table schema.

    Replaces `header` with `names`, the parsed column names, and `places`, the index of each
    declared column in `names`. Names must match exactly, and the first occurrence is used.
    """
    indices_expr = f"transform({_declared_columns_expr()}, name -> INT(array_position(names, name)) - 1)"
    return with_columns(
        with_columns(blocks_df, names=_fields("header")).drop("header"),
        places=indices_expr,
    )


def validate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Apply `resolve_block_columns` and add a `fault` column: `bad_csv`, `bad_value` or null.

    `bad_csv` takes precedence. Each block is matched as a whole against a regex built from its
    header, so no fields have to be extracted.
    """
    pattern_entries = ", ".join(
        f"""'{table}.{column}', r'(?:"(?:{pattern})?"|(?:{pattern})?)'"""
        for table, columns in FEED_TABLES.items()
        for column, dtype in columns.items()
        if (
            pattern := (
                _CLOCK_FIELD_PATTERN
                if column in _CLOCK_COLUMNS
                else _PATTERN_BY_TYPE.get(dtype)
            )
        )
    )

    def all_match_expr(field_pattern: str) -> str:
        record_pattern = (
            f"array_join(transform(names, (name, i) -> {field_pattern}), ',')"
        )
        return rf"body RLIKE concat(r'\A(?:\r?\n|', {record_pattern}, r'\r?\n)*+\z')"

    any_field = f"r'{_FIELD}'"
    column_key = "IF(array_contains(places, i), concat(table_name, '.', name), NULL)"
    error_expr = f"""CASE WHEN {all_match_expr(f"coalesce(map({pattern_entries})[{column_key}], {any_field})")} THEN NULL
        WHEN {all_match_expr(any_field)} THEN 'bad_value' ELSE 'bad_csv' END"""
    return with_columns(resolve_block_columns(blocks_df), fault=error_expr)


def parse_typed_rows(
    validated_df: DataFrame, table: str, keep: Sequence[str]
) -> DataFrame:
    """Parse one table's valid blocks into rows of the `keep` expressions, then the declared columns.

    Missing columns and empty fields become null.
    """
    column_exprs = (
        f"IF(get(row, places[{i}]) <> '', CAST(row[places[{i}]] AS {dtype}), NULL) AS `{name}`"
        for i, (name, dtype) in enumerate(FEED_TABLES[table].items())
    )
    return with_columns(
        validated_df, row=f"explode({_parse_records_expr('body')})"
    ).selectExpr(*keep, *column_exprs)


def profile_columns(validated_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Count rows and non-empty values for each declared or present column, grouped by `file_keys`."""
    non_empty_count_expr = let(
        "place",
        "INT(array_position(names, name)) - 1",
        "size(filter(rows, row -> get(row, place) <> ''))",
    )
    stats_expr = f"""named_struct('column_name', name,
        'declared', array_contains(wanted, name), 'in_header', array_contains(names, name),
        'nrows', size(rows), 'nfilled', {non_empty_count_expr})"""
    profile_expr = let(
        "rows",
        _parse_records_expr("body"),
        f"transform(array_union(wanted, names), name -> {stats_expr})",
    )
    return aggregate_by(
        with_columns(validated_df, wanted=_declared_columns_expr()).selectExpr(
            *file_keys, f"inline({profile_expr})"
        ),
        [*file_keys, "column_name", "declared", "in_header"],
        nrows="sum(nrows)",
        nfilled="sum(nfilled)",
    )
