"""Split large CSV files at record boundaries, even when quoted fields contain line breaks.

A line either starts a record or continues a quoted field, and only the preceding bytes determine
which. Tasks therefore scan their byte ranges in parallel under both assumptions and report the
final quote state and the offset of the first record. A window over these few rows then resolves
the actual initial state of each range. The result is exact, and no file content is shuffled.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.files import open_byte_range, task_filesystem
from routepulse.relational import with_columns, expand_range, over, running_sum
from routepulse.schemas import to_ddl
from routepulse.workspace import pickle_by_value, spread

SPLIT_BYTES = 16 << 20

# A quote is special only at the start of a field; elsewhere it is a literal, as in `5" disk`.
_TO_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
_QUOTING = rb'(?<![^,\n])"%b|(?<=[^,\n])"' % _TO_CLOSING_QUOTE
_REST_OF_FIELD = re.compile(_TO_CLOSING_QUOTE)
_REST_OF_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTING)
_CLOSED_TEXT = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTING)


class RangeScan(NamedTuple):
    """Scan results for a byte range, assuming its first line starts `outside` or `inside` quotes.

    `border_*` is the offset of the first record, or None if no record starts in the range.
    `open_*` is true if a quoted field is still open after the last line.
    """

    border_outside: int | None
    border_inside: int | None
    open_outside: bool
    open_inside: bool


_RANGE_SCHEMA = {"path": "string", "size": "bigint", "start": "bigint"}
_RANGE_SCAN_SCHEMA = dict(
    zip(RangeScan._fields, ("bigint", "bigint", "boolean", "boolean"))
)


def scan_range(file: BinaryIO, start: int, end: int) -> RangeScan:
    """Scan the lines that begin in `[start, end)` under both initial quote states."""
    file.seek(max(start - 1, 0))
    if start and not file.readline(end - start).endswith(b"\n"):
        return RangeScan(None, None, False, True)
    line_start = file.tell()
    lines = file.read(end - line_start)
    if not lines.endswith(b"\n"):
        lines += file.readline()
    if b'"' not in lines:
        return RangeScan(line_start, None, False, True)

    open_outside = not _CLOSED_TEXT.fullmatch(lines)
    if not (field_match := _REST_OF_FIELD.match(lines)):
        return RangeScan(line_start, None, open_outside, True)
    record_match = _REST_OF_RECORD.match(lines, field_match.end())
    open_inside = not _CLOSED_TEXT.fullmatch(lines, field_match.end())
    return RangeScan(
        line_start,
        record_match and line_start + record_match.end(),
        open_outside,
        open_inside,
    )


def _scan_range_batches(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    def scan_file_range(path: str, size: int, start: int) -> RangeScan:
        if size <= split_bytes:
            return RangeScan(0, None, False, False)
        fs, fs_path = task_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            return scan_range(
                open_byte_range(file), start, min(start + split_bytes, size)
            )

    arrow_types = {"bigint": pa.int64(), "boolean": pa.bool_()}
    for batch in batches:
        scans = [
            scan_file_range(**row)
            for row in batch.select(list(_RANGE_SCHEMA)).to_pylist()
        ]
        for (name, dtype), values in zip(_RANGE_SCAN_SCHEMA.items(), zip(*scans)):
            batch = batch.append_column(name, pa.array(values, arrow_types[dtype]))
        yield batch


def split_into_record_ranges(
    files_df: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split files (`path`, `size`) into byte ranges (`start`, `end`) aligned to record boundaries.

    The ranges cover each file without overlap. Files of at most `split_bytes` are not opened.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    ranges_df = expand_range(
        files_df, "0", f"greatest(size - 1, 0) DIV {int(split_bytes)}", "start"
    )
    ranges_df = spread(
        with_columns(ranges_df, start=f"start * {int(split_bytes)}"), "path", "start"
    )
    scan_fn = pickle_by_value(partial(_scan_range_batches, split_bytes=split_bytes))
    scanned_df = ranges_df.mapInArrow(
        scan_fn, to_ddl(dict(ranges_df.dtypes) | _RANGE_SCAN_SCHEMA)
    )

    # A range preserves the quote state, toggles it, or resets it to a fixed value. Its initial
    # state therefore follows from the most recent reset and the number of toggles since then.
    toggle_expr = "INT(open_outside AND NOT open_inside)"
    reset_state_expr = (
        "IF(open_outside = open_inside, INT(open_outside) + flipped, NULL)"
    )
    file_window = over(["path"], ["start"])
    toggles_df = with_columns(
        scanned_df,
        flipped=f"{running_sum(toggle_expr, ['path'], ['start'])} - {toggle_expr}",
    )
    starts_in_quotes = f"(coalesce(lag({reset_state_expr}) IGNORE NULLS {file_window}, 0) + flipped) % 2 = 1"
    boundaries_df = with_columns(
        toggles_df, start=f"IF({starts_in_quotes}, border_inside, border_outside)"
    )
    boundaries_df = boundaries_df.filter("start IS NOT NULL").drop(
        "flipped", *_RANGE_SCAN_SCHEMA
    )
    return with_columns(boundaries_df, end=f"coalesce(lead(start) {file_window}, size)")
