"""Decompress zip archives into CSV blocks for each table.

An archive is either stored inline in the `content` column or referenced by `path`. Files can be
arbitrarily large: one task reads only the central directory, then each table is decompressed in
its own task using range reads.
"""

import io
import zipfile
from collections.abc import Collection, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer

from routepulse.files import StorageError, open_byte_range, task_filesystem
from routepulse.schemas import FEED_TABLES
from routepulse.sources.csv_blocks import CsvError, batch_blocks, split_into_blocks
from routepulse.workspace import pickle_by_value, spread

DELIVERY_COLUMNS = ("delivery_id", "feed_id", "published_at")

_BLOCK_COLUMNS = ("table_name", "header", "body", "damage")
_TABLE_BY_MEMBER = {f"{name}.txt": name for name in FEED_TABLES}

# Sentinel for members that are not feed tables. They are only checksummed, all in a single task.
_OTHER_MEMBERS = ""


def _get_member_table(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    """Return the member's table name or `_OTHER_MEMBERS`. For duplicate names, the last is used."""
    is_last = member is archive.getinfo(member.filename)
    return (
        _TABLE_BY_MEMBER.get(member.filename, _OTHER_MEMBERS)
        if is_last
        else _OTHER_MEMBERS
    )


def _read_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[tuple]:
    if table_name := _get_member_table(archive, member):
        try:
            with archive.open(member) as stream:
                yield from (
                    (table_name, *block, None) for block in split_into_blocks(stream)
                )
            return
        except CsvError:
            yield table_name, None, None, "bad_csv"
    # Reading a member to EOF verifies its checksum.
    with archive.open(member) as stream:
        while stream.read(1 << 20):
            pass


def read_archive_blocks(
    file: BinaryIO, tables: Collection[str] | None = None
) -> Iterator[tuple]:
    """Yield the CSV blocks of `tables` (all by default), then a final integrity status row."""
    try:
        with zipfile.ZipFile(file) as archive:
            for member in archive.infolist():
                if tables is None or _get_member_table(archive, member) in tables:
                    yield from _read_member_blocks(archive, member)
    except (MemoryError, StorageError):
        raise
    except Exception:
        # The read itself succeeded, so any zipfile or codec error means the archive is corrupt.
        yield None, None, None, "unreadable"
    else:
        yield None, None, None, None


def _list_archive_tables(path: str) -> list[str]:
    fs, fs_path = task_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        try:
            with zipfile.ZipFile(open_byte_range(file)) as archive:
                return sorted(
                    {_get_member_table(archive, m) for m in archive.infolist()}
                ) or [_OTHER_MEMBERS]
        except (MemoryError, StorageError):
            raise
        except Exception:
            return [_OTHER_MEMBERS]


def _list_tables_batch(paths: pa.Array) -> pa.Array:
    return pa.array(map(_list_archive_tables, paths.to_pylist()), pa.list_(pa.string()))


def _read_blocks_from_content(batch: pa.RecordBatch, row: int) -> Iterator[tuple]:
    return read_archive_blocks(io.BytesIO(batch["content"][row].as_py()))


def _read_blocks_from_file(batch: pa.RecordBatch, row: int) -> Iterator[tuple]:
    fs, fs_path = task_filesystem(batch["path"][row].as_py())
    with fs.open_input_file(fs_path) as file:
        yield from read_archive_blocks(
            open_byte_range(file), [batch["member"][row].as_py()]
        )


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], from_files: bool
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"row": "int64", **dict.fromkeys(_BLOCK_COLUMNS, "string")})
    read_blocks = _read_blocks_from_file if from_files else _read_blocks_from_content
    for batch in batches:
        rows = (
            (row, *block)
            for row in range(len(batch))
            for block in read_blocks(batch, row)
        )
        for blocks in batch_blocks(rows, schema):
            deliveries = batch.select(DELIVERY_COLUMNS).take(blocks["row"])
            yield pa.record_batch(
                [*deliveries.columns, *blocks.columns[1:]],
                [*DELIVERY_COLUMNS, *_BLOCK_COLUMNS],
            )


def is_file_backed(archives: DataFrame) -> bool:
    return "content" not in archives.columns


def list_archive_members(archives: DataFrame) -> DataFrame:
    """Return one row per `member` to decompress, based on each zip file's central directory."""
    table_names = arrow_udf(pickle_by_value(_list_tables_batch), "array<string>")(
        "path"
    )
    return archives.select(
        *DELIVERY_COLUMNS, "path", explode_outer(table_names).alias("member")
    )


def decompress_archives(archives: DataFrame) -> DataFrame:
    """Return each delivery's CSV blocks (`table_name`, `header`, `body`) and errors (`damage`)."""
    template_df = archives.selectExpr(
        *DELIVERY_COLUMNS, *(f"CAST(NULL AS STRING) AS {c}" for c in _BLOCK_COLUMNS)
    )
    if from_files := is_file_backed(archives):
        input_df = spread(list_archive_members(archives), "delivery_id", "member")
    else:
        input_df = archives.select(*DELIVERY_COLUMNS, "content")
    return input_df.mapInArrow(
        pickle_by_value(partial(_decompress_batches, from_files=from_files)),
        template_df.schema,
    )
