"""Unpack and read feeds stored as one folder of `<table>.txt` files per feed."""

import codecs
import io
import shutil
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from routepulse.feed import Feed
from routepulse.files import (
    HadoopFileSystem,
    open_byte_range,
    encode_path_component,
    task_filesystem,
)
from routepulse.relational import with_columns
from routepulse.schemas import to_ddl
from routepulse.sources.csv_blocks import (
    CsvError,
    batch_blocks,
    validate_blocks,
    split_into_blocks,
    parse_typed_rows,
)
from routepulse.sources.csv_splits import SPLIT_BYTES, split_into_record_ranges
from routepulse.workspace import for_each_batch, pickle_by_value, spread, widen

_FILE_SCHEMA = {"feed_id": "string", "path": "string"}
_BLOCK_SCHEMA = dict.fromkeys(("feed_id", "table_name", "header", "body"), "string")


def _unpack_archive(content: bytes, uri: str) -> None:
    fs, folder = task_filesystem(uri)
    fs.create_dir(folder)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in archive.namelist():
            path, temp_path = (
                f"{folder}/{encode_path_component(name)}",
                f"{folder}/.{uuid.uuid4().hex}",
            )
            if name.endswith("/") or fs.get_file_info(path).type != FileType.NotFound:
                continue
            with archive.open(name) as source, fs.open_output_stream(temp_path) as sink:
                shutil.copyfileobj(source, sink)
            fs.move(temp_path, path)


def unpack_archives(archives_df: DataFrame, folder: str) -> None:
    """Extract valid archives byte for byte into `<folder>/<delivery_id>/`.

    Member names are escaped into plain file names to prevent path traversal. Each file is written
    atomically, and existing files, such as those left by a failed task attempt, are skipped.
    """
    root = HadoopFileSystem(archives_df.sparkSession, folder).root

    def unpack_batch(batch: pa.RecordBatch) -> None:
        for delivery_id, content in zip(
            batch["delivery_id"].to_pylist(), batch["content"]
        ):
            _unpack_archive(content.as_py(), f"{root}/{delivery_id}")

    for_each_batch(
        widen(archives_df.select("delivery_id", "content"), "delivery_id"), unpack_batch
    )


def _list_feeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for root in (root for batch in batches for root in batch["root"].to_pylist()):
        fs, folder = task_filesystem(root)
        entries = fs.get_file_info(FileSelector(folder))
        feed_ids = (
            entry.base_name for entry in entries if entry.type == FileType.Directory
        )
        yield from batch_blocks(
            ((feed_id, f"{root}/{feed_id}") for feed_id in feed_ids),
            pa.schema(_FILE_SCHEMA),
        )


def _get_file_sizes(paths: pa.Array) -> pa.Array:
    file_infos = (
        fs.get_file_info(path) for fs, path in map(task_filesystem, paths.to_pylist())
    )
    return pa.array(
        [info.size if info.is_file else None for info in file_infos], pa.int64()
    )


def list_table_files(
    spark: SparkSession, folders: str | Sequence[str], table: str
) -> DataFrame:
    """Return the `feed_id`, `path` and `size` of a table's files, listing them on the executors."""
    roots = [
        HadoopFileSystem(spark, f).root
        for f in ([folders] if isinstance(folders, str) else folders)
    ]
    roots_df = spark.range(0, len(roots), 1, len(roots)).select(lit(roots)[col("id")])
    feeds_df = roots_df.toDF("root").mapInArrow(
        pickle_by_value(_list_feeds), to_ddl(_FILE_SCHEMA)
    )
    paths_df = with_columns(
        spread(feeds_df, "path"), path=f"concat(path, '/{table}.txt')"
    )
    file_size_udf = arrow_udf(
        pickle_by_value(_get_file_sizes), "long"
    ).asNondeterministic()
    return paths_df.withColumn("size", file_size_udf("path")).filter("size IS NOT NULL")


def _read_range_blocks(path: str, start: int, end: int) -> Iterator[tuple[str, str]]:
    fs, fs_path = task_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        # The header is in the first range that contains a non-empty line.
        if not _is_blank(open_byte_range(file, 0, start)):
            header, _ = next(split_into_blocks(open_byte_range(file)))
            yield from split_into_blocks(
                open_byte_range(file, start, end), header=header
            )
        elif end == file.size() or not _is_blank(open_byte_range(file, 0, end)):
            yield from split_into_blocks(open_byte_range(file, 0, end))


def _is_blank(stream: BinaryIO) -> bool:
    lines = chain([stream.readline().removeprefix(codecs.BOM_UTF8)], stream)
    return all(line in (b"", b"\n", b"\r\n") for line in lines)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], table: str
) -> Iterator[pa.RecordBatch]:
    def read_blocks(
        feed_id: str, path: str, start: int, end: int
    ) -> Iterator[tuple[str, ...]]:
        try:
            yield from (
                (feed_id, table, *block)
                for block in _read_range_blocks(path, start, end)
            )
        except CsvError as error:
            raise CsvError(f"bad_csv in {feed_id}/{table}.txt: {error}") from error

    ranges = (
        row for batch in batches for row in batch.drop_columns("size").to_pylist()
    )
    return batch_blocks(
        (block for row in ranges for block in read_blocks(**row)),
        pa.schema(_BLOCK_SCHEMA),
    )


def read_table(
    spark: SparkSession,
    folders: str | Sequence[str],
    table: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a table from all `<folder>/<feed_id>/<table>.txt` files, casting columns by name.

    Large files are read in parallel, in splits of about `split_bytes`. There is no ledger in which
    to record a rejected feed, so a malformed file fails the job with an error that names it.
    """
    ranges_df = split_into_record_ranges(
        list_table_files(spark, folders, table), split_bytes
    )
    read_fn = pickle_by_value(partial(_read_ranges, table=table))
    validated_df = validate_blocks(
        spread(ranges_df, "path", "start").mapInArrow(read_fn, to_ddl(_BLOCK_SCHEMA))
    )
    error_message = f"concat(fault, ' in ', feed_id, '/{table}.txt')"
    valid_df = with_columns(
        validated_df, body=f"IF(fault IS NULL, body, raise_error({error_message}))"
    )
    return parse_typed_rows(valid_df, table, keep=["feed_id"])


def read_feed_folders(
    spark: SparkSession, folders: str | Sequence[str], split_bytes: int = SPLIT_BYTES
) -> Feed:
    """Read the timetable tables of all unpacked feeds in one or more folders."""
    return Feed(lambda name: read_table(spark, folders, name, split_bytes))
