"""The `shapefile` Spark data source: a folder of ESRI Shapefile file sets, partitioned by feed.

Tasks write directly to the final location, with the attempt ID in each file name, so no file is
ever moved. Each attempt writes a manifest of its file sets. Spark commits one attempt per task;
the job commit deletes the file sets listed by all other attempts, then records the committed
attempts in the job manifest.
"""

import json
import threading
import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routepulse.files import encode_path_component, task_filesystem
from routepulse.schemas import LINE_TYPE, POINT_TYPE
from routepulse.sources.shapefile import (
    EXTENSIONS,
    MAX_NAME_CHARS,
    decode_file_set,
    encode_set,
)
from routepulse.workspace import pickle_by_value

FORMAT = "shapefile"
MANIFEST = "_MANIFEST"

# Roll over to a new file set at either limit, well below the format's maximum of 2 GB per file.
MAX_FILE_SET_RECORDS = 100_000
_MAX_FILE_SET_BYTES = 128 * 1024 * 1024

_FIELD_TYPES = {
    "string",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "boolean",
}

_REGISTERED_SESSIONS = weakref.WeakSet()
_REGISTRATION_LOCK = threading.Lock()


def validate_schema(schema: StructType) -> None:
    """Raise ValueError if required columns are missing or a column type or name is unsupported."""
    columns = {field.name: field.dataType.simpleString() for field in schema}
    if (
        columns.pop("geometry", None) not in (POINT_TYPE, LINE_TYPE)
        or columns.get("feed_id") != "string"
    ):
        raise ValueError(
            "A layer needs a text column feed_id and a geometry of points or lines"
        )
    if unsupported_columns := [
        name for name, dtype in columns.items() if dtype not in _FIELD_TYPES
    ]:
        raise ValueError(
            f"A Shapefile cannot hold the columns {', '.join(unsupported_columns)}"
        )
    if long_names := [name for name in columns if len(name.encode()) > MAX_NAME_CHARS]:
        raise ValueError(
            f"These names are too long for a Shapefile: {', '.join(long_names)}"
        )


def _split_batches_by_feed(
    batches: Iterator[pa.RecordBatch], set_records: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by feed into single-feed tables of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["feed_id"]).run_ends.to_pylist()]
        ):
            for offset in range(start, end, set_records):
                chunk = batch[offset : min(offset + set_records, end)]
                if buffered and (
                    buffered[0]["feed_id"][0] != chunk["feed_id"][0]
                    or sum(map(len, buffered)) + len(chunk) > set_records
                    or sum(part.nbytes for part in buffered) > _MAX_FILE_SET_BYTES
                ):
                    yield pa.Table.from_batches(buffered)
                    buffered = []
                buffered.append(chunk)
    if buffered:
        yield pa.Table.from_batches(buffered)


class _LayerFolder:
    """File operations for one layer, using paths relative to its folder."""

    def __init__(self, uri: str):
        self._files, self._root = task_filesystem(
            f"file:{uri}" if uri.startswith("/") else uri
        )

    def has(self, name: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{name}").is_file

    def names(self, folder: str) -> list[str]:
        selector = FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        return [
            f"{folder}/{entry.base_name}"
            for entry in self._files.get_file_info(selector)
        ]

    def create_folder(self, name: str) -> None:
        self._files.create_dir(f"{self._root}/{name}")

    def read(self, name: str) -> bytes:
        with self._files.open_input_stream(f"{self._root}/{name}") as file:
            return file.read()

    def write(self, name: str, content: bytes) -> None:
        with self._files.open_output_stream(f"{self._root}/{name}") as file:
            file.write(content)

    def read_note(self, name: str) -> Any:
        # An empty file means the task died right after opening it, leaving no data for it to track.
        return json.loads(self.read(name) or "{}")

    def write_note(self, name: str, content: Any) -> None:
        self.write(name, json.dumps(content).encode())

    def remove(self, name: str) -> None:
        with suppress(FileNotFoundError):
            self._files.delete_file(f"{self._root}/{name}")

    def withdraw(self, manifest_path: str) -> None:
        """Delete one of this job's manifests and its file sets, starting with the .shp viewers open."""
        with suppress(FileNotFoundError):
            for stem in self.read_note(manifest_path):
                for extension in reversed(EXTENSIONS):
                    self.remove(f"{stem}.{extension}")
            self.remove(manifest_path)


@dataclass
class _ShapefileCommitMessage(WriterCommitMessage):
    """The manifest path of a successful task attempt, or None if it wrote no rows."""

    listing: str | None


class ShapefileWriter(DataSourceArrowWriter):
    """Writer for a single job. Cleanup only deletes files listed by this job's own task attempts."""

    def __init__(
        self, path: str, schema: StructType, set_records: int = MAX_FILE_SET_RECORDS
    ):
        validate_schema(schema)
        self._path = path
        self._schema = schema
        self._set_records = set_records
        self._lists = f"_sets-{uuid.uuid4().hex}"
        self._running = f"{self._lists}/running"
        folder = _LayerFolder(path)
        if folder.has(MANIFEST):
            raise FileExistsError(
                f"{path} holds a layer already; write to a new folder"
            )
        folder.create_folder(self._lists)
        folder.write_note(self._running, {})

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ShapefileCommitMessage:
        folder = _LayerFolder(self._path)
        task_context = TaskContext.get()
        attempt_id = f"{task_context.partitionId() if task_context else 0:05}-{uuid.uuid4().hex[:8]}"
        manifest_path = f"{self._lists}/{attempt_id}"
        feed_id_by_stem = {}
        marker_paths = []
        try:
            for set_index, records in enumerate(
                _split_batches_by_feed(iterator, self._set_records)
            ):
                feed_id = records["feed_id"][0].as_py()
                subfolder = f"feed_id={encode_path_component(feed_id)}"
                stem = f"{subfolder}/part-{attempt_id}-{set_index}"
                # Write a marker first so the file set can be cleaned up even if this task dies.
                marker_paths.append(f"{manifest_path}-{set_index}")
                folder.write_note(marker_paths[-1], {stem: feed_id})
                folder.create_folder(subfolder)
                for extension, content in encode_set(
                    records.drop_columns("feed_id")
                ).items():
                    folder.write(f"{stem}.{extension}", content)
                feed_id_by_stem[stem] = feed_id
            if feed_id_by_stem:
                folder.write_note(manifest_path, feed_id_by_stem)
            if not folder.has(self._running):
                raise RuntimeError("The job has ended without this attempt")
        except BaseException:
            for path in (manifest_path, *marker_paths):
                folder.withdraw(path)
            raise
        for path in marker_paths:
            folder.remove(path)
        return _ShapefileCommitMessage(manifest_path if feed_id_by_stem else None)

    def _end(self, chosen: Sequence[str]) -> _LayerFolder:
        folder = _LayerFolder(self._path)
        # Once the running marker is gone, any in-flight attempt rolls back its own file sets.
        folder.remove(self._running)
        for manifest_path in set(folder.names(self._lists)).difference(chosen):
            folder.withdraw(manifest_path)
        return folder

    def commit(self, messages: list[_ShapefileCommitMessage]) -> None:
        committed_manifests = [
            message.listing for message in messages if message.listing
        ]
        job_manifest = {
            "schema": self._schema.jsonValue(),
            "lists": committed_manifests,
        }
        self._end(committed_manifests).write_note(MANIFEST, job_manifest)

    def abort(self, messages: list[_ShapefileCommitMessage | None]) -> None:
        self._end(chosen=[])


class _ShapefileReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self._path = path
        self._schema = to_arrow_schema(schema)

    def partitions(self) -> list[InputPartition]:
        manifest_paths = _LayerFolder(self._path).read_note(MANIFEST)["lists"]
        return [
            InputPartition(manifest_path) for manifest_path in manifest_paths or [None]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder = _LayerFolder(self._path)
        feed_id_index = self._schema.get_field_index("feed_id")
        for stem, feed_id in (
            folder.read_note(partition.value) if partition.value else {}
        ).items():
            contents = {
                extension: folder.read(f"{stem}.{extension}")
                for extension in ("dbf", "shx", "shp")
            }
            records = decode_file_set(contents, self._schema.remove(feed_id_index))
            feed_ids = pa.repeat(feed_id, len(records))
            yield from records.add_column(
                feed_id_index, "feed_id", feed_ids
            ).to_batches()


class ShapefileSource(DataSource):
    """Write with `df.write.format("shapefile").mode("append").save(new_folder)`; read with `load`.

    The path must be absolute or a URI. The `set_records` option limits the records per file set.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        job_manifest = _LayerFolder(self.options["path"]).read_note(MANIFEST)
        return StructType.fromJson(job_manifest["schema"]).toNullable()

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ShapefileReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> ShapefileWriter:
        set_records = int(self.options.get("set_records", MAX_FILE_SET_RECORDS))
        return ShapefileWriter(self.options["path"], schema, set_records)


def register_shapefiles(spark: SparkSession) -> None:
    """Register the `shapefile` data source with a session, for use in the calling thread."""
    # Spark resolves formats through the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    with _REGISTRATION_LOCK:
        if spark not in _REGISTERED_SESSIONS:
            spark.dataSource.register(pickle_by_value(ShapefileSource))
            _REGISTERED_SESSIONS.add(spark)
