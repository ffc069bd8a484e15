"""Shared storage access: directory operations on the driver, and file I/O inside tasks."""

import hashlib
import io
import uuid
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "oss", "wasb", "wasbs")
_MAX_NAME_LENGTH = 200
_READ_BUFFER_BYTES = 1 << 20


class StorageError(RuntimeError):
    """A storage read failed. The error is retryable and does not imply that the file is corrupt."""


class HadoopFileSystem:
    """Directory operations on the file system of `root`, using the session's Hadoop credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """The names directly inside a folder; none if it does not exist."""
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(path))
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        if path.startswith("file:"):
            return Path(task_filesystem(path)[1]).read_text(encoding="utf-8")
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        scheme = path.partition(":")[0]
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        if scheme == "file":
            temp_file = Path(task_filesystem(temp_path)[1])
            temp_file.parent.mkdir(parents=True, exist_ok=True)
            temp_file.write_text(text, encoding="utf-8")
            temp_file.replace(task_filesystem(path)[1])
        elif scheme in _OBJECT_STORES:
            self._upload(path, text)
        else:
            self._upload(temp_path, text)
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path(temp_path), self._path(path), rename_options)

    def _upload(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        stream.write(text.encode())
        stream.close()

    def create_folder(self, path: str) -> None:
        """Create a directory, raising `FileExistsError` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))

    def discard(self, temp_dir: str) -> None:
        """Recursively delete a uniquely named working directory the caller created in this run."""
        self._fs.delete(self._path(temp_dir), True)


def task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for use inside a task."""
    scheme, _, path = uri.partition(":")
    authority = ""
    if path.startswith("//"):
        authority, slash, rest = path[2:].partition("/")
        path = slash + rest
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._place, self._size)[whence]
        if position < 0:
            raise OSError("Cannot seek before the start")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        nbytes = min(len(buffer), self._size - self._place)
        try:
            data = (
                self._file.read_at(nbytes, self._start + self._place)
                if nbytes > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


def open_byte_range(
    file: pa.NativeFile, start: int = 0, end: int | None = None
) -> io.BufferedReader:
    """Wrap a byte range of an open file in a file object that fetches data on demand."""
    raw = _ByteRangeReader(file, start, file.size() if end is None else end)
    return io.BufferedReader(raw, _READ_BUFFER_BYTES)


def encode_path_component(text: str) -> str:
    """Encode any string as a single path component. Distinct strings get distinct names."""
    name = quote(text, safe="")
    if name.startswith("."):
        name = f"%2E{name[1:]}"
    if len(name) > _MAX_NAME_LENGTH:
        digest = hashlib.sha256(text.encode()).hexdigest()
        name = f"{name[: _MAX_NAME_LENGTH - len(digest)]}+{digest}"
    return name
