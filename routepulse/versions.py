"""Versioned output folders with atomic commits."""

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from routepulse.files import HadoopFileSystem
from routepulse.schemas import to_ddl
from routepulse.workspace import run_concurrently, create_empty_table, observe_metrics

LIVE_MANIFEST = "_LIVE"

_COMMIT_METADATA_FILE = "_COMMITTED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A version's number, path and commit metadata (`notes`, which is writable until commit)."""

    number: int
    path: str
    notes: dict[str, Any]

    def write(self, **tables: DataFrame) -> None:
        """Write Parquet tables concurrently to the version being published."""
        writes = (
            partial(df.write.parquet, f"{self.path}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(next(iter(tables.values())).sparkSession, writes)


def _get_version_paths(versions: list[Version]) -> Iterable[str]:
    return (version.path for version in versions)


class VersionedFolder:
    """Manages `<root>/version=<n>/` folders for a single writer and any number of readers.

    A version either appends to the previous versions or replaces them all. The text manifest
    `<root>/_LIVE` lists the folders with current data, one per line and relative to the root.
    Replacing the manifest is the commit point, so this class and external readers see the same data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        get_live_folders: Callable[[list[Version]], Iterable[str]] = _get_version_paths,
    ):
        self._spark = spark
        self._live_folders = get_live_folders
        self._folders = HadoopFileSystem(spark, root)
        self._committed: dict[int, Version] = {}
        self.root = self._folders.root

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch("version=([0-9]+)", name)
            for name in self._folders.names(self.root)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _path(self, number: int) -> str:
        return f"{self.root}/version={number:06}"

    def _open(self, number: int) -> Version:
        if number not in self._committed:
            metadata = json.loads(
                self._folders.read_text(f"{self._path(number)}/{_COMMIT_METADATA_FILE}")
            )
            self._committed[number] = Version(number, self._path(number), metadata)
        return self._committed[number]

    def versions(self) -> list[Version]:
        """Return the live versions listed in the manifest, oldest first."""
        if not self._folders.exists(manifest_path := f"{self.root}/{LIVE_MANIFEST}"):
            return []
        live_numbers = re.findall(
            "^version=([0-9]+)", self._folders.read_text(manifest_path), re.MULTILINE
        )
        return [self._open(number) for number in sorted(set(map(int, live_numbers)))]

    def latest(self) -> Version:
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        return versions[-1]

    def superseded(self) -> list[str]:
        """Return the folders that are no longer read and can be expired by a retention policy."""
        live_numbers = [version.number for version in self.versions()]
        stale_numbers = (
            n
            for n in self._numbers()
            if n not in live_numbers and n < max(live_numbers, default=0)
        )
        return [self._path(number) for number in stale_numbers]

    @contextmanager
    def publish(self, replaces: bool = False, **metadata: Any) -> Iterator[Version]:
        """Yield the next version for writing, and commit it if the block succeeds.

        The commit moves no data, because a rename on an object store requires a copy.
        """
        number = max(self._numbers(), default=0) + 1
        version = Version(
            number, self._path(number), {"replaces": replaces, **metadata}
        )
        self._folders.create_folder(version.path)
        try:
            yield version
            self._folders.write_text(
                f"{version.path}/{_COMMIT_METADATA_FILE}", json.dumps(version.notes)
            )
        except BaseException:
            self._folders.discard(version.path)
            raise
        live_paths = self._live_folders(
            [version] if replaces else [*self.versions(), version]
        )
        lines = (f"{path.removeprefix(self.root).lstrip('/')}\n" for path in live_paths)
        self._folders.write_text(f"{self.root}/{LIVE_MANIFEST}", "".join(lines))

    def read(
        self,
        table: str,
        schema: Mapping[str, str],
        from_versions: list[Version] | None = None,
    ) -> DataFrame:
        """Read a table across all live versions, or only `from_versions` if given."""
        versions = self.versions() if from_versions is None else from_versions
        paths = [f"{version.path}/{table}" for version in versions]
        if not paths:
            return create_empty_table(self._spark, schema)
        return self._spark.read.schema(to_ddl(schema)).parquet(*paths)


def save_tables(root: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Atomically replace the tables at `root` and return DataFrames that read the saved data."""
    folder = VersionedFolder(next(iter(tables.values())).sparkSession, root)
    with folder.publish(replaces=True) as version:
        version.write(**tables)
    return {name: folder.read(name, dict(df.dtypes)) for name, df in tables.items()}


def report(rows: DataFrame, output_dir: str, name: str) -> None:
    """Save the input rows that a job rejected, and log a warning if there are any."""
    root = f"{output_dir}/{name}"
    observed_df, get_metrics = observe_metrics(rows)
    with VersionedFolder(rows.sparkSession, root).publish(replaces=True) as version:
        version.write(rows=observed_df)
    if metrics := get_metrics():
        title = name.replace("_", " ").capitalize()
        log.warning("%s: %d, listed in %s", title, metrics["rows"], root)
