"""Zipped feed ingestion. A *delivery* is one feed download; an *edition* is an accepted one."""

import os
from collections.abc import Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from routepulse.feed import Feed
from routepulse.operators.editions import EDITION_ORDER
from routepulse.relational import with_columns, aggregate_by
from routepulse.sources.csv_blocks import (
    resolve_block_columns,
    validate_blocks,
    parse_typed_rows,
)
from routepulse.sources.zips import (
    DELIVERY_COLUMNS,
    is_file_backed,
    decompress_archives,
)
from routepulse.workspace import scratch_table, spread, widen

REQUIRED_TABLES = ("stops", "stop_times", "routes", "trips")
CALENDAR_TABLES = ("calendar", "calendar_dates")

DELIVERY_ID_COLUMNS = ("delivery_id", "feed_id")
DELIVERY_AS_FEED_EXPRS = ("delivery_id AS feed_id",)


def archives_from_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List zip files, or directories of them, as deliveries with a `path`, without opening them.

    The feed ID is the file name without `.zip`. Duplicate names are disambiguated by their path
    below the common parent directory, e.g. `x/gtfs` and `y/gtfs`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(paths)
    )
    files = with_columns(files, stem="left(path, length(path) - length('.zip'))")
    files = with_columns(files, name="substring_index(stem, '/', -1)")
    min_max_paths = files.selectExpr(
        "coalesce(min(path), '')", "coalesce(max(path), '')"
    ).first()
    prefix_length = os.path.commonprefix(list(min_max_paths)).rfind("/") + 1
    name_counts = aggregate_by(
        files, ["name"], paths="count(DISTINCT path)", stems="count(DISTINCT stem)"
    )
    unique_name_expr = f"substr(IF(stems = paths, stem, path), {prefix_length + 1})"
    return files.join(
        scratch_table(name_counts.filter("paths > 1")), "name", "left"
    ).selectExpr(
        "shiftrightunsigned(xxhash64(path, modificationTime, length), 1) AS delivery_id",
        f"IF(paths IS NULL, name, {unique_name_expr}) AS feed_id",
        "modificationTime AS published_at",
        "modificationTime AS received_at",
        "path",
    )


def _to_sql_array(names: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, names))})"


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    # Sort by table name so that reading one table can skip the data pages of the others.
    return scratch_table(blocks.sortWithinPartitions("table_name"))


class Deliveries:
    """Validates and reads archives given as inline `content` or as a file `path`.

    An invalid archive gets an error status instead of failing the job.

    Inline archives hold the many small editions of a download history. They are validated during
    decompression, and only the selected ones are decompressed again and materialized, so superseded
    editions need no shuffle or storage. File-backed archives may be huge, so each is decompressed
    once and its blocks are validated in parallel across all tasks.
    """

    def __init__(self, archives: DataFrame):
        self._archives = widen(archives, "delivery_id")

    @cached_property
    def _checked(self) -> DataFrame:
        blocks = decompress_archives(self._archives)
        if is_file_backed(self._archives):
            return _materialize_blocks(
                validate_blocks(spread(blocks, "delivery_id", "body"))
            )
        return validate_blocks(blocks)

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per delivery with the `tables` it contains and its validation `status`.

        The status is the first that applies of `unreadable`, `missing_table`, `bad_csv`,
        `bad_value` and `ok`.
        """
        validation_summary = aggregate_by(
            self._checked,
            DELIVERY_COLUMNS,
            tables="sort_array(collect_set(table_name))",
            faults="collect_set(IF(body IS NULL, damage, fault))",
        )
        status_expr = f"""CASE
            WHEN array_contains(faults, 'unreadable') THEN 'unreadable'
            WHEN size(array_except({_to_sql_array(REQUIRED_TABLES)}, tables)) > 0
                OR NOT arrays_overlap({_to_sql_array(CALENDAR_TABLES)}, tables) THEN 'missing_table'
            WHEN array_contains(faults, 'bad_csv') THEN 'bad_csv'
            WHEN array_contains(faults, 'bad_value') THEN 'bad_value'
            ELSE 'ok' END"""
        return scratch_table(
            validation_summary.selectExpr(
                *DELIVERY_COLUMNS, "tables", f"{status_expr} AS status"
            )
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The IDs and publication timestamp of each delivery with status `ok`."""
        return self.ledger.filter("status = 'ok'").select(*DELIVERY_COLUMNS)

    @cached_property
    def current(self) -> DataFrame:
        """The IDs and publication timestamp of each feed's latest edition."""
        latest = aggregate_by(
            self.accepted, ["feed_id"], latest=f"max({EDITION_ORDER})"
        )
        return latest.selectExpr("latest.delivery_id", "feed_id", "latest.published_at")

    def rejected(self) -> DataFrame:
        """Return the IDs and status of each delivery that failed validation."""
        return self.ledger.filter("status <> 'ok'").select(
            "delivery_id", "feed_id", "status"
        )

    def quarantine(self) -> DataFrame:
        """Return the original rows of the rejected deliveries, with their status."""
        statuses = self.rejected().drop("feed_id")
        # Neither join can broadcast the archives, whose size Spark may underestimate in a stream.
        rejected_archives = self._archives.join(statuses, "delivery_id", "semi")
        return rejected_archives.join(statuses.hint("merge"), "delivery_id")

    def blocks(self, chosen: DataFrame) -> DataFrame:
        """Return the materialized CSV blocks of the accepted deliveries in `chosen`."""
        if is_file_backed(self._archives):
            return self._checked.filter("body IS NOT NULL").join(
                chosen, "delivery_id", "semi"
            )
        blocks = decompress_archives(self._archives.join(chosen, "delivery_id", "semi"))
        # Repartition by block so that no downstream task holds a whole archive, however large.
        return _materialize_blocks(
            resolve_block_columns(spread(blocks, "delivery_id", "body")).drop("damage")
        )

    def feed(self, chosen: DataFrame, id_exprs: Sequence[str] = ("feed_id",)) -> Feed:
        """Return the typed tables of the accepted deliveries in `chosen`, with `id_exprs` first.

        To analyse several editions of a feed side by side, pass `DELIVERY_AS_FEED_EXPRS`.
        """
        get_blocks = cache(partial(self.blocks, chosen))
        return Feed(
            lambda name: parse_typed_rows(
                get_blocks().filter(f"table_name = '{name}'"), name, id_exprs
            )
        )


def read_feed_zips(spark: SparkSession, paths: str | Sequence[str]) -> Feed:
    """Read feeds from zip files. Raises ValueError if any archive is rejected; see `Deliveries`."""
    deliveries = Deliveries(archives_from_files(spark, paths))
    if rejected := deliveries.rejected().first():
        raise ValueError(
            f"The archive of feed {rejected.feed_id!r} is rejected: {rejected.status}"
        )
    return deliveries.feed(deliveries.current)
