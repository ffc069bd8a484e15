"""Stores that ingest batches of feed archives."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from routepulse.feed import Feed
from routepulse.operators.editions import (
    EDITION_ORDER,
    STOP_STATE_COLUMNS,
    build_stop_history,
    number_editions,
    expand_stop_history,
)
from routepulse.operators.layouts import bus_stop_layer
from routepulse.operators.stops import stop_points
from routepulse.relational import with_columns, union_all, aggregate_by
from routepulse.schemas import FEED_TABLES, POINT_TYPE, STORED_TABLES
from routepulse.sources.archives import (
    DELIVERY_ID_COLUMNS,
    DELIVERY_AS_FEED_EXPRS,
    Deliveries,
)
from routepulse.stores.tables import FEED_PARTITIONS, AppendedTables, FeedTables
from routepulse.workspace import scratch_scope, scratch_table

_EDITION_COLUMN_TYPES = {"delivery_id": "bigint", "published_at": "timestamp"}


def split_into_arrival_batches(
    archives: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split deliveries into `num_batches` batches of roughly equal size, in `received_at` order."""
    received_micros = unix_micros("received_at")
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = archives.select(received_micros.alias("micros")).approxQuantile(
        "micros", probabilities, 0.01
    )
    for lower, upper in pairwise([-math.inf, *quantiles[:-1], math.inf]):
        yield archives.filter((received_micros > lower) & (received_micros <= upper))


def _select_newer_editions(
    deliveries: Deliveries, stored_feeds: DataFrame
) -> DataFrame:
    """Return each feed's latest delivered edition if the feed is new or the stored one is older."""
    stored_editions = stored_feeds.selectExpr("feed_id", f"{EDITION_ORDER} AS held")
    candidates = deliveries.current.join(stored_editions, "feed_id", "left")
    return scratch_table(
        candidates.filter(f"held IS NULL OR {EDITION_ORDER} > held").drop("held")
    )


class ArchiveStore(ABC):
    """Base class for stores whose contents are independent of delivery order and batching."""

    def apply(self, archives: DataFrame) -> None:
        """Merge a batch of archives into the store. The operation is atomic and idempotent."""
        with scratch_scope(archives.sparkSession):
            self._merge(archives)

    @abstractmethod
    def _merge(self, archives: DataFrame) -> None: ...


class DeliveryStore(ArchiveStore):
    """Stores accepted deliveries in eight typed tables, plus a ledger of every delivery's status.

    Each batch reads only the ledger and commits its records and ledger entries atomically. Small
    batches are compacted as they accumulate, so reads stay cheap even after years of streaming.
    """

    _TABLES = {
        "ledger": {
            "feed_id": "string",
            **_EDITION_COLUMN_TYPES,
            "tables": "array<string>",
            "status": "string",
        },
        "quarantine": {
            **STORED_TABLES["feed_archives"],
            "path": "string",
            "status": "string",
        },
        **{
            name: {"delivery_id": "bigint", **STORED_TABLES[name]}
            for name in FEED_TABLES
        },
    }

    def __init__(self, spark: SparkSession, root: str, keep_rejected: bool = True):
        """If `keep_rejected` is set, rejected archives are saved as is to the quarantine table."""
        self._tables = AppendedTables(
            spark, root, self._TABLES, ("feed_id", "delivery_id")
        )
        self._keep_rejected = keep_rejected

    def _merge(self, archives: DataFrame) -> None:
        deliveries = Deliveries(archives.join(self.ledger(), "delivery_id", "anti"))
        if deliveries.ledger.isEmpty():
            return
        feed_tables = deliveries.feed(deliveries.accepted, DELIVERY_ID_COLUMNS).tables()
        rejected = deliveries.quarantine().filter(lit(self._keep_rejected))
        self._tables.append(
            ledger=deliveries.ledger, quarantine=rejected, **feed_tables
        )

    def ledger(self) -> DataFrame:
        return self._tables.read("ledger")

    def quarantine(self) -> DataFrame:
        """Return rejected deliveries with their `content`, or their `path` if file-backed."""
        return self._tables.read("quarantine")

    def table(self, name: str) -> DataFrame:
        return self._tables.read(name)

    def superseded(self) -> list[str]:
        """Return the folders that are no longer read and can be expired by a retention policy."""
        return self._tables.superseded()

    def contents(self) -> DataFrame:
        """Return a presence flag, row count and non-null value count per delivery and table."""
        rows = union_all(
            self.table(name).selectExpr(
                "delivery_id",
                f"'{name}' AS table_name",
                " + ".join(f"INT(`{column}` IS NOT NULL)" for column in columns)
                + " AS nvalues",
            )
            for name, columns in FEED_TABLES.items()
        )
        keys = ["delivery_id", "table_name"]
        counts = aggregate_by(rows, keys, nrows="count(*)", nvalues="sum(nvalues)")
        table_names_sql = ", ".join(map(repr, FEED_TABLES))
        return (
            with_columns(self.ledger(), table_name=f"explode(array({table_names_sql}))")
            .join(counts, keys, "left")
            .selectExpr(
                "delivery_id",
                "feed_id",
                "status",
                "table_name",
                "array_contains(tables, table_name) AS present",
                "coalesce(nrows, 0) AS nrows",
                "coalesce(nvalues, 0) AS nvalues",
            )
        )


class FeedStore(ArchiveStore):
    """Stores the latest edition of each feed in the eight timetable tables."""

    def __init__(
        self, spark: SparkSession, root: str, num_partitions: int = FEED_PARTITIONS
    ):
        """If `num_partitions` far exceeds the number of feeds, each feed gets its own files."""
        schemas = {name: STORED_TABLES[name] for name in FEED_TABLES}
        self._tables = FeedTables(
            spark, root, schemas, _EDITION_COLUMN_TYPES, num_partitions
        )

    def start_with(self, feed: Feed) -> None:
        """Seed an empty store with rows that any delivery supersedes. No-op if it is not empty."""
        if self._tables.is_empty():
            tables = feed.tables()
            feeds = union_all(
                table.select("feed_id") for table in tables.values()
            ).distinct()
            null_edition_exprs = {
                name: f"CAST(NULL AS {dtype})"
                for name, dtype in _EDITION_COLUMN_TYPES.items()
            }
            self._tables.replace(with_columns(feeds, **null_edition_exprs), **tables)

    def _merge(self, archives: DataFrame) -> None:
        deliveries = Deliveries(archives)
        newer_editions = _select_newer_editions(deliveries, self._tables.feeds())
        if not newer_editions.isEmpty():
            self._tables.replace(
                newer_editions, **deliveries.feed(newer_editions).tables()
            )

    def feed(self, feed_ids: Sequence[str] | None = None) -> Feed:
        """Return the stored timetables, reading only the partitions of `feed_ids` if given."""
        return Feed(lambda name: self._tables.read(name, feed_ids))

    def contents(self) -> DataFrame:
        """Return the row count and source delivery for each feed and table."""
        rows = union_all(
            self._tables.read(name).selectExpr("feed_id", f"'{name}' AS table_name")
            for name in FEED_TABLES
        )
        counts = aggregate_by(rows, ["feed_id", "table_name"], nrows="count(*)")
        return counts.join(self._tables.feeds(), "feed_id").select(
            "feed_id", "table_name", "delivery_id", "nrows"
        )


class StopLayerStore(ArchiveStore):
    """Stores bus stop frequencies for one service date, from the latest edition of each feed."""

    _ROWS = {
        "feed_id": "string",
        "delivery_id": "bigint",
        "service_date": "date",
        "stop_id": "string",
        "window": "string",
        "BusNum": "string",
        "ntrips": "bigint",
        "headway": "bigint",
        "frequency": "double",
        "stop_name": "string",
        "geometry": POINT_TYPE,
    }

    def __init__(self, spark: SparkSession, root: str, day: date):
        self._tables = FeedTables(
            spark, root, {"rows": self._ROWS}, _EDITION_COLUMN_TYPES
        )
        self._day = day

    def _merge(self, archives: DataFrame) -> None:
        deliveries = Deliveries(archives)
        newer_editions = _select_newer_editions(deliveries, self._tables.feeds())
        if not newer_editions.isEmpty():
            layer = bus_stop_layer(deliveries.feed(newer_editions), self._day)
            self._tables.replace(
                newer_editions,
                rows=layer.join(newer_editions, "feed_id").select(*self._ROWS),
            )

    def read(self) -> DataFrame:
        return self._tables.read("rows")


class StopHistory(ArchiveStore):
    """SCD Type 2 history: one row per stop and edition range with unchanged name and position."""

    _TABLES = {
        "editions": {"feed_id": "string", **_EDITION_COLUMN_TYPES, "edition": "int"},
        "history": {
            "feed_id": "string",
            "stop_id": "string",
            "from_edition": "int",
            "to_edition": "int",
            "stop_name": "string",
            "geometry": POINT_TYPE,
            "is_current": "boolean",
        },
    }

    def __init__(self, spark: SparkSession, root: str):
        self._tables = FeedTables(spark, root, self._TABLES, marks={})

    def _merge(self, archives: DataFrame) -> None:
        """Rebuild each affected feed's history, since a late-arriving edition renumbers later ones.

        Existing editions are reconstructed from the stored history; their archives are not reread.
        """
        stored_editions = self._tables.read("editions")
        deliveries = Deliveries(archives.join(stored_editions, "delivery_id", "anti"))
        new_editions = deliveries.accepted
        if new_editions.isEmpty():
            return
        affected_editions = stored_editions.join(new_editions, "feed_id", "semi")
        editions = scratch_table(
            number_editions(
                union_all([new_editions, affected_editions.drop("edition")])
            )
        )
        new_stops = stop_points(
            deliveries.feed(new_editions, DELIVERY_AS_FEED_EXPRS).stops
        ).selectExpr("feed_id AS delivery_id", *STOP_STATE_COLUMNS)
        stops = union_all(
            [new_stops, expand_stop_history(self.read(), affected_editions)]
        )
        self._tables.replace(
            new_editions.select("feed_id").distinct(),
            editions=editions,
            history=build_stop_history(stops, editions),
        )

    def read(self) -> DataFrame:
        return self._tables.read("history")
