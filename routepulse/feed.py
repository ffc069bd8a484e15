"""A container for the eight GTFS tables of any number of feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from routepulse.schemas import FEED_TABLES, STORED_TABLES
from routepulse.workspace import create_empty_table


def _table_property(name: str) -> property:
    return property(lambda feed: feed.table(name), doc=f"The `{name}` table.")


class Feed:
    """GTFS tables as DataFrames, with feeds identified by `feed_id`; other ids are scoped to a feed.

    Tables are loaded lazily, so a job lists and scans only the files it needs.
    """

    agency = _table_property("agency")
    stops = _table_property("stops")
    routes = _table_property("routes")
    trips = _table_property("trips")
    stop_times = _table_property("stop_times")
    shapes = _table_property("shapes")
    calendar = _table_property("calendar")
    calendar_dates = _table_property("calendar_dates")

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name."""
        return {name: self.table(name) for name in FEED_TABLES}

    def replacing(self, **tables: DataFrame) -> Feed:
        """Return a copy of this feed with the given tables replaced."""
        if unknown := sorted(tables.keys() - FEED_TABLES.keys()):
            raise ValueError(f"Not timetable tables: {', '.join(unknown)}")
        return Feed(lambda name: tables[name] if name in tables else self.table(name))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Feed:
        """Create a feed from the given DataFrames. Omitted tables are empty."""
        return cls(
            lambda name: create_empty_table(spark, STORED_TABLES[name])
        ).replacing(**tables)
