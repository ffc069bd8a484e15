"""Load and save input tables stored as `<folder>/<table>.parquet`, each a file or a folder of files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routepulse.buckets import read_bucketed_table, write_bucketed_table
from routepulse.feed import Feed
from routepulse.schemas import FEED_TABLES, STORED_TABLES, to_ddl
from routepulse.versions import VersionedFolder
from routepulse.workspace import run_concurrently, get_shuffle_partitions

BUCKETED_TABLES = ("trips", "stop_times")

# Partner feeds store these tables as `partner_<name>`, and the rest as array columns in their trips.
PARTNER_TABLES = ("stops", "trips", "stop_times", "shapes")
PARTNER_ARRAY_TABLES = ("routes", "calendar", "calendar_dates")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a stored table with its declared schema, preserving its bucketing if it has any."""
    path = f"{folder}/{name}.parquet"
    schema_ddl = to_ddl(STORED_TABLES[name])
    bucketed_df = (
        read_bucketed_table(spark, path, schema_ddl)
        if name in BUCKETED_TABLES
        else None
    )
    return (
        spark.read.schema(schema_ddl).parquet(path)
        if bucketed_df is None
        else bucketed_df
    )


def load_feed(spark: SparkSession, folder: str) -> Feed:
    """Load the eight timetable tables from a folder."""
    return Feed(lambda name: load_table(spark, folder, name))


def save_bucketed(feed: Feed, root: str, num_buckets: int | None = None) -> str:
    """Publish the eight tables as a data folder, bucketed so jobs need not shuffle `stop_times`.

    `stop_times` and `trips` are co-bucketed into `num_buckets` buckets, by default one per shuffle
    partition. Both are deduplicated so that repeated rows cannot skew a bucket. Returns the folder,
    which `load_feed` and every timetable job accept like any other data folder.
    """
    spark = feed.trips.sparkSession

    def write_table(name: str, path: str) -> None:
        if name in BUCKETED_TABLES:
            write_bucketed_table(
                feed.table(name).distinct(),
                path,
                num_buckets or get_shuffle_partitions(spark),
            )
        else:
            feed.table(name).write.parquet(path)

    with VersionedFolder(spark, root).publish(replaces=True) as version:
        run_concurrently(
            spark,
            (
                partial(write_table, n, f"{version.path}/{n}.parquet")
                for n in FEED_TABLES
            ),
        )
    return version.path


def _load_partner_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name in PARTNER_TABLES:
        reader = spark.read.schema(to_ddl(STORED_TABLES[name]))
        return reader.parquet(f"{folder}/partner_{name}.parquet")
    nested_schema = to_ddl(
        {"feed_id": "string", name: f"array<struct<{to_ddl(FEED_TABLES[name])}>>"}
    )
    trips_df = spark.read.schema(nested_schema).parquet(
        f"{folder}/partner_trips.parquet"
    )
    return trips_df.selectExpr("feed_id", f"inline(array_compact({name}))")


def load_with_partners(spark: SparkSession, folder: str) -> Feed:
    """Load the timetable tables from a folder and union them with the rows from partner feeds."""

    def load_combined_table(name: str) -> DataFrame:
        base_df = load_table(spark, folder, name)
        has_partner_data = name in PARTNER_TABLES + PARTNER_ARRAY_TABLES
        return (
            base_df.unionByName(_load_partner_rows(spark, folder, name))
            if has_partner_data
            else base_df
        )

    return Feed(load_combined_table)
