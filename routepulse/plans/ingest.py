"""Jobs that ingest the downloaded archives in `feed_archives`."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.operators.editions import find_frequency_changes, number_editions
from routepulse.operators.services import parse_service_date
from routepulse.operators.stop_frequency import stop_frequency
from routepulse.plans.common import DEFAULT_DATE, resolve_output_dir
from routepulse.schemas import FEED_TABLES
from routepulse.sources.archives import (
    DELIVERY_ID_COLUMNS,
    DELIVERY_AS_FEED_EXPRS,
    Deliveries,
)
from routepulse.sources.csv_blocks import profile_columns
from routepulse.sources.csv_splits import SPLIT_BYTES
from routepulse.sources.folders import read_table, unpack_archives
from routepulse.sources.tables import load_feed, load_table
from routepulse.stores.deliveries import (
    DeliveryStore,
    FeedStore,
    StopHistory,
    split_into_arrival_batches,
)
from routepulse.versions import VersionedFolder, report


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_archives")


def archive_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivery's status and edition number, and quarantine rejected deliveries."""
    deliveries = Deliveries(_archives(spark, data_dir))
    target_dir = resolve_output_dir(spark, output_dir, "archive_validation")
    report(deliveries.quarantine(), target_dir, "rejected_deliveries")
    editions = number_editions(deliveries.accepted).select("delivery_id", "edition")
    current = deliveries.current.selectExpr("delivery_id", "true AS is_current")
    return (
        deliveries.ledger.select("delivery_id", "feed_id", "status")
        .join(editions, "delivery_id", "left")
        .join(current, "delivery_id", "left")
        .fillna(False, "is_current")
    )


def read_feed_zip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all accepted archives into eight typed tables and return row counts per archive."""
    target_dir = resolve_output_dir(spark, output_dir, "read_feed_zip")
    store = DeliveryStore(spark, target_dir, keep_rejected=False)
    store.apply(_archives(spark, data_dir))
    return store.contents().filter("status = 'ok'").drop("status")


def read_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed `stop_times` records from all accepted archives."""
    deliveries = Deliveries(_archives(spark, data_dir))
    return deliveries.feed(deliveries.accepted, DELIVERY_ID_COLUMNS).stop_times


def _read_unpacked_table(
    archives: DataFrame, target_dir: str, table: str, split_bytes: int
) -> DataFrame:
    accepted = Deliveries(archives).accepted
    with VersionedFolder(archives.sparkSession, target_dir).publish(
        replaces=True
    ) as version:
        unpack_archives(archives.join(accepted, "delivery_id", "semi"), version.path)
    records = read_table(
        archives.sparkSession, version.path, table, split_bytes
    ).selectExpr("CAST(feed_id AS BIGINT) AS delivery_id", *FEED_TABLES[table])
    return records.join(accepted, "delivery_id").select(
        *DELIVERY_ID_COLUMNS, *FEED_TABLES[table]
    )


def read_stops_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Extract all accepted archives to a directory and read `stops` from the CSV files."""
    target_dir = resolve_output_dir(spark, output_dir, "read_stops_csv")
    return _read_unpacked_table(
        _archives(spark, data_dir), target_dir, "stops", split_bytes
    )


def read_stop_times_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_bytes: int = 1 << 20,
) -> DataFrame:
    """Extract all accepted archives and read the large `stop_times` files in byte-range splits."""
    target_dir = resolve_output_dir(spark, output_dir, "read_stop_times_csv")
    return _read_unpacked_table(
        _archives(spark, data_dir), target_dir, "stop_times", split_bytes
    )


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, empty and extra columns in each feed's current archive."""
    deliveries = Deliveries(_archives(spark, data_dir))
    return profile_columns(
        deliveries.blocks(deliveries.current), ["feed_id", "table_name"]
    )


def feed_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Seed a store from the stored feed tables, then upsert each feed's latest edition."""
    store = FeedStore(spark, resolve_output_dir(spark, output_dir, "feed_store_upsert"))
    store.start_with(load_feed(spark, data_dir))
    for batch in split_into_arrival_batches(_archives(spark, data_dir), batches):
        store.apply(batch)
    return store.contents()


def stop_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge deliveries into a history table of stop names and locations, and return it."""
    history = StopHistory(
        spark, resolve_output_dir(spark, output_dir, "stop_history_merge")
    )
    for batch in split_into_arrival_batches(_archives(spark, data_dir), batches):
        history.apply(batch)
    return history.read()


def edition_frequency_changes(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Find stops where bus service was added, removed or changed since the previous edition."""
    day = parse_service_date(service_date)
    deliveries = Deliveries(_archives(spark, data_dir))
    frequencies = stop_frequency(
        deliveries.feed(deliveries.accepted, DELIVERY_AS_FEED_EXPRS), day
    )
    return find_frequency_changes(
        frequencies.withColumnRenamed("feed_id", "delivery_id"),
        number_editions(deliveries.accepted),
    )
