"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from pyspark.sql import SparkSession

from routepulse.relational import SKEW_JOIN_SETTINGS
from routepulse.workspace import PARTITIONS_SETTING, get_shuffle_partitions

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share many steps, so cache their generated code. Skip stack traces when building plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Timetables compress to a few bytes a row, so a small file or shuffle is still worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark overestimates checkpoint sizes and would rescan a whole table to build a runtime filter.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    **SKEW_JOIN_SETTINGS,
}


def session_builder(app_name: str = "routepulse") -> SparkSession.Builder:
    """Return a session builder with `SETTINGS` applied. The caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def open_session() -> SparkSession:
    """Get or create a session with `SETTINGS`. Local shuffles default to one partition per core."""
    spark = session_builder().getOrCreate()
    spark.conf.set(PARTITIONS_SETTING, get_shuffle_partitions(spark))
    return spark
