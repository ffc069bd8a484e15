"""Helpers for starting streaming queries and resuming them from checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routepulse.stores.deliveries import ArchiveStore
from routepulse.workspace import preferring

# Late timetable rows are always accepted, so state never expires. Keep it off-heap in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Rows containing archives are large, so limit the Arrow batches sent to Python by byte size.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def start_stream(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and checkpoints under `root`.

    With a trigger `interval` such as `"1 minute"` it keeps running; otherwise it stops after
    processing all available data. The last micro-batch may be replayed after a restart, so
    `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query clones the session on start, so it keeps these settings after the block exits.
    with preferring(stream_df.sparkSession, STATE_SETTINGS | ARROW_SETTINGS):
        return writer.option("checkpointLocation", f"{root}/progress").start()


def stream_archives_to_store(
    archives: DataFrame, store: ArchiveStore, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch of archives into `store`."""
    return start_stream(archives, root, lambda batch, _: store.apply(batch), interval)
