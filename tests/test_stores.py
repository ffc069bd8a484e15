from contextlib import suppress
from itertools import accumulate, count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from routepulse import stop_frequency
from routepulse.operators.layouts import bus_stop_layer, segment_frequency_layer
from routepulse.plans.quality import stop_times_quarantine
from routepulse.sources.tables import load_feed
from routepulse.stores.deliveries import (
    FeedStore,
    StopHistory,
    StopLayerStore,
    split_into_arrival_batches,
)
from routepulse.versions import Version, VersionedFolder
from tests.helpers import (
    assert_same_rows,
    read_live_folders,
    settings,
    collect_sorted_tuples,
)
from tests.samples import MONDAY, TOWN_CSV_FILES, make_delivery, table, make_town_zip


def make_archives_df(spark, *deliveries):
    return table(spark, "feed_archives", deliveries)


def versions(root) -> int:
    return len(list(root.glob("version=*")))


def test_only_committed_versions_are_read(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.publish() as version:
        version.write(rows=spark.range(1))
    with pytest.raises(InterruptedError), folder.publish() as version:
        version.write(rows=spark.range(5))
        raise InterruptedError
    assert (
        list(tmp_path.glob("*/"))
        == read_live_folders(tmp_path)
        == [tmp_path / "version=000001"]
    )

    spark.range(9).write.parquet(f"{tmp_path}/version=000002/rows")
    with folder.publish() as version:
        version.write(rows=spark.range(1, 2))
    assert collect_sorted_tuples(folder.read("rows", {"id": "bigint"})) == [(0,), (1,)]


@pytest.mark.parametrize("stop_at", range(5))
def test_external_readers_and_library_agree_after_crash_at_any_publish_step(
    spark, tmp_path, monkeypatch, stop_at
):
    step_counter = count()

    def inject_failure(method):
        def wrapper(path, *args, **kwargs):
            if next(step_counter) == stop_at:
                path.write_bytes(b"")
                raise InterruptedError
            return method(path, *args, **kwargs)

        return wrapper

    with VersionedFolder(spark, str(tmp_path)).publish():
        pass
    with monkeypatch.context() as patch, suppress(InterruptedError):
        for name in ("write_text", "replace"):
            patch.setattr(Path, name, inject_failure(getattr(Path, name)))
        with VersionedFolder(spark, str(tmp_path)).publish(replaces=True):
            pass
    (current_version,) = VersionedFolder(spark, str(tmp_path)).versions()
    assert current_version.number == (2 if stop_at == 4 else 1)
    assert [f"file:{folder}" for folder in read_live_folders(tmp_path)] == [
        current_version.path
    ]


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the file scans of a completed, non-adaptive query."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "Scan" in s.nodeName()
    )


def test_batches_follow_arrival_order(spark):
    archives = make_archives_df(spark, *(make_delivery(n, None) for n in (3, 1, 4, 2)))
    batches = split_into_arrival_batches(archives, 2)
    assert [collect_sorted_tuples(batch, "delivery_id") for batch in batches] == [
        [(1,), (2,)],
        [(3,), (4,)],
    ]
    assert [
        batch.count()
        for batch in split_into_arrival_batches(make_archives_df(spark), 2)
    ] == [0]
    assert [batch.count() for batch in split_into_arrival_batches(archives, 1)] == [4]


def test_feed_store_never_mixes_or_downgrades_feed_versions(
    spark, town, tmp_path, monkeypatch
):
    newer_archives = make_archives_df(
        spark, make_delivery(1, make_town_zip(shapes=None), day=9)
    )
    store = FeedStore(spark, str(tmp_path))
    store.start_with(town)

    def fail_after_index_write(version, feeds):
        feeds.write.parquet(f"{version.path}/feeds")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "write", fail_after_index_write)
        store.apply(newer_archives)
    assert_same_rows(store.feed().shapes, town.shapes)

    restarted_store = FeedStore(spark, str(tmp_path))
    restarted_store.apply(newer_archives)
    restarted_store.start_with(town)
    restarted_store.apply(
        newer_archives.union(
            make_archives_df(spark, make_delivery(2, make_town_zip(), day=8))
        )
    )
    assert versions(tmp_path) == 2 and restarted_store.feed().shapes.isEmpty()
    assert_same_rows(
        stop_frequency(restarted_store.feed(), MONDAY), stop_frequency(town, MONDAY)
    )


def test_feed_without_service_stays_deleted_after_stale_or_invalid_deliveries(
    spark, tmp_path
):
    store = StopLayerStore(spark, str(tmp_path), MONDAY)
    store.apply(
        make_archives_df(
            spark,
            make_delivery(1, make_town_zip()),
            make_delivery(2, make_town_zip(), "other"),
        )
    )
    store.apply(
        make_archives_df(spark, make_delivery(3, make_town_zip(trips="trip_id"), day=9))
    )
    store.apply(
        make_archives_df(
            spark,
            make_delivery(4, make_town_zip(), day=5),
            make_delivery(5, b"", day=10),
        )
    )
    assert (
        collect_sorted_tuples(store.read(), "feed_id", "delivery_id")
        == [("other", 2)] * 4
    )


def test_late_arriving_feed_version_is_merged_into_stop_history(spark, tmp_path):
    history = StopHistory(spark, str(tmp_path))
    history.apply(
        make_archives_df(
            spark,
            make_delivery(1, make_town_zip(), day=None),
            make_delivery(2, make_town_zip(), day=9),
        )
    )
    changed_stops_csv = (
        TOWN_CSV_FILES["stops"].replace("Alpha", "").replace("B,Beta", "E,Beta")
    )
    for _ in range(2):
        history.apply(
            make_archives_df(
                spark, make_delivery(3, make_town_zip(stops=changed_stops_csv), day=5)
            )
        )
    assert versions(tmp_path) == 2
    validity_ranges = (
        history.read().filter("stop_id IN ('A', 'B', 'C')").drop("feed_id", "geometry")
    )
    assert collect_sorted_tuples(validity_ranges) == [
        ("A", 1, 1, "Alpha", False),
        ("A", 2, 2, None, False),
        ("A", 3, 3, "Alpha", True),
        ("B", 1, 1, "Beta", False),
        ("B", 3, 3, "Beta", True),
        ("C", 1, 3, "Gamma", True),
    ]


def test_every_call_is_either_valid_or_quarantined(spark, odd_data, tmp_path):
    report_df = stop_times_quarantine(spark, odd_data, str(tmp_path))
    (folder,) = read_live_folders(tmp_path)
    valid_df, invalid_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("sound", "quarantine")
    )
    assert_same_rows(
        valid_df.union(invalid_df.drop("reason")), load_feed(spark, odd_data).stop_times
    )
    assert (
        collect_sorted_tuples(report_df, "sum(ncopies)")
        == collect_sorted_tuples(invalid_df, "count(reason)")
        == [(invalid_df.count(),)]
    )
