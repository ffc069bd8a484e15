"""Tests for query plans when tables are too large to broadcast, and for cluster settings."""

import re
from types import SimpleNamespace

import pytest

from routepulse import clear_scratch, read_layer, stop_frequency, workspace, write_layer
from routepulse.operators.calls import get_trip_calls
from routepulse.operators.quality import flag_stop_times
from routepulse.operators.trips import active_trips
from routepulse.plans.catalog import JOBS
from routepulse.relational import (
    SKEW_JOIN_SETTINGS,
    expand_range,
    materialize_range_partitions,
    lookup_join,
    number_rows,
)
from routepulse.sources.archives import Deliveries
from routepulse.sources.tables import load_feed
from routepulse.streaming.job import start_stream
from routepulse.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_output_path,
    scratch_scope,
    scratch_table,
    shared_folder,
)
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    settings,
    collect_sorted_tuples,
)
from tests.samples import MONDAY, make_delivery, table, make_town_zip

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["stop_events", "trip_hops", "fill_blank_times"])
def test_calls_are_not_shuffled_after_join(spark, data, capsys, name):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_query_plan(JOBS[name](spark, data), capsys)
    post_join_plan, _ = plan.split("SortMergeJoin", 1)
    assert "Exchange" not in post_join_plan


def test_small_trips_table_is_broadcast_without_shuffling_calls(spark, data, capsys):
    feed = load_feed(spark, data)
    plan = get_query_plan(
        get_trip_calls(feed.stop_times, active_trips(feed, MONDAY)), capsys
    )
    assert (
        "BroadcastHashJoin Inner BuildRight" in plan and "hashpartitioning" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "max_stop_trips",
        "stop_frequency_by_window",
        "weekday_weekend_service",
        "route_frequency",
        "peak_vehicles",
        "approx_network_size",
    ],
)
def test_frequency_jobs_scan_stop_times_once_with_equi_joins_and_no_python_udfs(
    spark, data, capsys, name
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_query_plan(JOBS[name](spark, data), capsys)
    assert plan.count("stop_times.parquet") == 1
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|SinglePartition|stop_headsign", plan
    )


def test_date_predicate_is_pushed_down_to_calendar_scans(spark, data, capsys):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters.*", get_query_plan(JOBS["active_trips"](spark, data), capsys)
        )
    )
    assert (
        "EqualTo(date,20231127)" in pushed_filters
        and "LessThanOrEqual(start_date,20231127)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["all_lines_totals", "daily_trip_counts", "clock_seconds"]
)
def test_results_do_not_depend_on_session_config(spark, odd_data, name):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, NO_BROADCAST_SETTINGS | conf_overrides):
        assert_same_rows(JOBS[name](spark, odd_data), run_reference_sql(odd_data, name))


@pytest.mark.parametrize("forced", ["true", "false"])
def test_duplicate_calls_use_skew_join_and_are_counted_once(
    spark, town, capsys, forced
):
    duplicate_calls = spark.range(0, 200_000, 1, 8).selectExpr(
        "'town' AS feed_id",
        "IF(id < 0, NULL, 't1') AS trip_id",
        "'A' AS stop_id",
        "'08:00:00' AS departure_time",
    )
    skewed_feed = town.replacing(
        stop_times=town.stop_times.unionByName(
            duplicate_calls, allowMissingColumns=True
        )
    )
    with settings(
        spark,
        NO_BROADCAST_SETTINGS
        | SMALL_PARTITION_SETTINGS
        | dict.fromkeys(SKEW_JOIN_SETTINGS, forced),
    ):
        layer = stop_frequency(skewed_feed, MONDAY)
        assert sorted(layer.collect()) == sorted(stop_frequency(town, MONDAY).collect())
        assert "SortMergeJoin(skew=true)" in get_query_plan(layer, capsys)


def test_joins_and_streams_leave_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    for name in SKEW_JOIN_SETTINGS:
        session.conf.unset(name)
    original_conf = session.conf.getAll
    keys = session.sql("SELECT 'a' AS key")
    lookup_join(keys, keys, ["key"]).write.parquet(f"{tmp_path}/keys")
    counts = (
        session.readStream.schema(keys.schema)
        .parquet(f"{tmp_path}/keys")
        .groupBy()
        .count()
    )
    start_stream(
        counts, str(tmp_path), lambda batch, _: batch.collect(), None
    ).awaitTermination()
    assert session.conf.getAll == original_conf
    assert list(tmp_path.glob("progress/state/**/*.changelog"))


def test_stop_times_validation_uses_skew_join_for_hot_stop(spark, town, capsys):
    calls = spark.range(0, 50_000, 1, 8).selectExpr(
        "'town' AS feed_id",
        "STRING(id) AS trip_id",
        "'A' AS stop_id",
        "id AS stop_sequence",
    )
    skewed_feed = town.replacing(
        stop_times=town.stop_times.unionByName(calls, allowMissingColumns=True)
    )
    with settings(spark, NO_BROADCAST_SETTINGS | SMALL_PARTITION_SETTINGS):
        reason_counts = flag_stop_times(skewed_feed).groupBy("reason").count()
        assert dict(reason_counts.collect()) == {None: 20, "unknown_trip": 50_000}
        assert "skew=true" in get_query_plan(reason_counts, capsys)


def test_large_feed_is_written_by_multiple_tasks(spark, tmp_path):
    layer = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id < 0, NULL, 'town') AS feed_id",
        "named_struct('lon', id / 1e3, 'lat', 0D) AS geometry",
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        write_layer(layer, str(tmp_path))
    assert len({path.name.split("-")[1] for path in tmp_path.rglob("*.shp")}) > 1
    assert read_layer(spark, str(tmp_path)).distinct().count() == 50_000


def test_large_archive_is_parsed_by_multiple_tasks(spark):
    stop_times_csv = "trip_id,stop_sequence\n" + "".join(
        f"t{n},1\n" for n in range(50_000)
    )
    deliveries = Deliveries(
        table(
            spark,
            "feed_archives",
            [make_delivery(1, make_town_zip(stop_times=stop_times_csv))],
        )
    )
    stop_times = deliveries.feed(deliveries.accepted).stop_times
    partition_counts = (
        stop_times.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_sorted_tuples(partition_counts, "count(*) > 1", "sum(count)") == [
        (True, 50_000)
    ]


def test_row_numbers_are_consecutive_across_group_buckets(spark):
    df = spark.range(20).selectExpr("id % 2 AS g", "nullif(id % 3, 0) AS coarse", "id")
    numbered_rows = collect_sorted_tuples(
        number_rows(df, ["g"], ["coarse"], ["id"], "n")
    )
    assert [row[-1] for row in numbered_rows] == [*range(1, 11)] * 2


def test_large_group_is_numbered_across_multiple_range_partitions(spark):
    partitioned_df = materialize_range_partitions(
        spark.range(1000).selectExpr("'only' AS g", "id"), ["g", "-id"]
    )
    assert partitioned_df.select("_range").distinct().count() > 1
    numbered_df = number_rows(partitioned_df, ["g"], ["_range"], ["-id"], "n")
    assert set(collect_sorted_tuples(numbered_df, "id + n")) == {(1000,)}


def test_range_partitioned_row_numbering_avoids_shuffle_join(spark, capsys):
    df = spark.range(1000).selectExpr(
        "nullif(id DIV 200, 0) AS g", "id", "0 AS `a.b c`"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        numbered_df = number_rows(
            materialize_range_partitions(df, ["g", "id"]),
            ["g"],
            ["_range"],
            ["id"],
            "n",
        )
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin", get_query_plan(numbered_df, capsys)
        )
        assert numbered_df.columns == [*df.columns, "_range", "n"]
        assert collect_sorted_tuples(numbered_df, "id", "n") == [
            (n, n % 200 + 1) for n in range(1000)
        ]


def test_expand_range_handles_any_length(spark):
    expanded_df = expand_range(
        spark.sql("VALUES 0, 1, 9000 AS t(size)"), "1", "size", "n"
    )
    assert collect_sorted_tuples(expanded_df) == [
        (1, 1),
        *((9000, n) for n in range(1, 9001)),
    ]


def test_output_path_is_under_configured_checkpoint_dir(spark):
    assert new_output_path(spark, "job").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_cleanup_removes_only_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "theirs").touch()
    spark.range(1).write.parquet(output_path := new_output_path(spark, "job"))
    unscoped_df = scratch_table(spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    with scratch_scope(spark):
        run_concurrently(spark, [lambda: scratch_table(unscoped_df)])
    assert set(tmp_path.rglob("*")) == paths_before

    clear_scratch(spark)
    assert {str(path.parent) for path in tmp_path.rglob("*.parquet")} == {output_path}
    assert (tmp_path / "theirs").exists()
