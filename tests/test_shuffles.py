"""Tests for what jobs shuffle and broadcast with large tables and default Spark settings."""

import re
from dataclasses import dataclass

import pytest
from routepulse.operators.accessibility import TravelTimes
from routepulse.operators.graphs import page_rank
from routepulse.operators.segments import route_segments
from routepulse.plans.catalog import JOBS
from routepulse.plans.sql import list_definitions
from routepulse.relational import SKEW_JOIN_SETTINGS
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    rows,
    settings,
    collect_sorted_tuples,
)
from tests.samples import MONDAY, make_town_feed
from tests.test_scale import NO_BROADCAST_SETTINGS

# At this threshold, only a ticket stream has a size estimate small enough to broadcast.
TINY_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@dataclass
class QueryPlans:
    """Query plans for a job's result and its intermediate writes and checkpoints."""

    text: str

    def shuffles(self, *columns: str) -> int:
        """Count the shuffles whose input includes all of the given columns."""
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", self.text)
        return sum(
            set(columns) <= set(re.findall(r"(\w+)#", attributes))
            for attributes in exchange_inputs
        )


@pytest.fixture
def run(spark, odd_data, monkeypatch, capsys):
    """Run a job, check it against its reference SQL if any, and return its `QueryPlans`."""

    def print_plan(df):
        df.explain("formatted")
        return df

    df_class = type(spark.range(1))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(print_plan(df)))
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, **kwargs: original_checkpoint(print_plan(df), **kwargs),
    )

    def run_job(name: str) -> QueryPlans:
        with settings(
            spark, NO_BROADCAST_SETTINGS | dict.fromkeys(SKEW_JOIN_SETTINGS, "false")
        ):
            actual = rows(print_plan(JOBS[name](spark, odd_data)))
        assert actual
        if name in list_definitions():
            assert_same_rows(actual, run_reference_sql(odd_data, name))
        return QueryPlans(capsys.readouterr().out)

    return run_job


def test_transfers_shuffle_times_as_arrays(run):
    plans = run("transfer_waits")
    assert plans.shuffles("second") == 0 < plans.shuffles("seconds")


def test_splitting_skewed_location_does_not_change_transfer_waits(run, monkeypatch):
    monkeypatch.setattr("routepulse.operators.transfers.SPOT_EVENTS", 20)
    assert run("transfer_waits").shuffles("spot", "second") == 1


@pytest.mark.parametrize("block_calls", [1, 100])
def test_travel_times_include_transfers_within_and_across_blocks(spark, block_calls):
    stop_times_csv = """trip_id,stop_sequence,stop_id,arrival_time,departure_time
t1,0,A,8:00:00,8:00:00
t1,1,B,8:05:00,8:05:00
t2,0,B,8:05:00,8:05:00
t2,1,C,8:10:00,8:10:00
t3,0,A,8:01:00,8:01:00
t3,1,C,8:30:00,8:30:00
t4,0,C,8:09:00,8:09:00
t4,1,D,8:20:00,8:20:00
"""
    travel_times = TravelTimes(make_town_feed(spark, stop_times=stop_times_csv), MONDAY)
    matrix = travel_times.matrix(8 * 3600, 2700, block_calls)
    assert collect_sorted_tuples(matrix, "stop_id", "to_stop_id", "travel_s") == [
        ("A", "B", 300),
        ("A", "C", 600),
        ("B", "C", 600),
        ("C", "D", 1200),
    ]


def test_corridors_shuffle_each_segment_once(run):
    plans = run("merged_corridor_layer")
    assert plans.shuffles("geometry", "start_stop_id") == plans.shuffles("stretch") == 1


def test_geometries_are_shuffled_once_per_use_regardless_of_window_count(run):
    plans = run("segment_frequency_by_window")
    # With broadcasts disabled, even the small table of window labels needs a shuffle join.
    label_shuffles = plans.shuffles("geometry", "window_idx")
    assert (
        plans.shuffles("geometry", "start_stop_id") - label_shuffles,
        label_shuffles,
    ) == (3, 1)
    assert plans.shuffles("departure_time") == 0


def test_tile_pyramid_is_not_shuffled(run):
    assert run("segment_map_tiles").shuffles("zoom", "lines") == 0


def test_page_rank_avoids_per_iteration_shuffle_for_small_networks(run):
    assert run("stop_centrality").shuffles("share") == 0


def test_distributed_page_rank_matches_single_task_scores(spark):
    links = [
        ("big", "A", "B", 3),
        ("big", "A", "C", 1),
        ("big", "B", "A", 2),
        ("x", "A", "B", 1),
    ]
    links = spark.createDataFrame(
        links, "feed_id string, start string, end string, weight long"
    )
    assert_same_rows(page_rank(links, 0.85, 3, task_links=2), page_rank(links, 0.85, 3))


def test_calls_are_exploded_per_window_only_after_shuffle(spark, odd_data, capsys):
    JOBS["stop_frequency_by_window"](spark, odd_data).explain("formatted")
    assert QueryPlans(capsys.readouterr().out).shuffles("trip_id", "window_idx") == 0


def test_busiest_stops_does_not_shuffle_time_strings(run):
    assert run("busiest_stops").shuffles("departure_time") == 0


def test_earliest_arrivals_does_not_shuffle_time_strings(run):
    assert run("earliest_arrivals").shuffles("departure_time") == 0


def test_counts_per_window_are_shuffled_once(spark, odd_data, capsys):
    JOBS["stop_frequency_by_window"](spark, odd_data).explain("formatted")
    assert QueryPlans(capsys.readouterr().out).shuffles("stop_id", "window_idx") == 1


SINGLE_PASS_JOBS = [
    "segment_speeds",
    "segment_traversals",
    "write_line_layer",
    "segment_frequency",
    "run_time_model",
    "all_lines_totals",
]


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_per_trip_steps_share_one_shuffle_without_time_strings(run, name):
    plans = run(name)
    assert plans.shuffles("trip_id", "stop_sequence") == 1
    assert plans.shuffles("departure_time") == 0


def test_missing_times_are_interpolated_once(run):
    plans = run("filled_stop_frequency")
    assert plans.shuffles("trip_id", "stop_sequence") == 1
    assert plans.shuffles("departure_time") == 0


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Set two shuffle partitions and a per-task row target far below half of the input."""
    monkeypatch.setattr("routepulse.workspace.TASK_ROWS", 500, raising=False)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def max_shuffle_partitions(plans: QueryPlans, *keys: str) -> int:
    """Return the highest partition count among shuffles on exactly these keys."""
    keys_pattern = "".join(rf"{key}#[^,]+, " for key in keys)
    return max(
        map(int, re.findall(rf"partitioning\({keys_pattern}(\d+)\)", plans.text))
    )


def test_corridors_scale_partitions_with_edge_count_and_shuffle_runs_once(
    run, small_tasks
):
    plans = run("merged_corridor_layer")
    assert max_shuffle_partitions(plans, "feed_id", "trip_id") > 2
    assert (
        max_shuffle_partitions(plans, "cell_x", "cell_y") > 2
        and max_shuffle_partitions(plans, "cell_x", "cell_y", "part") > 2
    )
    assert plans.shuffles("points") == 1 and plans.shuffles("first_run") == 0


def get_executed_plans(spark, data_dir: str, name: str, capsys) -> QueryPlans:
    """Run a job and return the executed plan nodes of its result, excluding reused exchanges."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        result = JOBS[name](spark, data_dir)
        assert_same_rows(result, run_reference_sql(data_dir, name))
    result.explain("formatted")
    plan_tree, *nodes = capsys.readouterr().out.split("\n\n")
    executed_ids = tuple(
        re.findall(r"\(\d+\)", plan_tree.split("== Initial Plan ==")[0])
    )
    return QueryPlans(
        "\n".join(node for node in nodes if node.strip().startswith(executed_ids))
    )


def test_stop_frequency_by_window_scales_partitions_with_input_size(run, small_tasks):
    plans = run("stop_frequency_by_window")
    for key in ("trip_id", "route_short_name", "stop_id"):
        assert max_shuffle_partitions(plans, "feed_id", key) > 2


def test_segment_speeds_shuffle_hourly_rows_once(run):
    assert run("segment_speeds").shuffles("hour") == 1


def test_traversals_and_totals_share_one_segmentation_and_shuffle(
    spark, odd_data, capsys
):
    plans = get_executed_plans(spark, odd_data, "segment_traversals", capsys)
    assert plans.shuffles("geometry", "start_stop_id") == 1
    assert plans.text.count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("shape_patterns, shuffles", [(1024, 0), (0, 1)])
def test_shape_lines_are_shuffled_only_for_skewed_shapes(
    run, monkeypatch, shape_patterns, shuffles
):
    patch_target = "routepulse.operators.segments.SHAPE_PATTERNS"
    monkeypatch.setattr(patch_target, shape_patterns, raising=False)
    assert run("write_line_layer").shuffles("line") == shuffles


def test_segment_frequency_rows_are_clustered_by_stop_pair(spark, odd_data):
    layer = JOBS["segment_frequency"](spark, odd_data)
    stop_pairs = layer.select("feed_id", "start_stop_id", "end_stop_id").collect()
    assert sum(a != b for a, b in zip(stop_pairs, stop_pairs[1:])) + 1 == len(
        set(stop_pairs)
    )


def test_hops_are_packed_for_join_with_predictions(spark, odd_data, capsys):
    with settings(spark, NO_BROADCAST_SETTINGS):
        predictions = JOBS["run_time_model"](spark, odd_data)
        hop_count = len(predictions.collect())
    predictions.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < hop_count / 2


def test_totals_scale_partitions_with_input_size(run, small_tasks):
    plans = run("all_lines_totals")
    for key in ("trip_id", "route_id", "shape_id", "start_stop_id"):
        assert max_shuffle_partitions(plans, "feed_id", key) > 2


def max_shuffled_rows(df, capsys) -> float:
    """Execute `df` and return the row count of its largest shuffle."""
    df.collect()
    df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return max(map(float, shuffle_row_counts))


def test_unused_shapes_are_filtered_before_shuffle_without_broadcast(
    spark, town, capsys
):
    unused_shapes = spark.range(5000).selectExpr(
        "'town' AS feed_id", "concat('unused', id) AS shape_id"
    )
    feed = town.replacing(
        shapes=town.shapes.unionByName(unused_shapes, allowMissingColumns=True)
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        segments = route_segments(feed, MONDAY)
        assert max_shuffled_rows(segments, capsys) < 250
    assert_same_rows(segments, route_segments(town, MONDAY))


@pytest.mark.parametrize("stop_patterns, shuffles", [(262_144, 1), (0, 2)])
def test_stop_positions_are_reshuffled_only_when_skew_is_possible(
    run, monkeypatch, stop_patterns, shuffles
):
    monkeypatch.setattr(
        "routepulse.operators.segments.STOP_PATTERNS", stop_patterns, raising=False
    )
    plans = run("segment_traversals")
    # The shared segmentation appears once per consumer: routes, route sums and geometries for totals.
    assert plans.shuffles("point") == 3 * shuffles
    assert plans.shuffles("route_id", "departure_s") == 0


def test_line_layer_shuffles_aggregates_by_route_and_encoded_points_by_feed(run):
    plans = run("write_line_layer")
    assert plans.shuffles("route_id", "departure_s") == 0
    assert plans.shuffles("seg_id") == plans.shuffles("seg_id", "_point_codes") == 1


def test_totals_are_shuffled_once_for_row_numbering(run):
    assert run("all_lines_totals").shuffles("ntrips", "start_stop_name") == 1
