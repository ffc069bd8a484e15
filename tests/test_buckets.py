"""Tests for timetables bucketed by trip."""

import pytest

from routepulse import load_feed, save_bucketed
from routepulse.plans.catalog import JOBS
from tests.helpers import assert_same_rows, run_reference_sql, settings
from tests.test_scale import NO_BROADCAST_SETTINGS, get_query_plan


@pytest.fixture(scope="module")
def bucketed(spark, odd_data, tmp_path_factory):
    """Write a bucketed feed, then drop all catalog tables to simulate a new session."""
    folder = save_bucketed(
        load_feed(spark, odd_data), f"{tmp_path_factory.mktemp('b')}/it's", 5
    )
    for table in spark.sql("SHOW TABLES").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return folder


@pytest.mark.parametrize("name", ["stop_events", "trip_hops", "fill_blank_times"])
def test_per_trip_jobs_avoid_broadcast_and_shuffle(
    spark, odd_data, bucketed, capsys, name
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        result_df = JOBS[name](spark, bucketed)
        plan = get_query_plan(result_df, capsys)
        assert_same_rows(result_df, run_reference_sql(odd_data, name))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert plan.count("Bucketed: true") == 2


def test_stop_times_are_deduplicated_on_write(spark, odd_data, bucketed):
    bucketed_df, source_df = (
        load_feed(spark, folder).stop_times for folder in (bucketed, odd_data)
    )
    assert bucketed_df.count() == source_df.distinct().count() < source_df.count()
    assert len(bucketed_df.inputFiles()) == 5
