"""Tests for row packing, point encoding and Bloom filter prefiltering."""

import pytest

from routepulse.functions.planar import (
    decode_point,
    point,
    encode_point,
    normalize_line,
)
from routepulse.operators.calls import stop_events
from routepulse.operators.trips import active_trips
from routepulse.packs import pack, unpack
from routepulse.relational import bloom_prefilter
from routepulse.sources.tables import load_feed
from tests.helpers import assert_same_rows, settings, collect_sorted_tuples
from tests.samples import MONDAY

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}


@pytest.mark.parametrize("key", ["id DIV 100", "id % 3"])
def test_pack_bounds_size_and_preserves_nulls_and_duplicates_in_any_order(spark, key):
    df = spark.range(0, 300, 1, 2).selectExpr(
        f"nullif({key}, 0) AS key",
        "nullif(id % 7, 0) AS number",
        "STRING(id % 2) AS text",
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        packed_df = pack(df, ["number", "text"])
        assert collect_sorted_tuples(
            packed_df, "count(*) <= 18", "max(size(text)) <= 60"
        ) == [(True, True)]
        assert_same_rows(unpack(packed_df, ["number", "text"]), df)


def test_packed_calls_match_unpacked_calls_after_repartition(spark, odd_data):
    feed = load_feed(spark, odd_data)
    stop_times = feed.stop_times.repartition(5)
    trips = active_trips(feed, MONDAY)
    assert_same_rows(
        stop_events(stop_times, trips, packed=True), stop_events(stop_times, trips)
    )


def test_point_encoding_is_lossless_for_normalized_lines(spark):
    line_expr = f"array({point('id * 180D / 7001', '-id * 90D / 7001')})"
    points = spark.range(-7001, 7002).selectExpr(
        f"explode({normalize_line(line_expr)}) AS v"
    )
    assert set(
        collect_sorted_tuples(points, f"v = {decode_point(encode_point('v'))}")
    ) == {(True,)}


def test_pack_preaggregates_matching_rows(spark):
    input_df = spark.range(0, 300, 1, 2).selectExpr(
        "nullif(id % 2, 0) AS key", "id AS amount", "nullif(id % 3, 0) AS kind"
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        partial_sums = unpack(
            pack(input_df, ["amount", "kind"], ["amount"]), ["amount", "kind"]
        )
        assert partial_sums.count() == 36
        assert_same_rows(
            *(
                df.groupBy("key", "kind").sum("amount")
                for df in (partial_sums, input_df)
            )
        )


@pytest.mark.parametrize("words, most_rows", [(1000, 1300), (1, 10_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr("routepulse.relational.SCREEN_WORDS", words)
    df = spark.range(10_000).selectExpr("STRING(id % 7) AS feed", "id")
    keys_df = df.filter("id % 10 = 0")
    candidates = collect_sorted_tuples(bloom_prefilter(df, keys_df, df.columns))
    assert (
        set(collect_sorted_tuples(keys_df)) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most_rows
    )
    assert bloom_prefilter(df, df.limit(0), df.columns).isEmpty()
