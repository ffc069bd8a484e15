from datetime import timedelta

from routepulse import ALL_MODES, Cutoffs, Feed, stop_frequency
from routepulse.relational import with_columns, union_all
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.samples import MONDAY


def test_counts_bus_trips_by_default(town):
    layer = stop_frequency(town, MONDAY)
    assert collect_sorted_tuples(
        layer, "stop_name", "window", "lines", "ntrips", "headway", "frequency"
    ) == [
        ("Alpha", "0:00-24:00", "100, 20", 4, 360, 4 / 24),
        ("Beta", "0:00-24:00", "100, 20", 4, 360, 4 / 24),
        ("Delta, East", "0:00-24:00", "100", 1, 1440, 1 / 24),
        ("Gamma", "0:00-24:00", "100", 2, 720, 2 / 24),
    ]


def test_all_modes_deduplicates_repeated_tram_calls_at_a_stop(town):
    layer = stop_frequency(town, MONDAY, route_types=ALL_MODES)
    assert collect_sorted_tuples(layer, "stop_id", "lines", "ntrips") == [
        ("A", "100, 20", 4),
        ("B", "100, 20, M4", 5),
        ("C", "100, M4", 3),
        ("D", "100", 1),
    ]


def test_windows_wrap_at_midnight_and_share_line_list(town):
    layer = stop_frequency(town, MONDAY, Cutoffs([0, 9, 24]))
    assert collect_sorted_tuples(
        layer, "stop_id", "window", "lines", "ntrips", "headway", "frequency"
    ) == [
        ("A", "0:00-9:00", "100, 20", 3, 180, 3 / 9),
        ("A", "9:00-24:00", "100, 20", 1, 900, 1 / 15),
        ("B", "0:00-9:00", "100, 20", 3, 180, 3 / 9),
        ("B", "9:00-24:00", "100, 20", 1, 900, 1 / 15),
        ("C", "0:00-9:00", "100", 2, 270, 2 / 9),
        ("D", "9:00-24:00", "100", 1, 900, 1 / 15),
    ]


def test_multiple_dates_match_union_of_single_dates(town):
    dates = [MONDAY + timedelta(offset) for offset in (-1, 0, 1)]
    assert_same_rows(
        stop_frequency(town, dates),
        union_all(stop_frequency(town, day) for day in dates),
    )


def test_isolates_feeds_with_same_ids_and_ignores_duplicate_rows(town):
    def replicate_for_feeds(df, *feed_ids):
        return with_columns(df, feed_id=f"explode(array{feed_ids})")

    replicated_feed = Feed(
        lambda name: replicate_for_feeds(town.table(name), "north", "south", "south")
    )
    expected = replicate_for_feeds(stop_frequency(town, MONDAY), "north", "south")
    assert_same_rows(stop_frequency(replicated_feed, MONDAY), expected)


def test_feed_without_tables_returns_no_rows(spark):
    assert stop_frequency(Feed.of(spark), MONDAY).isEmpty()
