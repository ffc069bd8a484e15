"""End-to-end tests for exporting layers from zip files via the Python API and the CLI."""

import pytest

from routepulse import (
    export_all_layers,
    export_line_layer,
    export_stop_layer,
    exports,
    read_feed_zips,
    write_layer,
)
from routepulse.cli import main
from routepulse.operators import layouts
from routepulse.operators.windows import Cutoffs
from routepulse.sources.archives import Deliveries
from routepulse.sources.tables import load_feed
from tests.brute_force import read_shapefile
from tests.helpers import assert_same_rows, read_live_folders, collect_sorted_tuples
from tests.samples import MONDAY, make_delivery, table, make_town_zip


@pytest.fixture
def zips(tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    (folder / "town.zip").write_bytes(make_town_zip())
    (folder / "broken.zip").write_bytes(b"made-up bytes that are no archive")
    return folder


@pytest.mark.parametrize(
    "export", [export_stop_layer, export_line_layer, export_all_layers]
)
def test_invalid_date_is_rejected_before_writing(spark, zips, tmp_path, export):
    with pytest.raises(ValueError, match="does not exist"):
        export(spark, str(zips), "2023-11-31", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_read_feed_zips_loads_valid_and_rejects_corrupt_archives(spark, zips, town):
    assert_same_rows(read_feed_zips(spark, f"{zips}/town.zip").stops, town.stops)
    with pytest.raises(ValueError, match="'broken' is rejected: unreadable"):
        read_feed_zips(spark, str(zips))


def test_zip_files_with_same_name_get_distinct_feed_ids(spark, tmp_path):
    for path in (
        tmp_path / "x/gtfs.zip",
        tmp_path / "xy/gtfs.zip",
        tmp_path / "xy/town.zip",
    ):
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(make_town_zip())
    stops = read_feed_zips(spark, [f"{tmp_path}/x", f"{tmp_path}/xy"]).stops
    assert set(collect_sorted_tuples(stops, "feed_id")) == {
        ("x/gtfs",),
        ("xy/gtfs",),
        ("town",),
    }


def test_interrupted_run_resumes_without_rewriting_completed_layers(
    spark, zips, tmp_path, monkeypatch
):
    def write_or_interrupt(layer, root, source):
        if root.endswith("segment_frequency"):
            raise InterruptedError
        write_layer(layer, root, source)

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports, "write_layer", write_or_interrupt)
        export_all_layers(spark, str(zips), "2023-11-27", str(output_dir))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("*.shp")
    }
    assert len(mtimes_before) == 3

    summary = export_all_layers(spark, str(zips), "2023-11-27", str(output_dir))
    assert collect_sorted_tuples(summary.drop("delivery_id")) == [
        ("town", "all_stop_frequency", 4, 13, 13.40, 52.50, 13.44, 52.52),
        ("town", "bus_stop_frequency", 4, 11, 13.40, 52.50, 13.44, 52.52),
        ("town", "route_segments", 5, None, 13.40, 52.50, 13.44, 52.52),
        ("town", "segment_frequency", 7, 20, 13.40, 52.50, 13.44, 52.52),
    ]
    mtimes_after = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*.shp")}
    assert len(mtimes_after) == 4 and mtimes_before.items() <= mtimes_after.items()

    monkeypatch.setattr(
        Deliveries, "blocks", lambda *_: pytest.fail("Nothing is left to load")
    )
    assert (
        export_all_layers(spark, str(zips), "2023-11-27", str(output_dir)).count() == 4
    )


def test_single_pass_layers_match_separately_built_layers(spark, odd_data):
    feed = load_feed(spark, odd_data)
    windows = Cutoffs([5, 9, 20])
    separate_layers = (
        layouts.bus_stop_layer(feed, MONDAY, windows),
        layouts.all_stop_layer(feed, MONDAY, windows),
        layouts.segment_layer(feed, MONDAY),
        layouts.segment_frequency_layer(feed, MONDAY, windows),
    )
    for actual, expected in zip(
        layouts.build_day_layers(feed, MONDAY, windows).values(), separate_layers
    ):
        assert_same_rows(actual, expected)


def test_superseded_delivery_contents_are_not_stored(spark):
    versions = [make_delivery(number, make_town_zip(), day=number) for number in (1, 2)]
    deliveries = Deliveries(table(spark, "feed_archives", versions))
    stored_df = spark.read.parquet(
        *deliveries.feed(deliveries.current).stops.inputFiles()
    )
    assert set(collect_sorted_tuples(stored_df, "delivery_id")) == {(2,)}


def test_external_readers_see_no_duplicates_after_rerun(spark, zips, tmp_path):
    for cutoffs in ([0, 24], [22, 26]):
        export_stop_layer(spark, str(zips), MONDAY, str(tmp_path), cutoffs)
    folders = read_live_folders(tmp_path / "bus_stop_frequency")
    paths = [path for folder in folders for path in folder.rglob("*.shp")]
    records = [record for path in paths for record in read_shapefile(path)]
    assert sorted(record["stop_id"] for record in records) == ["A", "B", "C"]


def test_cli_exports_layer(spark, zips, tmp_path, capsys, caplog):
    output_args = ["--output-dir", f"{tmp_path}/out"]
    main(
        [
            "stop-layer",
            str(zips),
            "--service-date",
            "2023-11-27",
            *output_args,
            "--cutoffs",
            "22",
            "26",
        ]
    )
    assert "22:00-2:00" in capsys.readouterr().out
    assert "Rejected deliveries: 1" in caplog.text
    (path,) = tmp_path.glob("out/bus_stop_frequency/version=000001/feed_id=town/*.shp")
    assert sorted(record["stop_id"] for record in read_shapefile(path)) == [
        "A",
        "B",
        "C",
    ]


def test_cli_runs_job(spark, odd_data, tmp_path):
    main(
        [
            "run",
            "simplify_shapes",
            odd_data,
            "--tolerance",
            "400",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "nkept")
    ) == {(2,)}


def test_cli_reports_invalid_date_format(capsys):
    with pytest.raises(SystemExit):
        main(["run", "trip_hops", "anywhere", "--service-date", "27.11.2023"])
    assert "must be written YYYY-MM-DD" in capsys.readouterr().err
