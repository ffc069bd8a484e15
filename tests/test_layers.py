from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from routepulse import (
    load_feed,
    read_layer,
    register_shapefiles,
    stop_frequency,
    write_layer,
)
from routepulse.operators.calls import MalformedTimeValidator
from routepulse.plans import layers
from routepulse.schemas import LINE_TYPE, POINT_TYPE
from routepulse.sources import shapefile_source
from routepulse.sources.layers import SHORT_NAMES, shorten_field_names
from routepulse.sources.shapefile import encode_set
from routepulse.sources.shapefile_source import ShapefileWriter
from routepulse.versions import VersionedFolder
from tests.brute_force import read_shapefile
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    settings,
    collect_sorted_tuples,
)
from tests.samples import MONDAY, TOWN_CSV_FILES, make_arrow_table, parse_csv_table


def read_layer_records(folder: str | Path) -> list[dict]:
    return [
        record
        for path in Path(folder).rglob("*.shp")
        for record in read_shapefile(path)
    ]


def make_numbered_points(spark, count: int):
    point_expr = "named_struct('lon', id / 10, 'lat', 1D) AS geometry"
    return spark.range(0, count, 1, 2).selectExpr("'town' AS feed_id", "id", point_expr)


def to_shapefile_record(row: dict) -> dict:
    def to_dbf_value(value):
        if not isinstance(value, str):
            return value
        return value.encode()[:254].decode(errors="ignore").rstrip(" ") or None

    return {
        SHORT_NAMES.get(name, name): to_dbf_value(value) for name, value in row.items()
    }


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (layers.write_point_layer, "all_stop_frequency"),
        (layers.write_line_layer, "segment_frequency"),
    ],
)
def test_each_row_is_written_exactly_once(spark, odd_data, tmp_path, job, source):
    expected = [to_shapefile_record(row) for row in run_reference_sql(odd_data, source)]
    assert_same_rows(job(spark, odd_data, output_dir=str(tmp_path)), expected)
    trip_counts = sorted(
        int(record["ntrips"]) for record in read_layer_records(tmp_path)
    )
    assert trip_counts == sorted(row["ntrips"] for row in expected)
    folders = {path.parent for path in tmp_path.rglob("*.shp")}
    assert len(folders) == len({row["feed_id"] for row in expected})


@pytest.mark.parametrize(
    ("kind", "shape", "points"),
    [
        (POINT_TYPE, (0.1, -2.0), [(0.1, -2.0)]),
        (LINE_TYPE, [(3.0, 1.0), (-1.0, 2.0)], [(3.0, 1.0), (-1.0, 2.0)]),
    ],
)
def test_edge_case_values_and_feed_ids_round_trip(spark, tmp_path, kind, shape, points):
    values = (" é,\n", -(2**63), 1e12 + 0.5, date(2024, 2, 29), False, shape)
    feed_ids = ["", "..", "a/b %2F", "Ü" * 300]
    rows = [(feed_id, *values) for feed_id in feed_ids] + [
        (feed_id, *[None] * 6) for feed_id in ("", "blank")
    ]
    schema = f"feed_id string, s string, n long, x double, d date, b boolean, geometry {kind}"
    layer = spark.createDataFrame(rows, schema)
    root = f"{tmp_path}/a b%20"
    folder = write_layer(layer, root).removeprefix("file:")
    assert_same_rows(read_layer(spark, root), layer)
    expected = [
        "é,\n",
        str(-(2**63)),
        "1000000000000.500000000000000",
        "20240229",
        "F",
        points,
    ]
    assert [list(r.values()) for r in read_layer_records(folder) if r["points"]] == [
        expected
    ] * len(feed_ids)


def test_field_names_are_short_and_distinct():
    columns = [
        "start_stop_id",
        "start_stop_name",
        "population_1",
        "population_2",
        "a b",
        "A_B",
    ]
    assert shorten_field_names(columns) == [
        "start_id",
        "start_nm",
        "population",
        "populati_1",
        "a_b",
        "A_B_1",
    ]


def test_large_feed_is_split_into_file_sets_and_rerun_replaces_them(spark, tmp_path):
    first_version = write_layer(
        make_numbered_points(spark, 25), str(tmp_path), set_records=10
    )
    assert sorted(len(read_shapefile(path)) for path in tmp_path.rglob("*.shp")) == [
        5,
        10,
        10,
    ]
    write_layer(make_numbered_points(spark, 3), str(tmp_path))
    assert collect_sorted_tuples(read_layer(spark, str(tmp_path)), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert VersionedFolder(spark, str(tmp_path)).superseded() == [first_version]
    write_layer(make_numbered_points(spark, 0), str(tmp_path))
    assert read_layer(spark, str(tmp_path)).isEmpty()


def inject_task_failures(layer, attempts: int):
    """Return the layer with tasks that fail partway through their first `attempts` attempts."""

    def fail_mid_task(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 40 and TaskContext.get().attemptNumber() < attempts:
                raise RuntimeError("lost on purpose")
            yield batch

    return layer.mapInArrow(fail_mid_task, layer.schema)


def test_task_retry_leaves_no_duplicate_file_sets(spark, tmp_path, monkeypatch):
    # Avoid the shuffle and sort so that a task has already written file sets when it fails.
    monkeypatch.setattr(type(spark.range(1)), "sortWithinPartitions", lambda df, *_: df)
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    with settings(spark, spark_conf):
        write_layer(
            inject_task_failures(make_numbered_points(spark, 50_000), attempts=1),
            str(tmp_path),
            set_records=1000,
        )
    assert sorted(int(record["id"]) for record in read_layer_records(tmp_path)) == list(
        range(50_000)
    )


def test_failed_write_keeps_previous_version_and_leaves_no_partial_output(
    spark, tmp_path
):
    write_layer(make_numbered_points(spark, 3), str(tmp_path))
    with pytest.raises(Exception, match="lost on purpose"):
        write_layer(
            inject_task_failures(make_numbered_points(spark, 1_000_000), attempts=9),
            str(tmp_path),
        )
    assert (
        len(read_layer_records(tmp_path))
        == read_layer(spark, str(tmp_path)).count()
        == 3
    )


def test_commit_keeps_one_attempt_per_task_without_moving_files(
    spark, tmp_path, monkeypatch
):
    def simulate_executor_loss(records):
        if records["id"][0].as_py() == 20:
            raise SystemExit
        return encode_set(records)

    layer = make_numbered_points(spark, 25)
    batches = layer.toArrow().combine_chunks().to_batches()
    writer = ShapefileWriter(str(tmp_path), layer.schema, set_records=10)
    commit_message = writer.write(iter(batches))
    expected_inodes = {
        path: path.stat().st_ino for path in tmp_path.glob("feed_id=*/*")
    }
    writer.write(iter(batches))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(shapefile_source, "encode_set", simulate_executor_loss)
        patch.setattr(shapefile_source._LayerFolder, "withdraw", lambda *_: None)
        writer.write(iter(batches))
    assert len(read_layer_records(tmp_path)) == 25 + 25 + 20

    writer.commit([commit_message])
    with pytest.raises(RuntimeError, match="has ended"):
        writer.write(iter(batches))
    assert {
        path: path.stat().st_ino for path in tmp_path.glob("feed_id=*/*")
    } == expected_inodes
    register_shapefiles(spark)
    assert_same_rows(spark.read.format("shapefile").load(str(tmp_path)), layer)
    with pytest.raises(Exception, match="holds a layer already"):
        layer.write.format("shapefile").mode("append").save(str(tmp_path))


def test_abort_removes_only_files_from_its_own_job(spark, tmp_path):
    (other_job_file := tmp_path / "feed_id=town/theirs.shp").parent.mkdir()
    other_job_file.touch()
    layer = make_numbered_points(spark, 5)
    writer = ShapefileWriter(str(tmp_path), layer.schema)
    writer.abort([writer.write(iter(layer.toArrow().to_batches())), None])
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [other_job_file]


def test_unsupported_schema_is_rejected_before_writing(spark, tmp_path):
    layer = make_numbered_points(spark, 1)
    for invalid_df in (
        layer.drop("geometry"),
        layer.selectExpr("*", "array(1) AS numbers"),
    ):
        with pytest.raises(ValueError):
            write_layer(invalid_df, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_layer_job_writes_rows_and_reports_malformed_times(
    spark, odd_data, tmp_path, caplog
):
    layer = layers.bus_stop_frequency(spark, odd_data, output_dir=str(tmp_path))
    assert len(read_layer_records(tmp_path / "bus_stop_frequency")) == layer.count()
    malformed_count = sum(
        row["malformed"] for row in run_reference_sql(odd_data, "clock_seconds")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/malformed_times/*/rows").count()
        == malformed_count
    )
    assert f"Malformed times: {malformed_count}" in caplog.text


def write_and_load_stop_times(spark, folder: Path, **files: list[dict]):
    (folder / "stop_times.parquet").mkdir()
    for name, records in files.items():
        pq.write_table(
            make_arrow_table("stop_times", records),
            folder / "stop_times.parquet" / name,
        )
    return load_feed(spark, str(folder)).stop_times


@pytest.mark.parametrize("time", ["8:00:00", "8h"])
def test_report_rereads_only_files_with_malformed_times(spark, town, tmp_path, time):
    orphan_records = [{"feed_id": "town", "arrival_time": time}]
    valid_records = parse_csv_table("stop_times", TOWN_CSV_FILES["stop_times"])
    calls = write_and_load_stop_times(
        spark, tmp_path, sound=valid_records, odd=orphan_records
    )
    validator = MalformedTimeValidator(calls)
    assert (
        len(
            stop_frequency(
                town.replacing(stop_times=validator.watched), MONDAY
            ).collect()
        )
        == 4
    )
    # Corrupt the valid files so that rereading any of them fails the test.
    for name in ["sound"] if time == "8h" else ["sound", "odd"]:
        (tmp_path / "stop_times.parquet" / name).write_bytes(b"spoiled")
    assert collect_sorted_tuples(validator.malformed_times(), "arrival_time") == [
        ("8h",)
    ] * (time == "8h")


def test_times_are_validated_even_if_job_uses_no_calls(spark, town, tmp_path):
    calls = write_and_load_stop_times(
        spark, tmp_path, odd=[{"feed_id": "town", "arrival_time": "8h"}]
    )
    validator = MalformedTimeValidator(calls)
    assert not stop_frequency(
        town.replacing(stop_times=validator.watched), date(2000, 1, 1)
    ).collect()
    assert validator.malformed_times().count() == 1


def test_lines_round_trip_losslessly_with_or_without_coordinate_encoding(
    spark, tmp_path
):
    start_points = [
        (13.4050001, -52.52),
        (-180.0, 90.0),
        (1 / 3, 2.5),
        (-0.0, 1.0),
        (500.0, 1e-9),
    ]
    lines = [("town", n, [start, (1.5, 2.5)]) for n, start in enumerate(start_points)]
    schema = "feed_id string, v long, geometry array<struct<lon:double,lat:double>>"
    layer = spark.createDataFrame([*lines, ("town", len(lines), None)], schema)
    write_layer(layer, str(tmp_path))
    assert repr(collect_sorted_tuples(read_layer(spark, str(tmp_path)))) == repr(
        collect_sorted_tuples(layer)
    )
