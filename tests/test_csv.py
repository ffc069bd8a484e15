import csv
import io
import random

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from routepulse import read_feed_folders, stop_frequency
from routepulse.schemas import FEED_TABLES
from routepulse.sources.csv_blocks import CsvError, split_into_blocks
from routepulse.sources.csv_splits import split_into_record_ranges, scan_range
from routepulse.sources.folders import read_table, list_table_files, unpack_archives
from tests.brute_force import read_csv
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.samples import MONDAY, TOWN_CSV_FILES, make_delivery, table, make_town_zip


def write_files(folder, **contents: bytes):
    folder.mkdir(parents=True)
    for name, content in contents.items():
        (folder / f"{name}.txt").write_bytes(content)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(["a", "é", ",", '"', '""', "\n", "\r\n"]), max_size=25),
    st.integers(1, 9),
)
def test_blocks_contain_whole_records_for_any_block_size(fragments, block_chars):
    content = "".join(fragments).encode()
    try:
        header, *records = read_csv(content)
    except (csv.Error, ValueError):
        with pytest.raises(CsvError):
            list(split_into_blocks(io.BytesIO(content), block_chars))
    else:
        blocks = list(split_into_blocks(io.BytesIO(content), block_chars))
        assert blocks and all(
            read_csv(block_header.encode()) == [header] for block_header, _ in blocks
        )
        assert [
            record for _, body in blocks for record in read_csv(body.encode())
        ] == records


@pytest.mark.parametrize("quote", [b"", b'"'])
def test_supports_very_long_records(quote):
    size = 270 << 20
    blocks = split_into_blocks(
        io.BytesIO(b"stop_desc\n" + quote + b"x" * size + quote + b"\nlast")
    )
    assert sum(len(body) for _, body in blocks) == size + 2 * len(quote) + len(
        "\nlast\n"
    )


def test_text_round_trips_across_csv_dialects(spark, tmp_path):
    rng, expected = random.Random(0), []
    fragments = [
        "",
        "NA",
        " ",
        "007",
        ",",
        '"',
        "\n",
        "\r\n",
        "\\",
        "#",
        "é",
        "😀",
        "\x00",
        "\ufeff",
    ]
    columns = ["stop_id", "stop_name", "stop_desc"]
    for variant in range(8):
        header = rng.sample([*columns, "extra"], 4)
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if variant & 1 else csv.QUOTE_MINIMAL
        line_end = "\n" if variant & 2 else "\r\n"
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=line_end
        )
        writer.writeheader()
        for _ in range(3000 if variant < 2 else 30):
            record = {
                column: "".join(rng.choices(fragments, k=rng.randrange(4)))
                for column in header
            }
            writer.writerow(record)
            buffer.write(rng.choice(["", "", "\n"]))
            expected.append(
                {"feed_id": f"feed {variant}"} | {c: record[c] or None for c in columns}
            )
        encoding = "utf-8-sig" if variant & 4 else "utf-8"
        write_files(
            tmp_path / f"feed {variant}",
            stops=buffer.getvalue().rstrip("\r\n").encode(encoding),
        )
    assert_same_rows(
        read_table(spark, str(tmp_path), "stops").select("feed_id", *columns), expected
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["a", 'b"', ',"",', ',"\n",', '\n"x""\n\n,"\n', '\n"\n"\r\n', "\n"]
        )
    ),
    st.integers(1, 12),
)
def test_range_scans_find_record_boundaries(fragments, split_bytes):
    assume(content := "".join(fragments).encode())
    boundaries, in_quotes = [], False
    for start in range(0, len(content), split_bytes):
        scan = scan_range(
            io.BytesIO(content), start, min(start + split_bytes, len(content))
        )
        boundaries.append(scan.border_inside if in_quotes else scan.border_outside)
        in_quotes = scan.open_inside if in_quotes else scan.open_outside
    boundaries = [boundary for boundary in boundaries if boundary is not None]
    splits = [
        content[start:end] for start, end in zip(boundaries, [*boundaries[1:], None])
    ]
    assert [record for split in splits for record in read_csv(split)] == read_csv(
        content
    )
    assert not in_quotes


def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(1)
    # When read from an arbitrary offset, these fields can be mistaken for records, or
    # their closing quotes for opening quotes.
    fields = [
        '"\n"',
        '"7,x\n8,y\n"',
        '5" disk',
        '"\n""\n"',
        '",\r\n"',
        "\ufeff😀",
        '""',
        "plain",
    ]
    records = [f"{rng.choice(fields)},{rng.choice(fields)}\n" for _ in range(4000)]
    records.insert(2000, 'long,"' + "9,z\n" * 500 + "x" * 900 + '"\n')
    content = (
        "\ufeff" + "\r\n" * 200 + "stop_id,stop_desc\n" + "".join(records)
    ).encode()
    write_files(tmp_path / "a/town", stops=content)
    write_files(tmp_path / "b/village", stops=b"stop_desc\nsmall")
    folders = [f"{tmp_path}/a", f"{tmp_path}/b"]

    ranges_df = split_into_record_ranges(
        list_table_files(spark, folders[0], "stops"), 97
    )
    starts, ends = zip(*collect_sorted_tuples(ranges_df, "start", "end"))
    assert starts == (0, *ends[:-1]) and ends[-1] == len(content) and len(starts) > 500
    stops_df = read_table(spark, folders, "stops", split_bytes=97)
    actual = collect_sorted_tuples(
        stops_df,
        "coalesce(stop_id, '')",
        "coalesce(stop_desc, '')",
        "spark_partition_id()",
    )
    assert [list(row[:2]) for row in actual] == sorted(
        [*read_csv(content)[1:], ["", "small"]]
    )
    assert len({row[2] for row in actual}) == 8


def test_unclosed_quote_in_split_file_raises(spark, tmp_path):
    write_files(
        tmp_path / "town", stops=b"stop_id\n" + b"a\n" * 50 + b'"open\n' + b"b\n" * 50
    )
    with pytest.raises(
        Exception, match="bad_csv in town/stops.txt: a quote is left open"
    ):
        read_table(spark, str(tmp_path), "stops", split_bytes=16).collect()


def test_reads_all_tables_from_unpacked_archives(spark, town, tmp_path):
    unpack_archives(
        table(spark, "feed_archives", [make_delivery(7, make_town_zip())]),
        str(tmp_path),
    )
    assert {
        path.stem: path.read_text() for path in (tmp_path / "7").iterdir()
    } == TOWN_CSV_FILES
    feed = read_feed_folders(spark, str(tmp_path))
    for name in FEED_TABLES:
        assert_same_rows(
            feed.table(name).drop("feed_id"), town.table(name).drop("feed_id")
        )
    counts = collect_sorted_tuples(stop_frequency(feed, MONDAY), "feed_id", "ntrips")
    assert counts == [("7", 1), ("7", 2), ("7", 4), ("7", 4)]


def test_unpack_archives_prevents_path_traversal(spark, tmp_path):
    unpack_archives(
        table(spark, "feed_archives", [make_delivery(1, make_town_zip("../../"))]),
        f"{tmp_path}/a/b",
    )
    assert {path.parent for path in tmp_path.rglob("*.txt")} == {tmp_path / "a/b/1"}


def test_missing_table_returns_empty_dataframe(spark, tmp_path):
    write_files(tmp_path / "town", stops=TOWN_CSV_FILES["stops"].encode())
    assert read_table(spark, str(tmp_path), "shapes").isEmpty()


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b"stop_id\n\xff", "bad_csv"),
        (b"stop_id\na,b", "bad_csv"),
        (b"stop_lat\nnorth", "bad_value"),
    ],
)
def test_malformed_file_error_includes_path(spark, tmp_path, content, fault):
    write_files(tmp_path / "town", stops=content)
    with pytest.raises(Exception, match=f"{fault} in .*town/stops.txt"):
        read_table(spark, str(tmp_path), "stops").collect()
