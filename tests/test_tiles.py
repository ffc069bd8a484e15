import pytest

from routepulse.operators.tiles import (
    cut_into_tiles,
    read_tiles,
    compute_tile_loads,
    write_tiles,
)
from routepulse.schemas import LINE_TYPE
from tests.helpers import rows, collect_sorted_tuples

LINES = {
    "on the borders": [(0.0, 40.0), (0.0, 0.0), (90.0, 0.0), (90.0, 0.0)],
    "on the east edge": [(180.0, 10.0), (180.0, 90.0)],
    "there and back": [(-45.0, -10.0), (45.0, -10.0), (-90.0, -20.0)],
    "through a corner": [(-180.0, 0.0), (0.0, 0.0), (10.0, 10.0)],
    "of no length": [(5.0, 5.0), (5.0, 5.0)],
}


@pytest.fixture(scope="module")
def tiles(spark, tmp_path_factory):
    records = [(name, 3, line) for name, line in LINES.items()]
    layer = spark.createDataFrame(
        records, f"feed_id string, ntrips long, geometry {LINE_TYPE}"
    )
    output_dir = str(tmp_path_factory.mktemp("tiles"))
    write_tiles(cut_into_tiles(layer, ["feed_id"], max_zoom=6), output_dir)
    return read_tiles(spark, output_dir)


def test_tile_bounds_include_west_and_north_edges(tiles):
    assert collect_sorted_tuples(
        tiles.filter("zoom = 1"), "feed_id", "tile_x", "tile_y", "size(lines)"
    ) == [
        ("on the borders", 1, 0, 1),
        ("on the borders", 1, 1, 1),
        ("on the east edge", 1, 0, 1),
        ("there and back", 0, 1, 2),
        ("there and back", 1, 1, 1),
        ("through a corner", 0, 1, 1),
        ("through a corner", 1, 0, 1),
    ]


def test_tile_contains_clipped_lines_in_pixel_coordinates(tiles):
    tile = tiles.filter(
        "zoom = 1 AND tile_x = 0 AND tile_y = 1 AND feed_id = 'there and back'"
    )
    (row,) = rows(tile)
    assert [[round(p["x"], 9) for p in line] for line in row["lines"]] == [
        [192, 256],
        [256, 128],
    ]


def test_pixel_lengths_double_at_each_zoom_level(tiles):
    totals = collect_sorted_tuples(
        compute_tile_loads(tiles).groupBy("zoom").sum("length_px", "trip_px")
    )
    base_length_px = totals[0][1]
    assert totals == [
        pytest.approx((z, base_length_px * 2**z, 3 * base_length_px * 2**z))
        for z in range(7)
    ]
