"""Tests for merging route lines that follow the same street."""

from itertools import pairwise

import pytest
from routepulse.plans.segments import merged_corridor_layer
from routepulse.schemas import LINE_TYPE
from tests.helpers import run_reference_sql, rows

DEGREES_PER_METRE = 1 / 111_195
ROUTE_LINES_SCHEMA = f"feed_id string, route_id string, route_short_name string, ntrips long, geometry {LINE_TYPE}"


def length(layer: list[dict], weight_col: str | None = None) -> float:
    return sum(
        row.get(weight_col, 1) * abs(complex(b["lon"] - a["lon"], b["lat"] - a["lat"]))
        for row in layer
        for a, b in pairwise(row["geometry"])
    )


def test_merging_preserves_trip_weighted_length(spark, data):
    unmerged = [
        row
        for row in run_reference_sql(data, "segment_traversals")
        if row["direction_id"] != "NA"
    ]
    merged = rows(merged_corridor_layer(spark, data))
    assert len({row["corridor_id"] for row in merged}) == len(merged) < len(unmerged)
    assert length(merged, "ntrips") == pytest.approx(
        length(unmerged, "ntrips"), rel=0.01
    )
