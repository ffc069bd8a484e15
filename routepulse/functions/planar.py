"""Planar geometry expressions, treating degrees as Cartesian coordinates.

A point is `struct<lon, lat>` and a line is an array of two or more points.
"""

from routepulse.functions.expressions import array_sum, let, map_adjacent_pairs

COORDINATE_DECIMALS = 7


def point(lon: str, lat: str) -> str:
    return f"named_struct('lon', {lon}, 'lat', {lat})"


def is_valid_coordinate(lon: str, lat: str) -> str:
    return f"({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90)"


def norm(dx: str, dy: str) -> str:
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def distance(a: str, b: str) -> str:
    return norm(f"{b}.lon - {a}.lon", f"{b}.lat - {a}.lat")


def line_length(line: str) -> str:
    return array_sum(
        map_adjacent_pairs(line, f"(tail, head) -> {distance('tail', 'head')}")
    )


def normalize_line(points: str) -> str:
    """Round coordinates to about a centimetre and remove consecutive duplicate points.

    This makes matching segments of two shapes compare equal. A single remaining point is repeated
    so that the result is still a line.
    """
    scale = f"1e{COORDINATE_DECIMALS}"
    # Round half away from zero. `round` does the same but is slow, as it converts via strings.
    lon, lat = (
        f"CAST(v.{axis} * {scale} + signum(v.{axis}) * 0.5D AS BIGINT) / {scale}"
        for axis in ("lon", "lat")
    )
    deduplicated = let(
        "rounded",
        f"transform({points}, v -> {point(lon, lat)})",
        "filter(rounded, (v, i) -> NOT v <=> get(rounded, i - 1))",
    )
    return let("kept", deduplicated, "IF(size(kept) = 1, concat(kept, kept), kept)")


def encode_point(point_expr: str) -> str:
    """Pack a point into one BIGINT, halving its size. Lossless for points from `normalize_line`."""
    lon, lat = (
        f"BIGINT(try_cast(rint({point_expr}.{axis} * 1e{COORDINATE_DECIMALS}) AS INT))"
        for axis in ("lon", "lat")
    )
    return f"(shiftleft({lon}, 32) | ({lat} & {2**32 - 1}L))"


def decode_point(encoded: str) -> str:
    """Unpack a point encoded by `encode_point`."""
    halves = (encoded, f"shiftleft({encoded}, 32)")
    return point(
        *(f"shiftright({half}, 32) / 1e{COORDINATE_DECIMALS}" for half in halves)
    )


def is_losslessly_encodable(point_expr: str) -> str:
    """Check whether a point round-trips through `encode_point` bit for bit.

    Zero coordinates are excluded because they might lose their sign.
    """
    scale = f"1e{COORDINATE_DECIMALS}"
    axes = (f"{point_expr}.lon", f"{point_expr}.lat")
    conditions = (
        f"{axis} <> 0 AND rint({axis} * {scale}) / {scale} = {axis}" for axis in axes
    )
    return f"({is_valid_coordinate(*axes)} AND {' AND '.join(conditions)})"


def line_substring(line: str, start: str, end: str) -> str:
    """Extract the part of a line between two positions, each a struct with `edge` and `snapped`."""
    interior_points = (
        f"slice({line}, {start}.edge + 2, greatest({end}.edge - {start}.edge, 0))"
    )
    return f"concat(array({start}.snapped), {interior_points}, array({end}.snapped))"
