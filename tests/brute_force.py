"""Pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import math
import re
import struct
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

from routepulse.schemas import FEED_TABLES
from tests.samples import PARSERS


def group_by_keys(items: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for item in items:
        groups[tuple(item[key] for key in keys)].append(item)
    return groups


def read_csv(content: bytes) -> list[list[str]]:
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [record for record in csv.reader(text, strict=True) if record]


def _parse_record(table_name: str, header: list[str], record: list[str]) -> dict:
    row = {}
    for column, dtype in FEED_TABLES[table_name].items():
        text = record[header.index(column)] if column in header else ""
        if column.endswith("_time") and not re.fullmatch(
            " *([0-9]{1,3}(:[0-5][0-9]){2})? *", text
        ):
            raise ValueError(text)
        row[column] = PARSERS[dtype](text) if text else None
    return row


def read_archive(content: bytes | None) -> dict:
    """Return an archive's `status`, plus its raw `files` and typed `tables` if it is valid."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return {"status": "unreadable"}
    present_tables = {name for name in FEED_TABLES if f"{name}.txt" in members}
    calendar_tables = present_tables & {"calendar", "calendar_dates"}
    if {
        "stops",
        "stop_times",
        "routes",
        "trips",
    } - present_tables or not calendar_tables:
        return {"status": "missing_table"}
    try:
        files = {name: read_csv(members[f"{name}.txt"]) for name in present_tables}
    except (UnicodeDecodeError, csv.Error):
        return {"status": "bad_csv"}
    if any(len(set(map(len, records))) != 1 for records in files.values()):
        return {"status": "bad_csv"}
    try:
        tables = {
            name: [_parse_record(name, header, record) for record in records]
            for name, (header, *records) in files.items()
        }
    except (ValueError, KeyError):
        return {"status": "bad_value"}
    return {"status": "ok", "files": files, "tables": tables}


def read_deliveries(archives: Iterable[dict]) -> list[dict]:
    """Return each delivery with its parsed contents, `edition` number and `is_current` flag."""
    defaults = {"edition": None, "is_current": False, "tables": {}}
    deliveries = [
        archive | defaults | read_archive(archive["content"]) for archive in archives
    ]
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    for editions in group_by_keys(
        (d for d in deliveries if d["status"] == "ok"), "feed_id"
    ).values():
        editions.sort(
            key=lambda d: (d["published_at"] or min_timestamp, d["delivery_id"])
        )
        for number, delivery in enumerate(editions, start=1):
            delivery.update(edition=number, is_current=number == len(editions))
    return deliveries


def distance_to_edge(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if end == start else min(max(((point - start) / (end - start)).real, 0), 1)
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker(line: list[complex], tolerance: float) -> list[complex]:
    distances = [distance_to_edge(point, line[0], line[-1]) for point in line[1:-1]]
    if not distances or max(distances) <= tolerance:
        return [line[0], line[-1]]
    pivot = distances.index(max(distances)) + 1
    left, right = (
        douglas_peucker(part, tolerance) for part in (line[: pivot + 1], line[pivot:])
    )
    return left[:-1] + right


def min_total_vertex_distance(line: list[complex], stops: list[complex]) -> float:
    """Return the minimum total distance of an order-preserving match of stops to line vertices."""
    costs = [0.0] * len(line)
    for stop in stops:
        costs = [
            min(costs[: i + 1]) + abs(stop - vertex) for i, vertex in enumerate(line)
        ]
    return min(costs)


def interpolate_point(line: list[complex], fraction: float) -> complex:
    remaining = fraction * sum(abs(end - start) for start, end in pairwise(line))
    for start, end in pairwise(line):
        if remaining < abs(end - start):
            return start + (end - start) * remaining / abs(end - start)
        remaining -= abs(end - start)
    return line[-1]


def propagate_min_labels(
    labels: dict, edges: list[tuple[object, object, Callable]]
) -> dict:
    """Relax edges `(src, dst, label -> label or None)` until no label decreases."""
    labels, changed = dict(labels), True
    while changed:
        changed = False
        for src, dst, transition in edges:
            candidate = transition(labels[src]) if src in labels else None
            if candidate is not None and (dst not in labels or candidate < labels[dst]):
                labels[dst], changed = candidate, True
    return labels


def page_rank(edges: list[tuple[str, str]], iterations: int) -> dict[str, float]:
    nodes = {node for edge in edges for node in edge}
    out_degree = {node: sum(src == node for src, _ in edges) for node in nodes}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = math.fsum(
            scores[node] for node in nodes if not out_degree[node]
        )
        prev_scores, scores = scores, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
        )
        for src, dst in edges:
            scores[dst] += 0.85 * prev_scores[src] / out_degree[src]
    return scores


def _bounds(points: list[tuple[float, float]]) -> tuple[float, ...]:
    xs, ys = zip(*points or [(0, 0)])
    return min(xs), min(ys), max(xs), max(ys)


def read_shapefile(path: Path) -> list[dict]:
    """Parse a shapefile and its sidecars into records, validating all lengths and bounding boxes."""
    shp, shx, dbf = (
        path.with_suffix(suffix).read_bytes() for suffix in (".shp", ".shx", ".dbf")
    )
    assert path.with_suffix(".cpg").read_text() == "UTF-8"
    assert path.with_suffix(".prj").read_text().startswith('GEOGCS["GCS_WGS_1984"')
    for content in (shp, shx):
        assert struct.unpack(">7i", content[:28]) == (
            9994,
            0,
            0,
            0,
            0,
            0,
            len(content) // 2,
        )
    assert shp[28:100] == shx[28:100]
    version, file_type, *bbox = struct.unpack("<2i4d", shp[28:68])
    assert version == 1000

    shapes, pos = [], 100
    for number, (offset, num_words) in enumerate(
        struct.iter_unpack(">2i", shx[100:]), start=1
    ):
        assert 2 * offset == pos and struct.unpack_from(">2i", shp, pos) == (
            number,
            num_words,
        )
        content = shp[pos + 8 : pos + 8 + 2 * num_words]
        pos = pos + 8 + 2 * num_words
        (shape_type,) = struct.unpack_from("<i", content)
        points = list(
            struct.iter_unpack("<2d", content[48 if shape_type == 3 else 4 :])
        )
        assert shape_type == (file_type if points else 0)
        if shape_type == 3:
            assert struct.unpack_from("<4d3i", content, 4) == (
                *_bounds(points),
                1,
                len(points),
                0,
            )
        shapes.append(points)
    assert pos == len(shp) and tuple(bbox) == _bounds(
        [p for points in shapes for p in points]
    )

    num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    assert (dbf[0], dbf[header_size - 1], dbf[-1]) == (3, 0x0D, 0x1A)
    assert (num_records, len(dbf)) == (
        len(shapes),
        header_size + num_records * record_size + 1,
    )
    field_widths = {
        dbf[i : i + 11].rstrip(b"\0").decode(): dbf[i + 16]
        for i in range(32, header_size - 1, 32)
    }
    assert (
        1 + sum(field_widths.values()) == record_size
        and max(map(len, field_widths), default=0) <= 10
    )
    body, records = io.BytesIO(dbf[header_size:]), []
    for points in shapes:
        assert body.read(1) == b" "
        attributes = {
            name: body.read(width).decode().strip(" ")
            for name, width in field_widths.items()
        }
        records.append(attributes | {"points": points})
    return records


def haversine_metres(a: dict, b: dict) -> float:
    lon_a, lat_a, lon_b, lat_b = map(
        math.radians, (a["lon"], a["lat"], b["lon"], b["lat"])
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371008.8
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def index_stops_with_geometry(stops: Iterable[dict]) -> dict[tuple, dict]:
    """Return the stops that have a valid `geometry`, keyed by `(feed_id, stop_id)`."""
    valid_stops = (stop for stop in stops if any((stop["geometry"] or {}).values()))
    return {(stop["feed_id"], stop["stop_id"]): stop for stop in valid_stops}
