"""Encode and decode a Shapefile file set, per the ESRI Shapefile Technical Description (1998).

Supports only what the layers need: points or single-part lines, with a dBASE attribute table.
Conversions are vectorized over whole columns.
"""

import struct
from collections.abc import Mapping
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routepulse.kernels.arrays import flatten_lines, to_point_structs

EXTENSIONS = ("cpg", "prj", "dbf", "shx", "shp")
MAX_NAME_CHARS = 10
MAX_TEXT_BYTES = 254

# EPSG:4326 in the well-known text (WKT) dialect used by .prj files.
WGS84 = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)

# Shape type codes, and the header layout that precedes the coordinates in each record type.
_POINT, _POLYLINE = 1, 3
_BASE_RECORD_HEADER = np.dtype(
    [("number", ">i4"), ("words", ">i4"), ("shape_type", "<i4")]
)
_LINE_RECORD_HEADER = np.dtype(
    [
        *_BASE_RECORD_HEADER.descr,
        ("box", "<f8", 4),
        ("nparts", "<i4"),
        ("npoints", "<i4"),
        ("start", "<i4"),
    ]
)
_RECORD_HEADERS = {_POINT: _BASE_RECORD_HEADER, _POLYLINE: _LINE_RECORD_HEADER}
_FILE_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_POINT_BYTES = 16

_TABLE_HEADER = "<4BIHH20x"
_FIELD_HEADER = "<11sc4xBB14x"
_TABLE_HEADER_BYTES = struct.calcsize(_TABLE_HEADER)
_DECIMALS = 15


def _build_header_mask(header_sizes: np.ndarray, npoints: np.ndarray) -> np.ndarray:
    """Return a mask over the record bytes that is true for headers and false for coordinates."""
    run_lengths = np.column_stack([header_sizes, npoints * _POINT_BYTES]).ravel()
    return np.repeat(np.tile([True, False], len(npoints)), run_lengths)


def _encode_shapes(geometry: pa.Array) -> tuple[bytes, bytes]:
    shape_type = _POINT if pa.types.is_struct(geometry.type) else _POLYLINE
    if shape_type == _POINT:
        ends = np.cumsum(geometry.is_valid().to_numpy(zero_copy_only=False))
        geometry = pa.ListArray.from_arrays(np.append(0, ends), geometry.drop_null())
    points, starts = flatten_lines(geometry)
    xy = points.view(float).reshape(-1, 2)
    npoints = np.diff(starts)
    has_points = npoints > 0

    headers = np.zeros(len(npoints), _RECORD_HEADERS[shape_type])
    header_sizes = np.where(has_points, headers.itemsize, _BASE_RECORD_HEADER.itemsize)
    record_sizes = header_sizes + npoints * _POINT_BYTES
    headers["number"] = np.arange(1, len(headers) + 1)
    headers["words"] = (record_sizes - _RECORD_HEADER_BYTES) // 2
    headers["shape_type"][has_points] = shape_type
    if shape_type == _POLYLINE:
        bounds = [
            ufunc.reduceat(xy, starts[:-1][has_points])
            for ufunc in (np.minimum, np.maximum)
        ]
        headers["box"][has_points], headers["nparts"], headers["npoints"] = (
            np.hstack(bounds),
            1,
            npoints,
        )

    is_header = _build_header_mask(header_sizes, npoints)
    body = np.empty(len(is_header), np.uint8)
    body[is_header] = headers.view(np.uint8)[
        (np.arange(headers.itemsize) < header_sizes[:, None]).ravel()
    ]
    body[~is_header] = xy.astype("<f8").ravel().view(np.uint8)
    offsets = (_FILE_HEADER_BYTES + np.cumsum(record_sizes) - record_sizes) // 2
    index = np.column_stack([offsets, headers["words"]]).astype(">i4")

    bbox = (*xy.min(axis=0), *xy.max(axis=0)) if len(xy) else (0, 0, 0, 0)
    return tuple(
        struct.pack(">i20xi", 9994, (_FILE_HEADER_BYTES + content.nbytes) // 2)
        + struct.pack("<ii4d32x", 1000, shape_type, *bbox)
        + content.tobytes()
        for content in (body, index)
    )


def _decode_shapes(shp: bytes, shx: bytes) -> pa.Array:
    (shape_type,) = struct.unpack_from("<i", shp, 32)
    content_words = np.frombuffer(shx, ">i4", offset=_FILE_HEADER_BYTES)[1::2]
    record_sizes = 2 * content_words.astype(int) + _RECORD_HEADER_BYTES
    header_sizes = np.minimum(record_sizes, _RECORD_HEADERS[shape_type].itemsize)
    npoints = (record_sizes - header_sizes) // _POINT_BYTES
    body = np.frombuffer(shp, np.uint8, offset=_FILE_HEADER_BYTES)
    points = to_point_structs(
        body[~_build_header_mask(header_sizes, npoints)].view("<c16")
    )
    starts = np.append(0, np.cumsum(npoints))
    if shape_type == _POINT:
        return points.take(pa.array(starts[:-1], mask=npoints == 0))
    return pa.ListArray.from_arrays(starts, points, mask=pa.array(npoints == 0))


def _truncate_text(strings: pa.Array) -> pa.Array:
    too_long = pc.greater(pc.binary_length(strings), MAX_TEXT_BYTES).fill_null(False)
    truncated = [
        text.encode()[:MAX_TEXT_BYTES].decode(errors="ignore")
        for text in strings.filter(too_long).to_pylist()
    ]
    return pc.replace_with_mask(strings, too_long, pa.array(truncated, strings.type))


def _encode_field(name: str, values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a dBASE field descriptor and the encoded values, as one row of bytes per record."""
    if pa.types.is_string(values.type):
        type_code = b"C"
        width = 1
        decimals = 0
        strings = _truncate_text(values)
    elif pa.types.is_integer(values.type):
        type_code = b"N"
        width = 18
        decimals = 0
        strings = values.cast(pa.string())
    elif pa.types.is_floating(values.type):
        finite_values = pc.if_else(pc.is_finite(values), values, None).to_pylist()
        formatted = [
            "" if value is None else f"{value:.{_DECIMALS}f}" for value in finite_values
        ]
        type_code = b"N"
        width = 24
        decimals = _DECIMALS
        strings = pa.array(formatted)
    elif pa.types.is_date(values.type):
        type_code, width, decimals = b"D", 8, 0
        strings = pc.replace_substring(values.cast(pa.string()), "-", "")
    else:
        type_code = b"L"
        width = 1
        decimals = 0
        strings = pc.if_else(values, "T", "F")
    strings = strings.fill_null("")
    width = max(width, pc.max(pc.binary_length(strings)).as_py())
    padded = (pc.ascii_rpad if type_code == b"C" else pc.ascii_lpad)(strings, width)
    cells = np.frombuffer(padded.buffers()[2], np.uint8, len(strings) * width).reshape(
        -1, width
    )
    return struct.pack(_FIELD_HEADER, name.encode(), type_code, width, decimals), cells


def _decode_field(cells: np.ndarray, dtype: pa.DataType) -> pa.Array:
    fixed_width_type = pa.binary(cells.shape[1])
    strings = pa.Array.from_buffers(
        fixed_width_type, len(cells), [None, pa.py_buffer(cells.tobytes())]
    )
    trim = pc.ascii_rtrim if pa.types.is_string(dtype) else pc.ascii_trim
    strings = trim(strings.cast(pa.string()), " ")
    strings = pc.if_else(pc.equal(strings, ""), None, strings)
    if pa.types.is_date(dtype):
        strings = pc.replace_substring_regex(strings, "(....)(..)(..)", r"\1-\2-\3")
    return pc.equal(strings, "T") if pa.types.is_boolean(dtype) else strings.cast(dtype)


def _encode_table(table: pa.Table) -> bytes:
    fields = [
        _encode_field(name, table[name].combine_chunks()) for name in table.column_names
    ]
    deletion_flags = np.full((len(table), 1), ord(" "), np.uint8)
    rows = np.hstack([deletion_flags, *(cells for _, cells in fields)])
    descriptors = b"".join(descriptor for descriptor, _ in fields) + b"\r"
    today = date.today()
    last_updated = (today.year - 1900, today.month, today.day)
    sizes = (len(rows), _TABLE_HEADER_BYTES + len(descriptors), rows.shape[1])
    return (
        struct.pack(_TABLE_HEADER, 3, *last_updated, *sizes)
        + descriptors
        + rows.tobytes()
        + b"\x1a"
    )


def _decode_table(dbf: bytes, schema: pa.Schema) -> dict[str, pa.Array]:
    *_, nrows, data_start, row_bytes = struct.unpack_from(_TABLE_HEADER, dbf)
    rows = np.frombuffer(dbf, np.uint8, nrows * row_bytes, data_start).reshape(
        nrows, row_bytes
    )
    columns, offset = {}, 1
    descriptors = dbf[_TABLE_HEADER_BYTES : data_start - 1]
    for padded_name, _, width, _ in struct.iter_unpack(_FIELD_HEADER, descriptors):
        name = padded_name.rstrip(b"\0").decode()
        columns[name] = _decode_field(
            rows[:, offset : offset + width], schema.field(name).type
        )
        offset += width
    return columns


def encode_set(records: pa.Table) -> dict[str, bytes]:
    """Encode a non-empty table with a `geometry` column as file contents keyed by extension."""
    shp, shx = _encode_shapes(records["geometry"].combine_chunks())
    dbf = _encode_table(records.drop_columns("geometry"))
    return {"cpg": b"UTF-8", "prj": WGS84.encode(), "dbf": dbf, "shx": shx, "shp": shp}


def decode_file_set(files: Mapping[str, bytes], schema: pa.Schema) -> pa.Table:
    """Decode a file set produced by `encode_set`. Empty strings are read back as null."""
    columns = _decode_table(files["dbf"], schema)
    columns["geometry"] = _decode_shapes(files["shp"], files["shx"])
    return pa.table(columns).select(schema.names)
