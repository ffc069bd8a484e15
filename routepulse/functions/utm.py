"""Universal Transverse Mercator on WGS-84.

The projection is Krüger's series as given by Karney, "Transverse Mercator with an accuracy of a
few nanometers", J. Geodesy 85 (2011). Four terms keep the error far below a millimetre up to
30 degrees from the central meridian.
"""

import math

from routepulse.functions.expressions import array_sum, let, map_adjacent_pairs
from routepulse.functions.planar import norm

# WGS-84 ellipsoid and UTM grid parameters, and the base EPSG code (zone 0) of each hemisphere.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE_FACTOR = 0.9996
FALSE_EASTING_M = 500_000
FALSE_NORTHING_SOUTH_M = 10_000_000
EPSG_NORTH = 32600
EPSG_SOUTH = 32700

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_GRID_RADIUS_M = (
    SCALE_FACTOR
    * SEMI_MAJOR_M
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)
_ALPHA = (
    _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 5 * _THIRD_FLATTENING**3 / 16
    + 41 * _THIRD_FLATTENING**4 / 180
    - 127 * _THIRD_FLATTENING**5 / 288,
    13 * _THIRD_FLATTENING**2 / 48
    - 3 * _THIRD_FLATTENING**3 / 5
    + 557 * _THIRD_FLATTENING**4 / 1440
    + 281 * _THIRD_FLATTENING**5 / 630,
    61 * _THIRD_FLATTENING**3 / 240
    - 103 * _THIRD_FLATTENING**4 / 140
    + 15061 * _THIRD_FLATTENING**5 / 26880,
    49561 * _THIRD_FLATTENING**4 / 161280 - 179 * _THIRD_FLATTENING**5 / 168,
)


def utm_zone(point: str) -> str:
    """Return a point's UTM zone, including the exceptions for south-west Norway and Svalbard."""
    lon, lat = f"{point}.lon", f"{point}.lat"
    return f"""CASE
        WHEN {lat} >= 56 AND {lat} < 64 AND {lon} >= 3 AND {lon} < 12 THEN 32
        WHEN {lat} BETWEEN 72 AND 84 AND {lon} >= 0 AND {lon} < 42 THEN
            CASE WHEN {lon} < 9 THEN 31 WHEN {lon} < 21 THEN 33 WHEN {lon} < 33 THEN 35 ELSE 37 END
        ELSE CAST(floor(({lon} + 180) / 6) % 60 + 1 AS INT) END"""


def utm_epsg_code(point: str) -> str:
    """Return the EPSG code for a point's UTM zone and hemisphere."""
    return f"IF({point}.lat < 0, {EPSG_SOUTH}, {EPSG_NORTH}) + {utm_zone(point)}"


def projection_steps(epsg: str) -> tuple[str, ...]:
    """Return expressions over a struct `v` that, applied in order, give easting and northing."""
    e = f"{_ECCENTRICITY!r}D"
    isometric = f"""named_struct(
        'psi', asinh(tan(radians(v.lat))) - {e} * atanh({e} * sin(radians(v.lat))),
        'lambda', radians(v.lon - (6 * ({epsg} % 100) - 183)))"""
    spherical = """named_struct(
        'xi', atan2(sinh(v.psi), cos(v.lambda)), 'eta', atanh(sin(v.lambda) / cosh(v.psi)))"""

    def series(trig_fn: str, hyperbolic_fn: str) -> str:
        return " + ".join(
            f"{alpha!r}D * {trig_fn}({2 * j} * v.xi) * {hyperbolic_fn}({2 * j} * v.eta)"
            for j, alpha in enumerate(_ALPHA, start=1)
        )

    grid = f"""named_struct(
        'easting', {FALSE_EASTING_M} + {_GRID_RADIUS_M!r}D * (v.eta + {series("cos", "sinh")}),
        'northing', IF({epsg} > {EPSG_SOUTH}, {FALSE_NORTHING_SOUTH_M}, 0)
            + {_GRID_RADIUS_M!r}D * (v.xi + {series("sin", "cosh")}))"""
    return isometric, spherical, grid


def length_m(line: str, epsg: str) -> str:
    """Return the length in metres of a line projected into the given UTM zone."""
    for step in projection_steps(epsg):
        line = f"transform({line}, v -> {step})"
    edge_length = norm("head.easting - tail.easting", "head.northing - tail.northing")
    edge_lengths = map_adjacent_pairs("projected", f"(tail, head) -> {edge_length}")
    return let("projected", line, array_sum(edge_lengths))
