"""Reprojection from the Dutch national grid (EPSG:28992) to lon/lat (EPSG:4326), and from lon/lat to Web Mercator."""

from collections.abc import Mapping

import numpy as np

from mapstrata.functions.sql import literal, struct_of

GRID_SRID = 28992
LON_LAT_SRID = 4326

# Polynomial approximation by Schreutelkamp and Strang van Hees (Geodesia, 2001), accurate to a few decimetres
# within the Netherlands: the grid origin, and the coefficient of each term u^p * v^q in arc seconds, keyed by
# (p, q). u and v are the offsets east and north of the origin in units of 100 km.
_ORIGIN_X, _ORIGIN_Y = 155000.0, 463000.0
_ORIGIN_LON, _ORIGIN_LAT = 5.38720621, 52.15517440
_LAT_TERMS = {
    (0, 1): 3235.65389,
    (2, 0): -32.58297,
    (0, 2): -0.24750,
    (2, 1): -0.84978,
    (0, 3): -0.06550,
    (2, 2): -0.01709,
    (1, 0): -0.00738,
    (4, 0): 0.00530,
    (2, 3): -0.00039,
    (4, 1): 0.00033,
    (1, 1): -0.00012,
}
_LON_TERMS = {
    (1, 0): 5260.52916,
    (1, 1): 105.94684,
    (1, 2): 2.45656,
    (3, 0): -0.81885,
    (1, 3): 0.05594,
    (3, 1): -0.05607,
    (0, 1): 0.01199,
    (3, 2): -0.00256,
    (1, 4): 0.00128,
    (0, 2): 0.00022,
    (2, 0): -0.00022,
    (5, 0): 0.00026,
}


def needs_conversion(srid: int) -> bool:
    """Return True for the Dutch grid and False for lon/lat. Raise ValueError for any other SRID."""
    if srid not in (GRID_SRID, LON_LAT_SRID):
        raise ValueError(
            f"Only EPSG:{GRID_SRID} and EPSG:{LON_LAT_SRID} are supported, not EPSG:{srid}"
        )
    return srid == GRID_SRID


def _horner_polynomial(coefficients: Mapping[int, str], variable: str) -> str:
    degree = max(coefficients)
    result = coefficients[degree]
    for power in reversed(range(degree)):
        result = f"({result} * {variable}" + (
            f" + {coefficients[power]})" if power in coefficients else ")"
        )
    return result


def _offsets_to_degrees(
    origin: float, terms: Mapping[tuple[int, int], float], u: str, v: str
) -> str:
    u_coefficients = {
        power: _horner_polynomial(
            {q: literal(c) for (p, q), c in terms.items() if p == power}, v
        )
        for power, _ in terms
    }
    return f"({literal(origin)} + {_horner_polynomial(u_coefficients, u)} / 3600D)"


def _offsets_from_origin(x: str, y: str) -> dict[str, str]:
    return {
        "u": f"(({x} - {literal(_ORIGIN_X)}) / 1E5)",
        "v": f"(({y} - {literal(_ORIGIN_Y)}) / 1E5)",
    }


def _offsets_to_lon_lat(u: str, v: str) -> dict[str, str]:
    return {
        "lon": _offsets_to_degrees(_ORIGIN_LON, _LON_TERMS, u, v),
        "lat": _offsets_to_degrees(_ORIGIN_LAT, _LAT_TERMS, u, v),
    }


def grid_to_lon_lat(x: str, y: str) -> dict[str, str]:
    """Return the `lon` and `lat` expressions for a Dutch grid point."""
    return _offsets_to_lon_lat(**_offsets_from_origin(x, y))


def positions_to_lon_lat(positions: str) -> str:
    """Reproject an array of Dutch grid positions to lon/lat, dropping any Z coordinate."""
    offsets = f"transform({positions}, _p -> {struct_of(**_offsets_from_origin('_p[0]', '_p[1]'))})"
    return f"transform({offsets}, _o -> array({', '.join(_offsets_to_lon_lat('_o.u', '_o.v').values())}))"


def arrays_to_lon_lat(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Reproject NumPy arrays of Dutch grid coordinates, returning one `[lon, lat]` row per point."""
    u = np.vander((x - _ORIGIN_X) / 1e5, 6, True).T
    v = np.vander((y - _ORIGIN_Y) / 1e5, 5, True).T
    lon, lat = (
        sum(c * u[p] * v[q] for (p, q), c in terms.items()) / 3600
        for terms in (_LON_TERMS, _LAT_TERMS)
    )
    return np.column_stack([_ORIGIN_LON + lon, _ORIGIN_LAT + lat])


def mercator_x(lon: str) -> str:
    """Return the normalized Web Mercator x coordinate, from 0 in the west to 1 in the east."""
    return f"(({lon} + 180D) / 360D)"


def mercator_y(lat: str) -> str:
    """Return the normalized Web Mercator y coordinate, from 0 in the north to 1 in the south."""
    return f"((1D - asinh(tan(radians({lat}))) / pi()) / 2D)"
