"""Great-circle distances, and a global grid of roughly square cells for distance joins."""

import math

from mapstrata.functions.rings import line_segments, total
from mapstrata.functions.sql import literal

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def ground_distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the great-circle distance in metres with the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2D), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2D), 2)"
    )
    # Rounding can push the haversine of antipodal points above 1, where asin returns NaN.
    return (
        f"({literal(2 * EARTH_RADIUS_M)} * nanvl(asin(sqrt({haversine})), pi() / 2D))"
    )


def segment_ground_length(segment: str) -> str:
    """Return the great-circle length of a lon/lat segment in metres."""
    return ground_distance(
        f"{segment}.x1", f"{segment}.y1", f"{segment}.x2", f"{segment}.y2"
    )


def ground_length(lines: str) -> str:
    """Return the total great-circle length of an array of lines in metres, excluding the gaps between them."""
    segments = f"flatten(transform({lines}, _line -> {line_segments('_line')}))"
    return total(f"transform({segments}, _s -> {segment_ground_length('_s')})")


def cell_row(lat: str, cell_size_m: str) -> str:
    """Return the grid row index of a latitude, where each row is `cell_size_m` metres high."""
    return f"floor({lat} * {literal(METRES_PER_DEGREE)} / {cell_size_m})"


def cells_in_row(row: str, cell_size_m: str) -> str:
    """Return the number of cells in a grid row, which decreases towards the poles to a minimum of one."""
    mid_lat = (
        f"least(90D, abs({row} + 0.5D) * {cell_size_m} / {literal(METRES_PER_DEGREE)})"
    )
    return f"greatest(1L, floor({literal(360 * METRES_PER_DEGREE)} * cos(radians({mid_lat})) / {cell_size_m}))"


def cell_column(lon: str, n_cells: str) -> str:
    """Return the column index of a longitude in a row of `n_cells`, without wrapping at the antimeridian."""
    return f"floor({lon} / 360D * {n_cells})"


def longitude_half_width(lat: str, radius_degrees: str) -> str:
    """Return how many degrees of longitude a circle extends east and west of its centre; 180 if it covers a pole."""
    half_width = f"degrees(asin(sin(radians({radius_degrees})) / cos(radians({lat}))))"
    return f"IF(abs({lat}) + {radius_degrees} >= 90D, 180D, {half_width})"
