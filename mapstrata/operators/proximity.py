"""Join lon/lat points by great-circle distance, using equi-joins on the cells of a global grid.

One side of the join has `lon` and `lat`, and each row is assigned to a single cell. The other has `near_lon` and
`near_lat` and is replicated to the few cells within its search radius, so it should be the smaller side.
"""

from pyspark.sql import DataFrame

from mapstrata.frames import evaluate_once, with_columns
from mapstrata.functions import sphere
from mapstrata.functions.rings import point_along
from mapstrata.functions.sql import literal
from mapstrata.operators.grid import CELL_COLUMNS, join_cells
from mapstrata.operators.joins import prevent_broadcast

DISTANCE = sphere.ground_distance("lon", "lat", "near_lon", "near_lat")

# Pads bounds that are only used to generate candidates, so rounding errors never drop a match.
DISTANCE_TOLERANCE_M = 0.001


def with_grid_cell(
    points: DataFrame, cell_size: str, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Add the grid cell, `cell_size` metres wide, that contains each point."""
    with_band = with_columns(
        points, _size=cell_size, _band=sphere.cell_row(lat, cell_size)
    )
    with_cell_count = with_columns(
        with_band, _n_cells=sphere.cells_in_row("_band", "_size")
    )
    column = f"pmod({sphere.cell_column(lon, '_n_cells')}, _n_cells)"
    return evaluate_once(with_cell_count, _row="_band", _column=column).drop(
        "_band", "_n_cells"
    )


def explode_nearby_cells(
    centres: DataFrame,
    radius: str,
    cell_size: str,
    lon: str = "near_lon",
    lat: str = "near_lat",
) -> DataFrame:
    """Explode each centre into the cells, `cell_size` metres wide, that may contain a point within `radius` metres."""
    radius_deg = f"(({radius} + {literal(DISTANCE_TOLERANCE_M)}) / {literal(sphere.METRES_PER_DEGREE)})"
    with_half_width = with_columns(
        centres, _size=cell_size, _reach=sphere.longitude_half_width(lat, radius_deg)
    )
    south, north = (
        sphere.cell_row(f"({lat} {sign} {radius_deg})", "_size") for sign in "-+"
    )
    with_band = with_half_width.selectExpr(
        "*", f"explode(sequence({south}, {north})) AS _row"
    )
    with_cell_count = with_columns(
        with_band, _n_cells=sphere.cells_in_row("_row", "_size")
    )
    west, east = (
        sphere.cell_column(f"({lon} {sign} _reach)", "_n_cells") for sign in "-+"
    )
    capped_column_range = (
        f"sequence({west}, {west} + least({east} - {west}, _n_cells - 1))"
    )
    exploded = with_cell_count.selectExpr(
        "*", f"explode({capped_column_range}) AS _column"
    )
    return with_columns(exploded, _column="pmod(_column, _n_cells)").drop(
        "_reach", "_n_cells"
    )


def join_within_distance(
    points: DataFrame, centres: DataFrame, radius_m: float, how: str = "inner"
) -> DataFrame:
    """Join points to the centres at most `radius_m` away and add their `distance_m`."""
    radius = literal(float(radius_m))
    cell_size = literal(max(2.0 * radius_m, 1.0))
    latitude_prefilter = f"abs(lat - near_lat) <= {literal((radius_m + DISTANCE_TOLERANCE_M) / sphere.METRES_PER_DEGREE)}"
    condition = f"{latitude_prefilter} AND {DISTANCE} <= {radius}"
    pairs = join_cells(
        with_grid_cell(points, cell_size),
        explode_nearby_cells(centres, radius, cell_size),
        condition,
        how,
    )
    return with_columns(pairs, distance_m=DISTANCE)


def find_candidate_edges(
    points: DataFrame, edges: DataFrame, radius_m: float
) -> DataFrame:
    """Join points to every straight edge (`side`) within `radius_m`. The result may include more distant edges.

    Long edges are sampled at intervals instead of covered by a bounding box, so duplicate pairs can occur.
    """
    radius = literal(float(radius_m))
    cell_size = literal(1.5 * radius_m)
    span_m = f"{literal(sphere.METRES_PER_DEGREE)} * hypot(side.x2 - side.x1, side.y2 - side.y1)"
    with_step_count = with_columns(
        edges, _span=span_m, _n_steps=f"greatest(1, ceil({span_m} / {radius}))"
    )
    lon, lat = point_along("side", "((_step - 0.5D) / _n_steps)")
    samples = with_columns(
        with_step_count.selectExpr("*", "explode(sequence(1, _n_steps)) AS _step"),
        _lon=lon,
        _lat=lat,
    )
    edge_cells = explode_nearby_cells(
        samples, f"({radius} + _span / _n_steps / 2)", cell_size, "_lon", "_lat"
    )
    return join_cells(
        with_grid_cell(points, cell_size),
        prevent_broadcast(edge_cells.select(*edges.columns, *CELL_COLUMNS)),
    )


def centre_and_radius_aggs() -> dict[str, str]:
    """Return aggregates for a point cluster's centre (`lon`, `lat`) and bounding radius in metres (`spread`)."""
    lon, lat = (f"(min({axis}) + max({axis})) / 2" for axis in ("lon", "lat"))
    # The path along the central parallel and then along a meridian is an upper bound on the distance to any point.
    manhattan_span = (
        f"(max(lon) - min(lon)) * abs(cos(radians({lat}))) + (max(lat) - min(lat))"
    )
    return {
        "lon": lon,
        "lat": lat,
        "spread": f"({manhattan_span}) * {literal(sphere.METRES_PER_DEGREE / 2)}",
    }
