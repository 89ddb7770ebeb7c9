"""Compute intersection areas between the shapes of two layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, union_all, with_columns
from mapstrata.functions.rings import bounds, ring_segments
from mapstrata.functions.sql import struct_of
from mapstrata.operators.grid import (
    CELL_COLUMNS,
    cell_range,
    cell_size,
    collect_cell_sizes,
)
from mapstrata.operators.joins import prevent_broadcast

# Rings with n edges are compared in sqrt(n / 64) strips, balancing the cost of bucketing edges against pairing them.
_SINGLE_STRIP_MAX_EDGES = 64


def overlap_areas(left: DataFrame, right: DataFrame, min_cell_size: float) -> DataFrame:
    """Return the `overlap` area of each pair of shapes with intersecting bounding boxes (0, up to rounding, if disjoint).

    Both DataFrames must have `rings` with clockwise shells. Their other columns identify the shapes and must have
    distinct names. The intersection geometry is never built: its area is a sum of the areas between pairs of edges,
    one from each shape, signed by their relative direction. Shared borders and holes need no special handling.
    """
    id_columns = [
        column for column in (*left.columns, *right.columns) if column != "rings"
    ]
    edge_pairs = _find_edge_pairs(
        _find_candidate_ring_pairs(left, right, min_cell_size), id_columns
    )
    gaps = with_columns(
        edge_pairs, _gap1=_vertical_gap("_from"), _gap2=_vertical_gap("_to")
    )
    # Two edges enclose a trapezium or, if they cross, two triangles.
    mean_gap = """IF(_gap1 * _gap2 >= 0,
        abs(_gap1 + _gap2), (_gap1 * _gap1 + _gap2 * _gap2) / (abs(_gap1) + abs(_gap2))) / 2"""
    direction_sign = "signum(_side_a.x2 - _side_a.x1) * signum(_side_b.x2 - _side_b.x1)"
    return gaps.groupBy(id_columns).agg(
        *aliased_columns(
            overlap=f"-sum({direction_sign} * (_to - _from) * {mean_gap}) / 2"
        )
    )


def _find_candidate_ring_pairs(
    left: DataFrame, right: DataFrame, min_cell_size: float
) -> DataFrame:
    """Return ring pairs (`_a`, `_b`) whose bounding boxes overlap, with their shared x range `_west` to `_east`."""
    rings = [_rings_with_cell_size(shapes, min_cell_size) for shapes in (left, right)]
    cell_sizes = collect_cell_sizes(union_all(df.select("_size") for df in rings))
    candidates = _assign_rings_to_cells(rings[0], cell_sizes, "_a").join(
        prevent_broadcast(_assign_rings_to_cells(rings[1], cell_sizes, "_b")),
        CELL_COLUMNS,
    )
    # Deduplicate pairs: use the larger ring's cell size and the cell at the south-west corner of the boxes' overlap.
    return (
        with_columns(
            candidates,
            _west="greatest(_a.west, _b.west)",
            _east="least(_a.east, _b.east)",
        )
        .filter("_west < _east AND _a.south < _b.north AND _b.south < _a.north")
        .filter("_size = greatest(_a.size, _b.size)")
        .filter(
            "_column = floor(_west / _size) AND _row = floor(greatest(_a.south, _b.south) / _size)"
        )
    )


def _rings_with_cell_size(shapes: DataFrame, min_cell_size: float) -> DataFrame:
    rings = shapes.selectExpr("* EXCEPT (rings)", "explode(rings) AS _ring")
    with_bbox = with_columns(rings, _box=struct_of(**bounds("_ring")))
    extent = "greatest(_box.east - _box.west, _box.north - _box.south)"
    return with_columns(
        with_bbox, _size=cell_size(extent, min_cell_size, cells_across=2)
    )


def _assign_rings_to_cells(rings: DataFrame, cell_sizes: str, alias: str) -> DataFrame:
    """Explode each ring, as a struct named `alias`, into the cells it touches at its own and all larger cell sizes."""
    ring_struct = (
        f"struct(_box.*, _size AS size, {ring_segments('_ring')} AS sides) AS {alias}"
    )
    packed = rings.selectExpr("* EXCEPT (_ring, _box, _size)", ring_struct)
    return packed.selectExpr(
        "*", f"explode(filter({cell_sizes}, _s -> _s >= {alias}.size)) AS _size"
    ).selectExpr(
        "*",
        f"explode({cell_range(f'{alias}.south', f'{alias}.north')}) AS _row",
        f"explode({cell_range(f'{alias}.west', f'{alias}.east')}) AS _column",
    )


def _find_edge_pairs(ring_pairs: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return edge pairs (`_side_a`, `_side_b`) with the x range `_from` to `_to` that they share within a strip."""

    def strip_boundary(index: str) -> str:
        return f"_west + (_east - _west) * ({index}) / _n_strips"

    def edges_in_strip(ring: str) -> str:
        return f"filter({ring}.sides, _s -> least(_s.x1, _s.x2) < _strip.high AND greatest(_s.x1, _s.x2) > _strip.low)"

    n_strips = (
        f"ceil(sqrt(least(size(_a.sides), size(_b.sides)) / {_SINGLE_STRIP_MAX_EDGES}))"
    )
    strip_bounds = f"transform(sequence(1, _n_strips), _n -> {struct_of(low=strip_boundary('_n - 1'), high=strip_boundary('_n'))})"
    strip = struct_of(
        _low="_strip.low",
        _high="_strip.high",
        _of_a=edges_in_strip("_a"),
        _of_b=edges_in_strip("_b"),
    )
    with_strip_count = with_columns(ring_pairs, _n_strips=n_strips)
    strips = with_strip_count.selectExpr(
        *id_columns, f"inline(transform({strip_bounds}, _strip -> {strip}))"
    )
    return with_columns(
        strips.selectExpr(
            *id_columns,
            "_low",
            "_high",
            "explode(_of_a) AS _side_a",
            "explode(_of_b) AS _side_b",
        ),
        _from="greatest(_low, least(_side_a.x1, _side_a.x2), least(_side_b.x1, _side_b.x2))",
        _to="least(_high, greatest(_side_a.x1, _side_a.x2), greatest(_side_b.x1, _side_b.x2))",
    ).filter("_from < _to")


def _vertical_gap(x: str) -> str:
    """Return a SQL expression for the signed height of `_side_a` above `_side_b` at `x`."""
    y_a, y_b = (
        f"({edge}.y1 + ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1) / ({edge}.x2 - {edge}.x1))"
        for edge in ("_side_a", "_side_b")
    )
    return f"{y_a} - {y_b}"
