"""Join points and lines to the shapes that contain them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mapstrata.frames import evaluate_once, aliased_columns, with_columns
from mapstrata.functions import rings as planar
from mapstrata.functions.sql import let, struct_of
from mapstrata.operators.grid import (
    cell_range,
    cell_size,
    join_cells,
    collect_cell_sizes,
)
from mapstrata.operators.joins import prevent_broadcast

# Shapes with more vertices get more cells, which keeps the number of segments per cell low.
_CELLS_PER_RING_SPAN = "least(64, greatest(8, sqrt(size(flatten(rings))) / 2))"


@dataclass(frozen=True)
class ShapeIndex:
    """A grid-based spatial index of shapes.

    Each cell stores the segments that intersect it, plus a simplified version of the rest of the boundary. A point
    is therefore tested against only a few segments of a few shapes, regardless of their vertex count. Both sides
    of the join are distributed.
    """

    cells: DataFrame
    sizes: str

    @classmethod
    def build(cls, shapes: DataFrame, min_cell_size: float) -> "ShapeIndex":
        """Index the non-missing `rings` of each row. All other columns are included in every match."""
        payload_columns = [column for column in shapes.columns if column != "rings"]
        # Use one bounding box per ring to avoid indexing all the cells between a shape and a distant exclave.
        bbox_df = with_columns(
            shapes,
            _boxes=f"transform(rings, _ring -> {struct_of(**planar.bounds('_ring'))})",
        )
        extent = "array_max(transform(_boxes, _b -> greatest(_b.east - _b.west, _b.north - _b.south)))"
        sized_df = with_columns(
            bbox_df, _size=cell_size(extent, min_cell_size, _CELLS_PER_RING_SPAN)
        )
        bands = sized_df.selectExpr(
            *payload_columns, "_size", f"inline({_shape_bands()})"
        )
        return cls(
            bands.selectExpr(
                *payload_columns, "_size", "_row", f"inline({_band_cells()})"
            ),
            collect_cell_sizes(sized_df),
        )

    def locate(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Return one row per point and containing shape. Points on the boundary count as contained."""
        point_cells = _in_cell(
            points.selectExpr("*", f"explode({self.sizes}) AS _size"), x, y
        )
        return join_cells(
            point_cells, prevent_broadcast(self.cells), planar.contains("_sides", x, y)
        ).drop("_sides")

    def clip(self, segments: DataFrame) -> DataFrame:
        """Clip the line segments in `side` to the shapes, returning one row per clipped segment and shape.

        Input rows must be distinct. An *interval* is the part of a segment between the fractions `since` and
        `until` of its length. Segments are split by cell, then at the shape boundaries in each cell, and adjacent
        intervals inside the same shape are merged.
        """
        sized_df = segments.selectExpr("*", f"explode({self.sizes}) AS _size")
        cell_intervals = sized_df.selectExpr(
            "*",
            f"explode({_split_interval('0D', '1D', _grid_crossings())}) AS _in_cell",
        )
        candidates = join_cells(
            _in_cell(cell_intervals, *_middle("_in_cell")),
            prevent_broadcast(self.cells),
        )
        group_columns = candidates.drop("_sides", "_in_cell").columns
        intervals = _split_interval(
            "_in_cell.since", "_in_cell.until", _border_crossings()
        )
        contained_df = candidates.selectExpr(
            *group_columns,
            f"inline(filter({intervals}, _part -> {_is_inside('_part')}))",
        )
        return _merge_adjacent_intervals(contained_df, group_columns)


def _shape_bands() -> str:
    """Return SQL for one band per grid row a shape covers, with its grid columns and rings simplified for that row."""
    rows = f"array_distinct(flatten(transform(_boxes, _b -> {cell_range('_b.south', '_b.north')})))"
    bboxes = "filter(_boxes, _b -> floor(_b.south / _size) <= _r AND _r <= floor(_b.north / _size))"
    columns = f"array_distinct(flatten(transform({bboxes}, _b -> {cell_range('_b.west', '_b.east')})))"
    band = struct_of(
        _row="_r",
        _columns=columns,
        _band=_simplify_outside_strip("rings", axis=1, strip="_r"),
    )
    return f"transform({rows}, _r -> {band})"


def _band_cells() -> str:
    """Return SQL for a band's cells, each with the segments that an eastward ray cast from it can intersect."""
    segments = planar.shape_segments(
        _simplify_outside_strip("_band", axis=0, strip="_c")
    )
    overlaps_row = "least(_s.y1, _s.y2) < (_row + 1) * _size AND greatest(_s.y1, _s.y2) >= _row * _size"
    candidate_segments = f"filter({segments}, _s -> greatest(_s.x1, _s.x2) >= _c * _size AND {overlaps_row})"
    return f"transform(_columns, _c -> {struct_of(_column='_c', _sides=candidate_segments)})"


def _simplify_outside_strip(rings: str, axis: int, strip: str) -> str:
    """Collapse each run of vertices on one side of a grid row or column to one segment, preserving geometry inside."""
    offset_signs = f"transform(_loop, _p -> sign(floor(_p[{axis}] / _size) - {strip}))"
    is_redundant = "_hands[_i] != 0 AND _hands[_i] <=> get(_hands, _i - 1) AND _hands[_i] <=> get(_hands, _i + 1)"
    return f"transform({rings}, _loop -> {let('_hands', offset_signs, f'filter(_loop, (_p, _i) -> NOT ({is_redundant}))')})"


def _in_cell(sized_df: DataFrame, x: str, y: str) -> DataFrame:
    return evaluate_once(
        sized_df, _row=f"floor({y} / _size)", _column=f"floor({x} / _size)"
    )


def _grid_crossings() -> str:
    """Return SQL for the fractions along `side` at which it crosses grid lines."""
    axis_crossings = []
    for start, end in (("side.x1", "side.x2"), ("side.y1", "side.y2")):
        fraction = f"try_divide(_line * _size - {start}, {end} - {start})"
        axis_crossings.append(
            f"transform({cell_range(start, end)}, _line -> {fraction})"
        )
    return f"concat({', '.join(axis_crossings)})"


def _border_crossings() -> str:
    """Return SQL for the fractions along `side` at which it intersects the boundary segments stored in a cell."""
    crossing_segments = f"filter(_sides, _s -> {planar.bboxes_intersect('side', '_s')} AND {planar.straddle_product('_s', 'side')} <= 0)"
    return f"transform({crossing_segments}, _s -> {planar.crossing_fraction('side', '_s')})"


def _split_interval(start: str, end: str, fractions: str) -> str:
    """Return SQL that splits an interval at the `fractions` strictly inside it."""
    interior_fractions = f"filter({fractions}, _t -> _t > {start} AND _t < {end})"
    split_points = (
        f"sort_array(array_union(array({start}, {end}), {interior_fractions}))"
    )
    interval = struct_of(since="_cuts[_i]", until="_t")
    return let(
        "_cuts",
        split_points,
        f"transform(slice(_cuts, 2, size(_cuts)), (_t, _i) -> {interval})",
    )


def _middle(interval: str) -> tuple[str, str]:
    return planar.point_along("side", f"(({interval}.since + {interval}.until) / 2)")


def _is_inside(interval: str) -> str:
    x, y = _middle(interval)
    return let(
        "_middle",
        struct_of(x=x, y=y),
        planar.contains("_sides", "_middle.x", "_middle.y"),
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Replace `side` with its contiguous sub-segments, merging intervals where one ends and the next starts."""
    starts = "collect_list(since)"
    ends = "collect_list(until)"
    endpoint_aggs = aliased_columns(
        _starts=f"sort_array(array_except({starts}, {ends}))",
        _ends=f"sort_array(array_except({ends}, {starts}))",
    )
    (x1, y1), (x2, y2) = planar.point_along("side", "_since"), planar.point_along(
        "side", "_until"
    )
    segments = f"zip_with(_starts, _ends, (_since, _until) -> {struct_of(x1=x1, y1=y1, x2=x2, y2=y2)})"
    merged_df = intervals.groupBy(group_columns).agg(*endpoint_aggs)
    return with_columns(merged_df, side=f"explode({segments})").select(group_columns)
