"""Build valid polygon outlines from rings that may touch, overlap or cross.

Edges are processed individually with joins and aggregations: coincident edges in opposite directions cancel, the
rest are split at their intersections, and a segment is kept if exactly one of its sides is interior. Only the
final boundary edges of each group are collected and assembled into rings.
"""

import math
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from mapstrata.frames import (
    evaluate_once,
    aliased_columns,
    materialize,
    with_batch_column,
    with_columns,
)
from mapstrata.functions import rings as planar
from mapstrata.operators.joins import look_up, prevent_broadcast

Position = tuple[float, float]

# Round intersections to a micrometre so that edges through the same point get identical coordinates.
_DECIMALS = 6
_ON_EDGE_TOLERANCE_M = 1e-7
# Assign an edge to all cells within this distance so that rounding errors never cause a cell to be missed.
_PADDING_M = 1e-5


def union_outlines(shapes: DataFrame, key: str) -> DataFrame:
    """Return the union of each key's shapes as `polygons`. Input shells must be clockwise."""
    return _trace_outlines(shapes, key, lambda winding: f"({winding} != 0)")


def even_odd_outlines(shapes: DataFrame, key: str) -> DataFrame:
    """Return each key's `polygons` under the even-odd fill rule, ignoring ring orientation."""
    return _trace_outlines(shapes, key, lambda winding: f"({winding} % 2 != 0)")


def _trace_outlines(
    shapes: DataFrame, key: str, fill_rule: Callable[[str], str]
) -> DataFrame:
    """Build polygons with counter-clockwise shells and clockwise holes. Keys that enclose no area are omitted."""
    raw_edges = shapes.selectExpr(
        key, f"explode({planar.shape_segments('rings')}) AS side", "1 AS weight"
    )
    edges = materialize(_aggregate_edge_weights(raw_edges, key))
    # Edges are only compared within a grid cell. At this cell size, an edge touches fewer than three on average.
    extent = "greatest(side.y2 - side.y1, abs(side.x2 - side.x1))"
    cell_sizes = edges.groupBy(key).agg(
        *aliased_columns(size=f"greatest(2 * avg({extent}), 1E-3)")
    )
    segments = materialize(
        _aggregate_edge_weights(
            _split_at_intersections(look_up(edges, cell_sizes, key), key), key, "size"
        )
    )
    outlines = (
        _extract_boundary_edges(segments, key, fill_rule)
        .groupBy(key)
        .agg(*aliased_columns(sides="sort_array(collect_list(side))"))
    )
    assembled = with_batch_column(
        outlines, "rings", _assemble_rings_batch, "array<array<array<double>>>", "sides"
    )
    oriented_polygons = f"transform({planar.rings_to_polygons('rings')}, _polygon -> transform(_polygon, _ring -> reverse(_ring)))"
    return assembled.select(key, *aliased_columns(polygons=oriented_polygons))


def _aggregate_edge_weights(sides: DataFrame, *keys: str) -> DataFrame:
    """Merge coincident edges into one upward `side` with a net `weight` (upward minus downward), dropping zeros."""
    net_weight = f"sum(IF({planar.is_upward('side')}, weight, -weight))"
    grouped = sides.filter(planar.has_length("side")).groupBy(
        *keys, *aliased_columns(rising=planar.rising("side"))
    )
    return (
        grouped.agg(*aliased_columns(weight=net_weight))
        .filter("weight != 0")
        .withColumnRenamed("rising", "side")
    )


def assign_edges_to_cells(sides: DataFrame) -> DataFrame:
    """Explode each upward edge into the grid cells (`band`, `cell`) it touches, adding its `first_cell` per band."""

    def x_at(y: str, horizontal_fallback: str) -> str:
        fraction = f"try_divide(greatest(side.y1, least(side.y2, {y})) - side.y1, side.y2 - side.y1)"
        return f"coalesce(side.x1 + {fraction} * (side.x2 - side.x1), {horizontal_fallback})"

    edge_bands = sides.selectExpr(
        "*", "explode(sequence(floor(side.y1 / size), floor(side.y2 / size))) AS band"
    )
    x_bounds = f"{x_at(f'band * size - {_PADDING_M}D', 'side.x1')}, {x_at(f'(band + 1) * size + {_PADDING_M}D', 'side.x2')}"
    with_first_cell = with_columns(
        edge_bands, first_cell=f"floor((least({x_bounds}) - {_PADDING_M}D) / size)"
    )
    last_cell = f"floor((greatest({x_bounds}) + {_PADDING_M}D) / size)"
    return with_first_cell.selectExpr(
        "*", f"explode(sequence(first_cell, {last_cell})) AS cell"
    )


def join_nearby_edges(df: DataFrame, sides: DataFrame, key: str) -> DataFrame:
    """Join each row to every edge (`other`) with the same key that touches its `band` and `cell`."""
    other_edges = assign_edges_to_cells(sides).selectExpr(
        key, "band", "cell", "side AS other", "weight AS other_weight"
    )
    return df.join(prevent_broadcast(other_edges), ["cell", "band", key])


def _cuts(sides: DataFrame, key: str) -> DataFrame:
    """Return the points where other edges cross or end on each edge, ordered along that edge."""
    pairs = join_nearby_edges(assign_edges_to_cells(sides), sides, key)
    pairs = pairs.filter(
        f"{planar.bboxes_intersect('side', 'other')} AND side != other"
    )
    # Always compute the intersection along the edge that sorts first, so both edges get exactly the same point.
    pairs = with_columns(
        pairs, lesser="least(side, other)", greater="greatest(side, other)"
    )
    edges_cross = planar.segments_cross("lesser", "greater")
    fraction = planar.crossing_fraction("lesser", "greater")
    pairs = with_columns(pairs, at_crossing=f"IF({edges_cross}, {fraction}, NULL)")
    x, y = (
        f"round({coord}, {_DECIMALS})"
        for coord in planar.point_along("lesser", "at_crossing")
    )
    candidates = f"stack(3, {x}, {y}, true, other.x1, other.y1, false, other.x2, other.y2, false)"
    points = pairs.selectExpr(key, "side", f"{candidates} AS (x, y, is_crossing)")
    points = evaluate_once(points, along=planar.fraction_along("side", "x", "y"))
    is_on_edge = f"abs({planar.cross_product('side', 'x', 'y')}) < {_ON_EDGE_TOLERANCE_M}D * {planar.segment_length('side')}"
    split_points = points.filter(
        f"along > 0 AND along < 1 AND (is_crossing OR {is_on_edge})"
    )
    sorted_positions = (
        "sort_array(collect_set(struct(along, array(x, y) AS position))).position"
    )
    return split_points.groupBy(key, "side").agg(
        *aliased_columns(cuts=sorted_positions)
    )


def _split_at_intersections(sides: DataFrame, key: str) -> DataFrame:
    """Split edges into segments that intersect only at their endpoints."""
    line = (
        "concat(array(array(side.x1, side.y1)), cuts, array(array(side.x2, side.y2)))"
    )
    lines = with_columns(
        sides.join(_cuts(sides, key), [key, "side"], "left"), line=line
    )
    segments = f"coalesce({planar.line_segments('line')}, array(side))"
    return lines.selectExpr(key, "size", "weight", f"explode({segments}) AS side")


def _with_winding_numbers(segments: DataFrame, key: str) -> DataFrame:
    """Add `winding`: the total weight of the other segments crossed by an eastward ray from a segment's midpoint.

    Only segments in the midpoint's cell are tested directly. Those further east contribute the weight with which they
    enter the band from below, computed as a running sum over its cells. Because rings are closed, that sum changes
    between the bottom of the band and the ray only where such a segment connects to one in the midpoint's cell, so
    the endpoints of that cell's segments provide the correction.
    """
    x, y = planar.point_along("side", "0.5D")
    entering_weight = aliased_columns(
        entering="sum(IF(cell = first_cell AND floor(side.y1 / size) < band, weight, 0))"
    )
    weight_to_east = (
        f"sum(entering) OVER (PARTITION BY {key}, band ORDER BY cell DESC) - entering"
    )
    cells = with_columns(
        assign_edges_to_cells(segments)
        .groupBy("cell", "band", key)
        .agg(*entering_weight),
        further_east=weight_to_east,
    )

    def is_below_ray(endpoint: int) -> str:
        return f"floor(other.x{endpoint} / size) > cell AND floor(other.y{endpoint} / size) = band AND other.y{endpoint} <= {y}"

    crosses_ray = f"other != side AND other.y1 <= {y} AND {y} < other.y2 AND {planar.cross_product('other', x, y)} > 0"
    local_weight = f"sum(other_weight * (int({crosses_ray}) - int({is_below_ray(1)}) + int({is_below_ray(2)})))"
    midpoints = with_columns(
        segments, band=f"floor({y} / size)", cell=f"floor({x} / size)"
    )
    rays = join_nearby_edges(
        midpoints.join(prevent_broadcast(cells), ["cell", "band", key]), segments, key
    )
    return rays.groupBy("cell", "band", key, "side", "weight").agg(
        *aliased_columns(winding=f"max(further_east) + {local_weight}")
    )


def _extract_boundary_edges(
    segments: DataFrame, key: str, fill_rule: Callable[[str], str]
) -> DataFrame:
    """Return the segments that separate interior from exterior, oriented with the interior on their right."""
    # An eastward ray starts to the right of an upward segment, but just above (to the left of) a horizontal one.
    right_winding = "(winding - IF(side.y1 = side.y2, weight, 0))"
    right_filled = fill_rule(right_winding)
    left_filled = fill_rule(f"({right_winding} + weight)")
    oriented_edge = (
        f"IF({right_filled}, side, {planar.reverse_segment('side')}) AS side"
    )
    return (
        _with_winding_numbers(segments, key)
        .filter(f"{right_filled} != {left_filled}")
        .selectExpr(key, oriented_edge)
    )


def _turn_angle(previous: Position, current: Position, successor: Position) -> float:
    ax = current[0] - previous[0]
    ay = current[1] - previous[1]
    bx = successor[0] - current[0]
    by = successor[1] - current[1]
    return math.atan2(ax * by - ay * bx, ax * bx + ay * by)


def _assemble_rings(sides: list[dict[str, float]]) -> list[list[Position]]:
    """Traverse edges, taking the sharpest right turn at junctions and closing a ring at each revisited vertex."""
    adjacency = defaultdict(list)
    for edge in sides:
        adjacency[edge["x1"], edge["y1"]].append((edge["x2"], edge["y2"]))
    rings = []
    for origin in list(adjacency):
        path, path_index, previous = [origin], {origin: 0}, origin
        while candidates := adjacency[current := path[-1]]:
            successor = (
                candidates[0]
                if len(candidates) == 1
                else min(
                    (_turn_angle(previous, current, end), end) for end in candidates
                )[1]
            )
            candidates.remove(successor)
            previous = current
            if successor in path_index:
                rings.append([*path[path_index[successor] :], successor])
                while path[-1] != successor:
                    del path_index[path.pop()]
            else:
                path_index[successor] = len(path)
                path.append(successor)
    return rings


def _assemble_rings_batch(outlines: pa.Array) -> pa.Array:
    return pa.array(
        map(_assemble_rings, outlines.to_pylist()),
        pa.list_(pa.list_(pa.list_(pa.float64()))),
    )
