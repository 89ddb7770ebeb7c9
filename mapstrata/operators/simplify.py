"""Simplify rings with the Douglas-Peucker algorithm."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import (
    aliased_columns,
    materialize,
    union_all,
    with_batch_column,
    with_columns,
)
from mapstrata.functions.rings import has_length, ring_segments

_MIN_POSITIONS = 4
_MIN_DISTINCT_POSITIONS = 3


def thin_rings(
    rings: DataFrame, tolerance: float, fixed: str = "CAST(array() AS ARRAY<INT>)"
) -> DataFrame:
    """Simplify each non-empty `ring`, adding the 1-based indices of the `kept` vertices and the `max_error` of the rest.

    Always keeps the first and last vertex, the vertices at the `fixed` indices, and at least four vertices in total,
    three of them distinct. Simplification is vectorised over all rings in a batch.
    """

    def simplify_batch(batch: pa.Array, fixed_indices: pa.Array) -> pa.Array:
        positions = batch.flatten()
        ring_ids = pc.list_parent_indices(batch).to_numpy()
        points = (
            pc.list_element(positions, 0).to_numpy()
            + 1j * pc.list_element(positions, 1).to_numpy()
        )
        offsets = np.searchsorted(ring_ids, np.arange(len(batch) + 1))
        anchors = (
            offsets[pc.list_parent_indices(fixed_indices).to_numpy()]
            + fixed_indices.flatten().to_numpy()
            - 1
        )
        kept_indices, errors = _select_vertices(
            points,
            ring_ids,
            np.concatenate([offsets[:-1], offsets[1:] - 1, anchors]),
            tolerance,
        )
        local_indices = pa.array(
            kept_indices - offsets[ring_ids[kept_indices]] + 1, pa.int32()
        )
        kept_per_ring = pa.ListArray.from_arrays(
            np.searchsorted(kept_indices, offsets), local_indices
        )
        error_per_ring = np.maximum.reduceat(errors, offsets[:-1])
        return pa.StructArray.from_arrays(
            [kept_per_ring, error_per_ring], ["kept", "max_error"]
        )

    simplified = with_batch_column(
        rings,
        "_thinned",
        simplify_batch,
        "struct<kept: array<int>, max_error: double>",
        "ring",
        fixed,
    )
    return simplified.select(*rings.columns, "_thinned.*")


def thin_shared_rings(rings: DataFrame, tolerance: float) -> DataFrame:
    """Simplify like `thin_rings`, but keep a shared vertex in either all of its rings or none, to avoid slivers.

    Borders are simplified between junctions where three or more meet, which almost always gives adjacent rings the
    same result. If a ring needs extra vertices, they are fixed in every ring that shares them, until convergence.
    """
    rings = materialize(with_columns(rings, _ring="monotonically_increasing_id()"))
    positions = rings.selectExpr("_ring", "posexplode(ring) AS (_index, _at)")
    positions = positions.selectExpr(
        "_ring", "_index + 1 AS place", "_at[0] AS x", "_at[1] AS y"
    )
    edges = (
        rings.selectExpr(f"explode({ring_segments('ring')}) AS side")
        .filter(has_length("side"))
        .select("side.*")
    )
    bidirectional_edges = edges.selectExpr(
        "stack(2, x1, y1, x2, y2, x2, y2, x1, y1) AS (x, y, to_x, to_y)"
    ).distinct()
    junctions = (
        bidirectional_edges.groupBy("x", "y").count().filter("count >= 3").drop("count")
    )
    anchors = union_all([junctions, _positions_at(rings, "array(1, size(ring))")])

    simplified = with_columns(rings, kept="CAST(array() AS ARRAY<INT>)", max_error="0D")
    while True:
        anchors_by_ring = positions.join(anchors, ["x", "y"], "left_semi").groupBy(
            "_ring"
        )
        with_fixed = simplified.join(
            anchors_by_ring.agg(*aliased_columns(_fixed="collect_list(place)")),
            "_ring",
            "left",
        )
        with_fixed = with_columns(
            with_fixed, _fixed="array_union(kept, coalesce(_fixed, array()))"
        )
        recomputed = thin_rings(
            with_fixed.filter("size(_fixed) > size(kept)").drop("kept", "max_error"),
            tolerance,
            "_fixed",
        )
        with_fixed = materialize(
            union_all([with_fixed.filter("size(_fixed) = size(kept)"), recomputed])
        )
        simplified = with_fixed.drop("_fixed")
        anchors = _positions_at(with_fixed, "array_except(kept, _fixed)")
        if anchors.isEmpty():
            return simplified.drop("_ring")


def _positions_at(rings: DataFrame, indices: str) -> DataFrame:
    positions = f"transform({indices}, _place -> struct(ring[_place - 1][0] AS x, ring[_place - 1][1] AS y))"
    return rings.selectExpr(f"inline({positions})").distinct()


def _distance_to_edge(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return point-to-edge distances. Points are complex, so the quotient's real part is the fraction along the edge."""
    fraction = np.divide(
        point - start, end - start, out=np.zeros_like(point), where=end != start
    ).real
    return np.abs(point - start - fraction.clip(0, 1) * (end - start))


def _argmax_per_group(group_ids: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Return the index of the maximum error in each run of equal group ids."""
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    group_max = np.repeat(
        np.maximum.reduceat(errors, starts), np.diff(starts, append=len(group_ids))
    )
    candidates = np.flatnonzero(errors == group_max)
    return candidates[np.diff(group_ids[candidates], prepend=-1) != 0]


def _has_too_few_positions(points: np.ndarray, ring_ids: np.ndarray) -> np.ndarray:
    sorted_points = points[np.lexsort((points.real, points.imag, ring_ids))]
    is_distinct = (np.diff(ring_ids, prepend=-1) != 0) | (
        sorted_points != np.roll(sorted_points, 1)
    )
    return (np.bincount(ring_ids) < _MIN_POSITIONS) | (
        np.bincount(ring_ids, is_distinct) < _MIN_DISTINCT_POSITIONS
    )


def _select_vertices(
    points: np.ndarray, ring_ids: np.ndarray, fixed: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the vertices to keep and each point's distance from the simplified ring."""
    is_kept = np.zeros(len(points), bool)
    errors = np.zeros(len(points))
    is_kept[fixed] = True
    pending = np.flatnonzero(~is_kept)
    while len(pending):
        kept_indices = np.flatnonzero(is_kept)
        segment_ids = np.searchsorted(kept_indices, pending)
        errors[pending] = _distance_to_edge(
            points[pending],
            points[kept_indices[segment_ids - 1]],
            points[kept_indices[segment_ids]],
        )
        farthest = pending[_argmax_per_group(segment_ids, errors[pending])]
        needs_vertices = _has_too_few_positions(
            points[kept_indices], ring_ids[kept_indices]
        )
        farthest_per_ring = farthest[
            _argmax_per_group(ring_ids[farthest], errors[farthest])
        ]
        added = np.union1d(
            farthest[errors[farthest] > tolerance],
            farthest_per_ring[needs_vertices[ring_ids[farthest_per_ring]]],
        )
        is_kept[added], errors[added] = True, 0.0
        needs_recheck = (
            np.isin(segment_ids, np.searchsorted(kept_indices, added))
            | needs_vertices[ring_ids[pending]]
        )
        pending = pending[needs_recheck & ~is_kept[pending]]
    return np.flatnonzero(is_kept), errors
