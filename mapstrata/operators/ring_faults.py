"""Validate the rings of shapes. Checks are vectorised over each batch with NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import with_batch_column
from mapstrata.functions.rings import has_valid_rings

RING_CHECKS = ("unclosed", "collapsed", "repeated_point", "crossing", "touching")


def with_ring_findings(shapes: DataFrame, rings: str) -> DataFrame:
    """Add a `findings` struct of validation flags, null for a missing shape. Z is ignored. Each flag is true if:

    - `unclosed`: a ring's last position differs from its first;
    - `collapsed`: a ring has fewer than three distinct positions;
    - `repeated_point`: two consecutive positions are equal;
    - `crossing`: two edges cross at a single point that is not an endpoint of either;
    - `touching`: two non-adjacent edges share at least one point.
    """
    return_type = f"struct<{', '.join(f'{name}: boolean' for name in RING_CHECKS)}>"
    return with_batch_column(
        shapes,
        "findings",
        _check_rings,
        return_type,
        f"IF({has_valid_rings(rings)}, {rings}, NULL)",
    )


def _check_rings(shapes: pa.Array) -> pa.Array:
    rings = shapes.flatten()
    ring_to_shape = pc.list_parent_indices(shapes).to_numpy()
    ring_ids = pc.list_parent_indices(rings).to_numpy()
    x, y = (pc.list_element(rings.flatten(), axis).to_numpy() for axis in (0, 1))
    points = x + 1j * y
    indices = np.arange(len(ring_ids))
    ring_starts = np.searchsorted(ring_ids, ring_ids)
    is_last = np.diff(ring_ids, append=-1) != 0
    next_points = points[np.where(is_last, ring_starts, indices + 1)]

    non_start = np.flatnonzero(points != points[ring_starts])
    third_distinct = non_start[1:][
        (ring_ids[non_start[1:]] == ring_ids[non_start[:-1]])
        & (points[non_start[1:]] != points[non_start[:-1]])
    ]
    has_length = points != next_points
    failed_rings_by_check = [
        ring_ids[is_last & has_length],
        np.setdiff1d(np.arange(len(rings)), ring_ids[third_distinct]),
        ring_ids[~is_last & ~has_length],
        *_find_self_intersections(
            points[has_length],
            next_points[has_length],
            ring_ids[has_length],
            ring_to_shape,
        ),
    ]
    flags = [
        np.bincount(ring_to_shape[failed_rings], minlength=len(shapes)) > 0
        for failed_rings in failed_rings_by_check
    ]
    return pa.StructArray.from_arrays(flags, RING_CHECKS, mask=shapes.is_null())


def _find_self_intersections(
    start: np.ndarray, end: np.ndarray, ring_ids: np.ndarray, ring_to_shape: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ring ids of edges that cross, and of edges that touch, another edge of the same shape.

    Uses a west-to-east sweep: each edge is compared with subsequent edges only while their x ranges overlap.
    """
    west = np.minimum(start.real, end.real)
    east = np.maximum(start.real, end.real)
    south = np.minimum(start.imag, end.imag)
    north = np.maximum(start.imag, end.imag)
    shape_ids = ring_to_shape[ring_ids]
    n_edges = np.bincount(ring_ids)[ring_ids]
    crosses = np.zeros(len(ring_ids), bool)
    touches = np.zeros(len(ring_ids), bool)

    def straddle_sign(edge: np.ndarray, line: np.ndarray) -> np.ndarray:
        """Return -1 if an edge's endpoints are on opposite sides of another edge's line, 0 if one is on it, else 1."""
        direction = end[line] - start[line]
        to_start = start[edge] - start[line]
        to_end = end[edge] - start[line]
        orientations = [
            np.sign(direction.real * offset.imag - direction.imag * offset.real)
            for offset in (to_start, to_end)
        ]
        return orientations[0] * orientations[1]

    order = np.lexsort((west, shape_ids))
    pending = np.arange(len(ring_ids))
    step = 1
    while len(pending := pending[pending + step < len(ring_ids)]):
        a, b = order[pending], order[pending + step]
        overlap = (shape_ids[a] == shape_ids[b]) & (west[b] <= east[a])
        pending = pending[overlap]
        a = a[overlap]
        b = b[overlap]
        step = step + 1
        is_adjacent = (ring_ids[a] == ring_ids[b]) & (
            (abs(a - b) == 1) | (abs(a - b) == n_edges[a] - 1)
        )
        may_intersect = ~is_adjacent & (south[a] <= north[b]) & (south[b] <= north[a])
        a, b = a[may_intersect], b[may_intersect]
        max_sign = np.maximum(straddle_sign(a, b), straddle_sign(b, a))
        crosses[a[max_sign < 0]] = touches[a[max_sign <= 0]] = True
    return ring_ids[crosses], ring_ids[touches]
