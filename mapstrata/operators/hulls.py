"""Convex hulls of groups of points."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, with_batch_column


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return the counter-clockwise `hull` vertices and distinct `x`, `y` count (`n_places`) for each non-null key.

    Points are distributed across partitions regardless of key, and each task keeps only its partial hulls. Only
    those few vertices are collected per key, never an entire large group.
    """
    distinct_points = points.select(key, "x", "y").distinct()
    partial_hulls = distinct_points.sortWithinPartitions(key, "x", "y").mapInArrow(
        _drop_interior_points, distinct_points.schema
    )
    candidates = partial_hulls.groupBy(key).agg(
        *aliased_columns(places="sort_array(collect_list(array(x, y)))")
    )
    hulls = with_batch_column(
        candidates, "hull", _compute_hulls, "array<array<double>>", "places"
    ).drop("places")
    return hulls.join(
        distinct_points.groupBy(key).agg(*aliased_columns(n_places="count(*)")), key
    )


def _half_hull_indices(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray, orientation: int
) -> np.ndarray:
    """Return the indices of each group's lower (`orientation` 1) or upper (-1) hull. Groups must be sorted by x, y."""
    chain = np.arange(len(group_ids))
    while True:
        a, b, c = chain[:-2], chain[1:-1], chain[2:]
        cross_product = (x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (x[c] - x[a])
        non_convex_indices = np.flatnonzero(
            (group_ids[a] == group_ids[c]) & (orientation * cross_product <= 0)
        )
        if not len(non_convex_indices):
            return chain
        chain = np.delete(chain, non_convex_indices + 1)


def _drop_interior_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop interior points from sorted groups. A batch's last group is buffered, as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_ids = rows[0].dictionary_encode().indices.to_numpy()
        x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
        hull_indices = np.union1d(
            _half_hull_indices(group_ids, x, y, 1),
            _half_hull_indices(group_ids, x, y, -1),
        )
        in_last_group = group_ids[hull_indices] == group_ids[-1]
        yield rows.take(hull_indices[~in_last_group])
        pending = [rows.take(hull_indices[in_last_group])]
    yield from pending


def _compute_hulls(places: pa.Array) -> pa.Array:
    positions = places.flatten()
    group_ids = pc.list_parent_indices(places).to_numpy()
    x, y = positions.flatten().to_numpy().reshape(-1, 2).T
    lower_indices = _half_hull_indices(group_ids, x, y, 1)
    hull_indices = np.concatenate(
        [
            lower_indices,
            np.setdiff1d(_half_hull_indices(group_ids, x, y, -1), lower_indices)[::-1],
        ]
    )
    hull_indices = hull_indices[np.argsort(group_ids[hull_indices], kind="stable")]
    offsets = np.searchsorted(group_ids[hull_indices], np.arange(len(places) + 1))
    return pa.ListArray.from_arrays(offsets, positions.take(hull_indices))
