"""K-nearest-neighbour (kNN) join of points to targets, with no distance limit."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.functions.sphere import METRES_PER_DEGREE, ground_distance
from mapstrata.functions.sql import literal
from mapstrata.operators.grid import CELL_COLUMNS, join_cells
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import top_k_per_group
from mapstrata.operators.proximity import (
    DISTANCE,
    DISTANCE_TOLERANCE_M,
    with_grid_cell,
    explode_nearby_cells,
    centre_and_radius_aggs,
)

_EARTH_CIRCUMFERENCE_M = 360 * METRES_PER_DEGREE
_SIZES_PER_PASS = 3


def nearest(
    points: DataFrame,
    key: str,
    targets: DataFrame,
    target_key: str,
    k: int,
    cell_m: float = 250.0,
) -> DataFrame:
    """Return each point's `k` nearest targets, with `rank` and `distance_m`. Ties are broken by lowest target key.

    Points have `lon` and `lat`; targets have `near_lon` and `near_lat`. The search runs once per cluster, made up of
    the points in a grid cell of size `cell_m`. If the k-th nearest target is at distance d from a cluster's centre,
    then every point's k nearest are within d plus twice the cluster's radius, which leaves a small candidate set.
    """
    # Only the first k targets at the same coordinates can appear in the result.
    targets = materialize(
        top_k_per_group(targets, ["near_lon", "near_lat"], [target_key], k).drop("rank")
    )
    sizes = _pyramid_cell_sizes(cell_m)
    pyramid = _assign_pyramid_cells(targets, sizes, "near_lon", "near_lat")
    clustered_points = with_columns(
        with_grid_cell(points, literal(cell_m)), _cluster="struct(_row, _column)"
    ).drop(*CELL_COLUMNS)
    clusters = clustered_points.groupBy("_cluster").agg(
        *aliased_columns(**centre_and_radius_aggs())
    )

    cluster_bounds = _with_search_bounds(clusters, targets, target_key, sizes, k)
    cluster_candidates = _find_candidates(cluster_bounds, pyramid, sizes, k).select(
        "_cluster", *targets.columns
    )
    candidates = with_columns(
        look_up(clustered_points, cluster_candidates, "_cluster"), distance_m=DISTANCE
    )
    return top_k_per_group(
        candidates.drop("_cluster"), [key], ["distance_m", target_key], k
    )


def _pyramid_cell_sizes(cell_m: float) -> list[float]:
    return [
        cell_m * 4.0**level
        for level in range(
            1, math.ceil(math.log(_EARTH_CIRCUMFERENCE_M / cell_m, 4)) + 1
        )
    ]


def _array_literal(sizes: Sequence[float]) -> str:
    return f"array({', '.join(map(literal, sizes))})"


def _assign_pyramid_cells(
    points: DataFrame, sizes: Sequence[float], lon: str, lat: str
) -> DataFrame:
    return with_grid_cell(
        points.selectExpr("*", f"explode({_array_literal(sizes)}) AS _size"),
        "_size",
        lon,
        lat,
    )


def _with_search_bounds(
    clusters: DataFrame,
    targets: DataFrame,
    target_key: str,
    sizes: Sequence[float],
    k: int,
) -> DataFrame:
    """Add `_bound`, a search radius guaranteed to cover a cluster's candidates, using up to k samples per nearby cell.

    Only clusters with fewer than k samples are retried with larger cells, where many clusters share a join key.
    """
    distances = f"transform(_samples, _t -> {ground_distance('lon', 'lat', '_t.near_lon', '_t.near_lat')})"
    kth_distance_agg = aliased_columns(
        _kth=f"min(get(sort_array({distances}), {k - 1}))"
    )
    resolved_dfs = []
    for size_batch in batched(sizes, _SIZES_PER_PASS):
        samples = top_k_per_group(
            _assign_pyramid_cells(targets, size_batch, "near_lon", "near_lat"),
            CELL_COLUMNS,
            [target_key],
            k,
        )
        nearby_samples = explode_nearby_cells(
            samples.drop("_row", "_column"), "_size / 2", "_size"
        )
        nearby_samples = nearby_samples.groupBy(*CELL_COLUMNS).agg(
            *aliased_columns(_samples="collect_list(struct(near_lon, near_lat))")
        )
        cluster_samples = look_up(
            _assign_pyramid_cells(clusters, size_batch, "lon", "lat"),
            nearby_samples,
            CELL_COLUMNS,
            "left",
        )
        kth_distances = materialize(
            cluster_samples.groupBy(*clusters.columns).agg(*kth_distance_agg)
        )
        resolved_dfs.append(kth_distances.filter("_kth IS NOT NULL"))
        clusters = kth_distances.filter("_kth IS NULL").drop("_kth")
        if not clusters.count():
            break
    # With fewer than k targets, `_kth` is null and the search covers the whole globe.
    bound = f"least(_kth + 2 * spread, {literal(_EARTH_CIRCUMFERENCE_M / 2)}) + {literal(DISTANCE_TOLERANCE_M)}"
    return with_columns(union_all([*resolved_dfs, clusters]), _bound=bound).drop("_kth")


def _find_candidates(
    cluster_bounds: DataFrame, pyramid: DataFrame, sizes: Sequence[float], k: int
) -> DataFrame:
    """Return the targets within each cluster's search radius, pruned using the exact k-th nearest distance."""
    search_cell_size = f"filter({_array_literal(sizes)}, _s -> _s >= _bound)[0]"
    search_cells = explode_nearby_cells(
        cluster_bounds, "_bound", search_cell_size, "lon", "lat"
    )
    candidates = with_columns(
        join_cells(search_cells, pyramid, f"{DISTANCE} <= _bound"), distance_m=DISTANCE
    )
    kth_distances = (
        top_k_per_group(candidates, ["_cluster"], ["distance_m"], k)
        .groupBy("_cluster")
        .agg(*aliased_columns(_kth="max(distance_m)"))
    )
    return look_up(candidates, kth_distances, "_cluster").filter(
        f"distance_m <= _kth + 2 * spread + {literal(DISTANCE_TOLERANCE_M)}"
    )
