"""Exact density-based clustering (DBSCAN) of lon/lat points.

Points with identical coordinates are deduplicated into a location (`place`), and the locations in a small grid cell
form a microcluster (`clump`). Both are identified by their minimum key. A microcluster entirely within the radius
counts as one weighted neighbour, which avoids a quadratic self-join of densely packed points.
"""

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.functions.sql import literal
from mapstrata.operators.components import connected_components
from mapstrata.operators.grid import CELL_COLUMNS
from mapstrata.operators.joins import look_up
from mapstrata.operators.proximity import (
    DISTANCE,
    DISTANCE_TOLERANCE_M,
    with_grid_cell,
    centre_and_radius_aggs,
    join_within_distance,
)

_MICROCLUSTERS_PER_RADIUS = 8


def dbscan(points: DataFrame, key: str, radius_m: float, min_points: int) -> DataFrame:
    """Return the neighbour count `n_near`, `role` and `cluster` of each point. `key` must be a unique integer.

    A `core` point has at least `min_points` within the radius, including itself. Core points within the radius of
    each other form a cluster, identified by their minimum key. An `edge` (border) point takes the lowest cluster
    id within the radius. All other points are noise, labelled `alone`.
    """
    points = materialize(points.select(key, "lon", "lat"))
    neighbours = materialize(
        _find_neighbours(
            materialize(_assign_microclusters(points, key, radius_m)), radius_m
        )
    )
    neighbour_counts = materialize(
        neighbours.groupBy("place", "clump", "lon", "lat").agg(
            *aliased_columns(n_near="sum(near_n)")
        )
    )
    clusters = _assign_clusters(
        neighbours, core=neighbour_counts.filter(f"n_near >= {min_points}")
    )
    role = f"CASE WHEN n_near >= {min_points} THEN 'core' WHEN cluster IS NOT NULL THEN 'edge' ELSE 'alone' END"
    labelled_df = with_columns(
        neighbour_counts.join(clusters, "place", "left"), role=role
    )
    return points.join(labelled_df, ["lon", "lat"]).select(
        key, "n_near", "role", "cluster"
    )


def _assign_microclusters(points: DataFrame, key: str, radius_m: float) -> DataFrame:
    """Return each location with its point count `n` and its microcluster's id, point count, centre and radius."""
    locations = points.groupBy("lon", "lat").agg(
        *aliased_columns(place=f"min({key})", n="count(*)")
    )
    locations = with_grid_cell(locations, literal(radius_m / _MICROCLUSTERS_PER_RADIUS))
    extent_aggs = {
        f"clump_{name}": expr for name, expr in centre_and_radius_aggs().items()
    }
    microclusters = locations.groupBy(CELL_COLUMNS).agg(
        *aliased_columns(clump="min(place)", clump_n="sum(n)", **extent_aggs)
    )
    return look_up(locations, microclusters, CELL_COLUMNS).drop(*CELL_COLUMNS)


def _find_neighbours(locations: DataFrame, radius_m: float) -> DataFrame:
    """Return one row per location and neighbour (`near`).

    A neighbour is a whole microcluster, or a single location if its microcluster is only partly within the radius.
    """
    location_columns = ["place", "clump", "lon", "lat"]
    radius = literal(float(radius_m))
    microclusters = locations.filter("place = clump").selectExpr(
        "clump AS near",
        "clump_n AS near_n",
        "clump_lon AS near_lon",
        "clump_lat AS near_lat",
        "clump_spread",
    )
    # A microcluster's radius is well under half the search radius, so this finds every overlapping microcluster.
    pairs = join_within_distance(
        locations.select(location_columns), microclusters, 1.5 * radius_m
    )
    pairs = with_columns(
        pairs,
        margin=f"IF(clump_spread = 0, 0, clump_spread + {literal(DISTANCE_TOLERANCE_M)})",
    )
    full_overlaps = pairs.filter(f"distance_m + margin <= {radius}").selectExpr(
        *location_columns, "near", "true AS is_clump", "near_n"
    )
    partial_overlaps = pairs.filter(
        f"distance_m + margin > {radius} AND distance_m - margin <= {radius}"
    )
    members = locations.selectExpr(
        "clump AS cut",
        "place AS near",
        "n AS near_n",
        "lon AS near_lon",
        "lat AS near_lat",
    )
    member_matches = (
        partial_overlaps.selectExpr(*location_columns, "near AS cut")
        .join(members, "cut")
        .filter(f"{DISTANCE} <= {radius}")
    )
    return union_all(
        [
            full_overlaps,
            member_matches.selectExpr(
                *location_columns, "near", "false AS is_clump", "near_n"
            ),
        ]
    )


def _assign_clusters(neighbours: DataFrame, core: DataFrame) -> DataFrame:
    """Return the lowest `cluster` id within the radius of each location.

    The core locations of a microcluster are all neighbours of each other, so they share one graph node.
    """
    nodes = core.groupBy("clump").agg(*aliased_columns(node="min(place)"))
    core = look_up(core, nodes, "clump").select("place", "node")
    node_lookups = [
        nodes.selectExpr("clump AS near", "true AS is_clump", "node AS near_node"),
        core.selectExpr("place AS near", "false AS is_clump", "node AS near_node"),
    ]
    core_neighbours = (
        neighbours.join(union_all(node_lookups), ["near", "is_clump"])
        .select("place", "near_node")
        .distinct()
    )
    core_neighbours = materialize(core_neighbours.join(core, "place", "left"))
    edges = (
        core_neighbours.filter("node < near_node")
        .selectExpr("node AS a", "near_node AS b")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "near_node")
    neighbour_components = look_up(core_neighbours, components, "near_node", "left")
    return neighbour_components.groupBy("place").agg(
        *aliased_columns(cluster="min(coalesce(component, near_node))")
    )
