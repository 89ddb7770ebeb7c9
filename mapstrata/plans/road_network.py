"""Road network analysis on an undirected graph. Segments are connected when their endpoints match exactly."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.geometry import geojson_text
from mapstrata.functions.sphere import ground_length
from mapstrata.functions.sql import struct_of
from mapstrata.functions.text import is_blank
from mapstrata.operators.chains import merge_lines
from mapstrata.operators.components import connected_components, shared_places
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import distinct_on
from mapstrata.operators.paths import nearest_sources
from mapstrata.operators.proximity import join_within_distance
from mapstrata.plans.garages import get_garage_locations
from mapstrata.plans.roads import get_road_lines
from mapstrata.sources.inputs import Inputs, Source


def road_network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's connected component and the component size, to identify disconnected subnetworks."""
    inputs = Inputs.of(spark, source)
    endpoints_expr = (
        "flatten(transform(lines, _line -> array(_line[0], element_at(_line, -1))))"
    )
    endpoints = get_road_lines(inputs).selectExpr(
        "wvk_id AS node", f"explode({endpoints_expr}) AS position"
    )
    endpoints = materialize(
        endpoints.selectExpr("node", "position[0] AS lon", "position[1] AS lat")
    )
    components = connected_components(
        shared_places(endpoints, ["lon", "lat"]).selectExpr("hub AS a", "node AS b")
    )
    segments = (
        inputs.table("road_segments")
        .selectExpr("wvk_id AS node")
        .join(components, "node", "left")
    )
    return segments.select(
        aliased_columns(
            wvk_id="node",
            component="coalesce(component, node)",
            n_segments="coalesce(n_nodes, 1)",
        )
    )


def road_line_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each street's contiguous segments into LineStrings, for labelling and to reduce map size."""
    segments = get_road_lines(Inputs.of(spark, source)).filter(
        f"size(lines) = 1 AND NOT {is_blank('stt_naam')}"
    )
    chains = merge_lines(
        segments.selectExpr("wvk_id AS node", "stt_naam", "lines[0] AS line"),
        "stt_naam",
    )
    return chains.select(
        aliased_columns(
            chain_id="chain",
            straatnaam="stt_naam",
            n_segments="n_lines",
            length_m=ground_length("array(line)"),
            geojson=geojson_text("'LineString'", "line"),
        )
    )


def _junction_key(position: str) -> str:
    return struct_of(lon=f"{position}[0]", lat=f"{position}[1]")


def garage_road_reach(
    spark: SparkSession, source: Source, reach_m: float = 1000.0, snap_m: float = 200.0
) -> DataFrame:
    """Return the segments within network distance `reach_m` of a parking garage, each with its nearest garage.

    Each garage is snapped to its nearest junction, if there is one within `snap_m`.
    """
    inputs = Inputs.of(spark, source)
    endpoint_exprs = {
        "a": _junction_key("lines[0][0]"),
        "b": _junction_key("element_at(element_at(lines, -1), -1)"),
    }
    segments = materialize(
        get_road_lines(inputs).select(
            "wvk_id", *aliased_columns(**endpoint_exprs, length=ground_length("lines"))
        )
    )
    endpoints = segments.selectExpr("wvk_id", "length", "inline(array(a, b))")
    junctions = materialize(
        with_columns(
            endpoints.select("lon", "lat").distinct(),
            node="monotonically_increasing_id()",
        )
    )
    endpoints = materialize(look_up(endpoints, junctions, ["lon", "lat"]))
    snap_candidates = join_within_distance(
        junctions, get_garage_locations(inputs), snap_m
    )
    source_nodes = distinct_on(
        snap_candidates, ["garage_id"], ["distance_m", "lon", "lat"]
    ).selectExpr("node", "garage_id AS source")

    # Latitude bands of about 14 km, ordered west to east, keep nearby edges in the same block.
    edge_aggregations = aliased_columns(
        a="min(node)",
        b="max(node)",
        length="min(length)",
        area="min(floor(lat * 8) * 360 + lon)",
    )
    reachable = endpoints.join(
        nearest_sources(
            endpoints.groupBy("wvk_id").agg(*edge_aggregations),
            materialize(source_nodes),
            reach_m,
        ),
        "node",
    )
    nearest = reachable.groupBy("wvk_id").agg(
        *aliased_columns(way="min(struct(distance, source))")
    )
    return nearest.selectExpr(
        "wvk_id", "way.source AS garage_id", "way.distance AS distance_m"
    )
