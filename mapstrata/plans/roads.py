"""The road register: its layer, hectometre markers, and joins to the address register."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import evaluate_once, aliased_columns, with_columns
from mapstrata.functions import geometry
from mapstrata.functions.projection import (
    LON_LAT_SRID,
    grid_to_lon_lat,
    needs_conversion,
    positions_to_lon_lat,
)
from mapstrata.functions.rings import (
    line_segments,
    point_along,
    distance_to_segment,
    total,
)
from mapstrata.functions.sphere import segment_ground_length
from mapstrata.functions.sql import struct_of
from mapstrata.functions.text import is_blank
from mapstrata.functions.typed import finite_or_null
from mapstrata.operators.features import to_features
from mapstrata.operators.fields import remap_fields
from mapstrata.operators.joins import look_up
from mapstrata.operators.proximity import find_candidate_edges
from mapstrata.operators.spelling import fuzzy_match_names
from mapstrata.plans.importer import Importer
from mapstrata.plans.register import unit_points
from mapstrata.sinks.layers import replace_layer
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.specs import LayerSpec

# Maps the road register's source columns to the layer's attribute names.
_FIELD_RENAMES = {
    "wvk_id": "wegvak_id",
    "stt_naam": "straatnaam",
    "gme_id": "gemeente_id",
    "beginkm": "begin_km",
    "eindkm": "eind_km",
    "rijrichtng": "rijrichting",
    "wegnummer": "wegnummer",
    "wegdeelltr": "wegdeel_letter",
    "hecto_lttr": "hecto_letter",
    "baansubsrt": "baan_subsoort",
}

_ALL_EDGES = f"flatten(transform(lines, _line -> {line_segments('_line')}))"
_LOCAL_METRES_PER_DEGREE = 111_195


def _get_srid(inputs: Inputs) -> int:
    return inputs.srids.get("road_segments", LON_LAT_SRID)


def get_road_lines(inputs: Inputs) -> DataFrame:
    """Return the road segments that have a geometry, with their non-empty `lines` in lon/lat."""
    lines = geometry.lines_from_geojson("geom")
    if needs_conversion(_get_srid(inputs)):
        lines = f"transform({lines}, _line -> {positions_to_lon_lat('_line')})"
    return evaluate_once(inputs.table("road_segments"), lines=lines).filter(
        "size(lines) > 0"
    )


def get_road_edges(inputs: Inputs) -> DataFrame:
    """Explode road segments into one row per straight edge, in the `side` column."""
    return get_road_lines(inputs).selectExpr("*", f"explode({_ALL_EDGES}) AS side")


def _with_geometry(segments: DataFrame, srid: int) -> DataFrame:
    """Add a `geometry` column in lon/lat. A single-line MultiLineString becomes a LineString."""
    roads = with_columns(segments, lines=geometry.lines_from_geojson("geom"))
    source_parts = geometry.make_parts("get_json_object(geom, '$.type')", lines="lines")
    roads = with_columns(roads, parts=f"IF(lines IS NULL, NULL, {source_parts})")
    roads = with_columns(roads, parts=geometry.parts_to_lon_lat("parts", srid))
    roads = with_columns(roads, parts=geometry.homogenize("parts"))
    return with_columns(roads, geometry=geometry.parts_to_geometry("parts"))


def _as_features(
    segments: DataFrame, layer: str, title_column: str = "straatnaam"
) -> DataFrame:
    roads = with_columns(
        segments, **{column: finite_or_null(column) for column in ("beginkm", "eindkm")}
    )
    return to_features(
        remap_fields(roads, {**_FIELD_RENAMES, "geometry": "geometry"}),
        layer,
        "wegvak_id",
        title_column,
    )


def build_road_features(
    segments: DataFrame,
    layer: str,
    title_column: str = "straatnaam",
    srid: int = LON_LAT_SRID,
) -> DataFrame:
    """Convert road segments to features with readable attribute names."""
    return _as_features(_with_geometry(segments, srid), layer, title_column)


ROADS_IMPORTER = Importer(
    layers=("nwb",),
    reads=("road_segments",),
    extract=lambda inputs: _with_geometry(
        inputs.table("road_segments"), _get_srid(inputs)
    ),
    shape=lambda segments, spec: _as_features(segments, spec.name),
)


def road_segment_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load all road segments into the `nwb` layer, using the street name as the title."""
    roads = ROADS_IMPORTER.run(spark, source, store)
    return roads.selectExpr("id", "title", "data.*", *geometry.geometry_columns())


def replace_road_selection(
    store: Store, layer: str, segments: DataFrame, title_column: str = "straatnaam"
) -> int:
    """Overwrite a layer with the given road segments and return the number of rows written."""
    return replace_layer(
        store, LayerSpec(layer), build_road_features(segments, layer, title_column)
    )


def road_hectometre_points(
    spark: SparkSession, source: Source, spacing_m: int = 100
) -> DataFrame:
    """Interpolate every 100 m marker on numbered roads, so data referenced by road and kilometre can be mapped."""
    offset_exprs = {
        f"{end}_m": f"try_cast(round({end}km * 1000) AS BIGINT)"
        for end in ("begin", "eind")
    }
    roads = with_columns(
        get_road_lines(Inputs.of(spark, source)).filter("wegnummer IS NOT NULL"),
        **offset_exprs,
    )
    roads = with_columns(
        roads,
        first=f"ceil(least(begin_m, eind_m) / {spacing_m}) * {spacing_m}",
        last="greatest(begin_m, eind_m) - 1",
    ).filter("begin_m != eind_m AND first <= last")
    legs = f"transform({_ALL_EDGES}, _s -> {struct_of(side='_s', metres=segment_ground_length('_s'))})"
    roads = with_columns(
        evaluate_once(roads, legs=legs), length_m=total("legs.metres")
    ).filter("length_m > 0")
    markers = roads.selectExpr(
        "*", f"explode(sequence(first, last, {spacing_m})) AS marker_m"
    )

    # Traverse the edges up to the marker's distance. If rounding leaves a remainder, clamp to the final endpoint.
    lon, lat = point_along(
        "_leg.side", "least(1D, try_divide(_walk.to_go, _leg.metres))"
    )
    next_state = struct_of(
        to_go="IF(_walk.to_go > _leg.metres, _walk.to_go - _leg.metres, NULL)",
        lon=lon,
        lat=lat,
    )
    initial_state = struct_of(
        to_go="(marker_m - begin_m) / (eind_m - begin_m) * length_m", lon="0D", lat="0D"
    )
    position_expr = f"aggregate(legs, {initial_state}, (_walk, _leg) -> IF(_walk.to_go IS NULL, _walk, {next_state}))"
    return with_columns(markers, place=position_expr).select(
        "wvk_id", "marker_m", "wegnummer", "place.lon", "place.lat"
    )


def nearest_road(
    spark: SparkSession,
    source: Source,
    max_distance_m: float = 100.0,
    tie_m: float = 0.001,
) -> DataFrame:
    """Join each unit to the nearest road segment within `max_distance_m`, using a local planar projection."""
    inputs = Inputs.of(spark, source)
    units = unit_points(inputs).select("id", "x", "y")
    # Apartments share coordinates, so deduplicate the points to search from each only once.
    points = with_columns(
        units.select("x", "y").distinct(), **grid_to_lon_lat("x", "y")
    )
    points = with_columns(
        points, east_scale=f"{_LOCAL_METRES_PER_DEGREE} * cos(radians(lat))"
    )
    # Ties resolve to the lowest segment id, so keep only that id for each shared edge.
    edges = (
        get_road_edges(inputs)
        .groupBy("side")
        .agg(*aliased_columns(wvk_id="min(wvk_id)"))
    )
    # Planar and spherical distances differ slightly, so pad the search radius.
    candidates = find_candidate_edges(points, edges, 1.01 * max_distance_m)
    local_coords = {
        f"{axis}{end}": f"(side.{axis}{end} - {origin}) * {scale}"
        for end in (1, 2)
        for axis, origin, scale in (
            ("x", "lon", "east_scale"),
            ("y", "lat", _LOCAL_METRES_PER_DEGREE),
        )
    }
    edge_distances = evaluate_once(candidates, local=struct_of(**local_coords))
    edge_distances = evaluate_once(
        edge_distances, distance=distance_to_segment("local", "0D", "0D")
    )
    nearby_edges = edge_distances.filter(f"distance <= {max_distance_m + tie_m}")
    road_distances = nearby_edges.groupBy("x", "y", "wvk_id").agg(
        *aliased_columns(distance="min(distance)")
    )
    tied_roads = with_columns(
        road_distances, distance_m="min(distance) OVER (PARTITION BY x, y)"
    ).filter(f"distance_m <= {max_distance_m} AND distance <= distance_m + {tie_m}")
    nearest = tied_roads.groupBy("x", "y").agg(
        *aliased_columns(wvk_id="min(wvk_id)", distance_m="min(distance_m)")
    )
    road_names = inputs.table("road_segments").selectExpr(
        "wvk_id", "stt_naam AS straatnaam"
    )
    joined = look_up(units, nearest.join(road_names, "wvk_id"), ["x", "y"], "left")
    return joined.select("id", "wvk_id", "straatnaam", "distance_m")


def road_street_match(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match road names to address register streets per town, within two edits and ignoring case and padding."""
    inputs = Inputs.of(spark, source)
    segments = inputs.table("road_segments").filter(
        f"NOT {is_blank('wpsnaam')} AND NOT {is_blank('stt_naam')}"
    )
    road_names = segments.groupBy(
        *aliased_columns(town="lower(trim(wpsnaam))", name="lower(trim(stt_naam))")
    )
    road_names = road_names.agg(*aliased_columns(n_segments="count(*)"))
    town_columns = aliased_columns(
        gerelateerdewoonplaats="identificatie", town="lower(trim(woonplaatsnaam))"
    )
    streets = inputs.table("streets").filter(f"NOT {is_blank('openbareruimtenaam')}")
    streets = streets.join(
        inputs.table("towns").select(town_columns).distinct(), "gerelateerdewoonplaats"
    )
    streets = streets.select(
        "town",
        *aliased_columns(name="lower(trim(openbareruimtenaam))", id="identificatie"),
    )
    matched = road_names.join(
        fuzzy_match_names(road_names, streets, "town"), ["town", "name"], "left"
    )
    return matched.selectExpr(
        "town", "name AS road_name", "n_segments", "id AS street_id", "edits"
    )
