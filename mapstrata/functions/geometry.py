"""SQL expressions for building, parsing and converting geometries of any type.

Layers store a *geometry* struct: the GeoJSON string with its type, position count and bounding box. The GeoJSON is
used by exports and supports nested collections; the bounding box enables Parquet data skipping for spatial filters.

Cleaning operates on a *parts* struct: the same geometry split into its non-empty `points`, `lines` and `polygons`,
with its GeoJSON `type`. All functions return null for null input.
"""

from collections.abc import Callable

from mapstrata.functions.projection import needs_conversion, positions_to_lon_lat
from mapstrata.functions.rings import bounds, has_valid_positions
from mapstrata.functions.sql import let, literal, struct_of
from mapstrata.functions.text import is_json_object

# Maps each kind of part to its GeoJSON type and the SQL type of its coordinates.
_KINDS = {
    "points": ("Point", "ARRAY<DOUBLE>"),
    "lines": ("LineString", "ARRAY<ARRAY<DOUBLE>>"),
    "polygons": ("Polygon", "ARRAY<ARRAY<ARRAY<DOUBLE>>>"),
}
_COLLECTION = "'GeometryCollection'"
_INNERMOST_MEMBER = r'\{(?=[^{}]*"coordinates")[^{}]*+\}'


def geojson_text(geom_type: str, coordinates: str) -> str:
    """Build a GeoJSON string from a geometry type and its nested coordinate arrays."""
    return f"""concat('{{"type":"', {geom_type}, '","coordinates":', to_json({coordinates}), '}}')"""


def make_geometry(geom_type: str, positions: str, geojson: str) -> str:
    """Build a geometry struct from its type, an array of all its positions, and its GeoJSON string."""
    geometry = struct_of(
        type=geom_type,
        n_points="size(_positions)",
        **bounds("_positions"),
        geojson=geojson,
    )
    return let("_positions", positions, f"IF(_positions IS NULL, NULL, {geometry})")


def point_geometry(lon: str, lat: str) -> str:
    """Build a Point geometry, or null if either coordinate is null."""
    geojson = geojson_text("'Point'", f"array({lon}, {lat})")
    geometry = struct_of(
        type="'Point'",
        n_points="1",
        west=lon,
        south=lat,
        east=lon,
        north=lat,
        geojson=geojson,
    )
    return f"IF({lon} IS NULL OR {lat} IS NULL, NULL, {geometry})"


def polygon_geometry(rings: str) -> str:
    """Build a Polygon geometry without modifying the rings."""
    return make_geometry(
        "'Polygon'", f"flatten({rings})", geojson_text("'Polygon'", rings)
    )


def surface_geometry(polygons: str) -> str:
    """Build a Polygon geometry if the array has exactly one polygon, otherwise a MultiPolygon."""
    multipolygon = make_geometry(
        "'MultiPolygon'",
        f"flatten(flatten({polygons}))",
        geojson_text("'MultiPolygon'", polygons),
    )
    return f"IF(size({polygons}) = 1, {polygon_geometry(f'{polygons}[0]')}, {multipolygon})"


def geometry_columns(geometry: str = "geometry") -> list[str]:
    """Flatten a geometry struct into the report columns `geom_type`, `n_points`, its four bounds and `geojson`."""
    fields = (
        "type AS geom_type",
        "n_points",
        "west",
        "south",
        "east",
        "north",
        "geojson",
    )
    return [f"{geometry}.{field}" for field in fields]


def point_columns(geometry: str = "geometry") -> list[str]:
    """Flatten a Point geometry into the report columns `lon` and `lat`."""
    return [f"{geometry}.west AS lon", f"{geometry}.south AS lat"]


def make_parts(geom_type: str, **members: str) -> str:
    """Build a parts struct from arrays of `points`, `lines` and `polygons`, each empty by default."""
    empty_arrays = {
        kind: f"CAST(array() AS ARRAY<{sql_type}>)"
        for kind, (_, sql_type) in _KINDS.items()
    }
    return struct_of(type=geom_type, **(empty_arrays | members))


def all_positions(parts: str) -> str:
    """Flatten a parts struct into a single array of positions."""
    return f"concat({parts}.points, flatten({parts}.lines), flatten(flatten({parts}.polygons)))"


def _geojson_type_expr(geojson: str) -> str:
    return f"get_json_object({geojson}, '$.type')"


def _members_of_kind(geojson: str, geom_type: str, kind: str, default: str) -> str:
    base_type, sql_type = _KINDS[kind]
    members = f"""CASE {geom_type}
        WHEN '{base_type}' THEN array(from_json({geojson}, 'coordinates {sql_type}').coordinates)
        WHEN 'Multi{base_type}' THEN from_json({geojson}, 'coordinates ARRAY<{sql_type}>').coordinates
        ELSE {default} END"""
    # Keep null members so that position validation rejects the geometry.
    return f"filter({members}, _member -> _member IS NULL OR size(_member) > 0)"


def parts_from_geojson(geojson: str) -> str:
    """Parse any GeoJSON geometry, including nested collections, into a parts struct; null if it is invalid."""
    member_struct = struct_of(
        **{
            kind: _members_of_kind("_text", "_member_type", kind, "array()")
            for kind in _KINDS
        }
    )
    parsed_member = let(
        "_member_type",
        f"IF(_type = {_COLLECTION}, {_geojson_type_expr('_text')}, _type)",
        member_struct,
    )
    raw_members = f"IF(_type = {_COLLECTION}, regexp_extract_all({geojson}, {literal(_INNERMOST_MEMBER)}, 0), array({geojson}))"
    merged_parts = make_parts(
        "_type", **{kind: f"flatten(_members.{kind})" for kind in _KINDS}
    )
    parts = let(
        "_members", f"transform({raw_members}, _text -> {parsed_member})", merged_parts
    )
    validated_parts = let(
        "_parts",
        parts,
        f"IF({has_valid_positions(all_positions('_parts'))}, _parts, NULL)",
    )
    supported_types = ", ".join(
        f"'{prefix}{base_type}'"
        for base_type, _ in _KINDS.values()
        for prefix in ("", "Multi")
    )
    is_parseable = (
        f"_type IN ({supported_types}, {_COLLECTION}) AND {is_json_object(geojson)}"
    )
    return let(
        "_type",
        _geojson_type_expr(geojson),
        f"IF({is_parseable}, {validated_parts}, NULL)",
    )


def lines_from_geojson(geojson: str) -> str:
    """Parse the non-empty lines of a GeoJSON LineString or MultiLineString; null for any other input."""
    geom_type = f"IF({is_json_object(geojson)}, {_geojson_type_expr(geojson)}, NULL)"
    lines = let("_type", geom_type, _members_of_kind(geojson, "_type", "lines", "NULL"))
    return let(
        "_lines", lines, f"IF({has_valid_positions('flatten(_lines)')}, _lines, NULL)"
    )


def parts_to_geojson(parts: str) -> str:
    """Serialize a parts struct to GeoJSON. Collection members are ordered as points, lines, then polygons."""
    branches, members = [], []
    for kind, (base_type, _) in _KINDS.items():
        single_type = literal(base_type)
        multi_type = literal("Multi" + base_type)
        branches.append(
            f"WHEN {single_type} THEN {geojson_text(single_type, f'flatten({parts}.{kind})')}"
        )
        branches.append(
            f"WHEN {multi_type} THEN {geojson_text(multi_type, f'{parts}.{kind}')}"
        )
        members.append(
            f"transform({parts}.{kind}, _member -> {geojson_text(single_type, '_member')})"
        )
    members_json = f"array_join(concat({', '.join(members)}), ',')"
    collection = f"""concat('{{"type":"GeometryCollection","geometries":[', {members_json}, ']}}')"""
    return f"CASE {parts}.type {' '.join(branches)} WHEN {_COLLECTION} THEN {collection} END"


def parts_to_geometry(parts: str, geojson: str | None = None) -> str:
    """Convert a parts struct to a geometry struct. Pass the source `geojson` to preserve it, including any nesting."""
    return make_geometry(
        f"{parts}.type", all_positions(parts), geojson or parts_to_geojson(parts)
    )


def polygons_only(parts: str) -> str:
    """Extract a collection's polygons into a possibly empty MultiPolygon. Other types pass through."""
    multipolygon = make_parts("'MultiPolygon'", polygons=f"{parts}.polygons")
    return f"IF({parts}.type = {_COLLECTION}, {multipolygon}, {parts})"


def homogenize(parts: str) -> str:
    """Assign the simplest geometry type that fits the parts, without merging members. Empty geometries keep their type."""
    n_members = " + ".join(f"size({parts}.{kind})" for kind in _KINDS)
    homogeneous_branches = " ".join(
        f"WHEN size({parts}.{kind}) THEN IF(size({parts}.{kind}) = 1, '{base_type}', 'Multi{base_type}')"
        for kind, (base_type, _) in _KINDS.items()
    )
    simplest_type = f"CASE {n_members} WHEN 0 THEN {parts}.type {homogeneous_branches} ELSE {_COLLECTION} END"
    return f"IF({parts} IS NULL, NULL, {make_parts(simplest_type, **{kind: f'{parts}.{kind}' for kind in _KINDS})})"


def _map_position_arrays(parts: str, convert: Callable[[str], str]) -> str:
    converted = make_parts(
        f"{parts}.type",
        points=convert(f"{parts}.points"),
        lines=f"transform({parts}.lines, _line -> {convert('_line')})",
        polygons=f"transform({parts}.polygons, _polygon -> transform(_polygon, _ring -> {convert('_ring')}))",
    )
    return f"IF({parts} IS NULL, NULL, {converted})"


def force_2d(parts: str) -> str:
    """Drop the Z coordinate from every position."""
    return _map_position_arrays(
        parts, lambda positions: f"transform({positions}, _p -> slice(_p, 1, 2))"
    )


def parts_to_lon_lat(parts: str, srid: int) -> str:
    """Reproject parts from the Dutch grid to lon/lat. This is a no-op if `srid` is already lon/lat."""
    return (
        _map_position_arrays(parts, positions_to_lon_lat)
        if needs_conversion(srid)
        else parts
    )
