"""Convert well-known text (WKT) to GeoJSON with regular expressions, so the data never leaves the JVM.

Quantifiers are possessive, which lets Java match a geometry of any length without recursion or backtracking.
"""

from mapstrata.functions.projection import LON_LAT_SRID
from mapstrata.functions.sql import let, literal, struct_of
from mapstrata.functions.text import matches
from mapstrata.functions.typed import is_finite

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POSITION = rf"{_NUMBER}(?:\s++{_NUMBER}){{1,2}}+"
_SRID_PREFIX = r"(?i)\A\s*+SRID\s*+=\s*+(\d++)\s*+;"


def _parenthesized(item: str) -> str:
    return rf"\(\s*+{item}\s*+\)"


def _listed(item: str) -> str:
    return rf"\((?:\s*+{item}\s*+(?:,(?!\s*+\))|(?=\))))++\)"


# Coordinate list patterns by GeoJSON type. Collections can nest, so a regex alone cannot parse them.
_BODY_PATTERNS = {
    "Point": _parenthesized(_POSITION),
    "LineString": _listed(_POSITION),
    "Polygon": _listed(_listed(_POSITION)),
    "MultiPoint": _listed(f"(?:{_POSITION}|{_parenthesized(_POSITION)})"),
    "MultiLineString": _listed(_listed(_POSITION)),
    "MultiPolygon": _listed(_listed(_listed(_POSITION))),
}
_DIMENSION = r"\s*+Z?+\s*+"
_MEMBER = (
    "(?i:"
    + "|".join(
        f"{name}{_DIMENSION}(?:EMPTY|{body})" for name, body in _BODY_PATTERNS.items()
    )
    + ")"
)

# Normalize number formats that are valid in WKT but not in JSON: +5, .5, 5. and 005.
_NUMBER_NORMALIZATION_RULES = {
    r"(?<![eE])\+": "",
    r"(?<!\d)\.": "0.",
    r"\.(?!\d)": "",
    r"(?<![\d.])0+(?=\d)": "",
}


def _apply_replacements(text: str, rules: dict[str, str]) -> str:
    for pattern, replacement in rules.items():
        text = f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
    return text


def _member_to_geojson(member: str) -> str:
    """Convert a single non-collection WKT geometry to GeoJSON. The input must already be validated."""
    type_entries = ", ".join(f"'{name.lower()}', '{name}'" for name in _BODY_PATTERNS)
    geom_type = f"map({type_entries})[lower(regexp_extract({member}, {literal('(?i)' + '|'.join(_BODY_PATTERNS))}, 0))]"
    number = r"([^\s(),]++)"
    arrays = _apply_replacements(
        f"substring({member}, instr({member}, '('))",
        {rf"\s*+{number}\s++{number}\s*+{number}?+": "[$1,$2,$3]", r"\s++": ""},
    )
    non_json_number = literal(r"[\[,](?:\+|-?+(?:\.|0\d|\d++\.(?!\d)))")
    arrays = let(
        "_raw",
        arrays,
        f"IF(_raw RLIKE {non_json_number}, {_apply_replacements('_raw', _NUMBER_NORMALIZATION_RULES)}, _raw)",
    )
    coordinates = """CASE _type
        WHEN 'Point' THEN translate(_arrays, '()', '')
        WHEN 'MultiPoint' THEN concat('[', translate(_arrays, '()', ''), ']')
        ELSE replace(replace(_arrays, '(', '['), ')', ']') END"""
    coordinates = let("_arrays", f"replace({arrays}, ',]', ']')", coordinates)
    coordinates = f"IF(contains({member}, '('), {coordinates}, '[]')"
    return let(
        "_type",
        geom_type,
        f"""concat('{{"type":"', _type, '","coordinates":', {coordinates}, '}}')""",
    )


def _collection_to_geojson(text: str) -> str:
    """Convert a collection to GeoJSON by tokenizing its structure: `#` for a member, `<` to open and `)` to close."""
    keyword = f"(?i)GeometryCollection{_DIMENSION}"
    structure = _apply_replacements(
        text,
        {
            _MEMBER: "#",
            rf"{keyword}\((?!\s*+\))": "<",
            f"{keyword}EMPTY": "<)",
            r"\s++": "",
        },
    )
    item = r"(?:<*+#|<++\))\)*+"
    # Nesting depth starts at 1 after the opening bracket and must reach 0 only at the end; any later token nulls it.
    next_depth = "IF(_depth > 0, _depth + CASE _token WHEN '<' THEN 1 WHEN ')' THEN -1 ELSE 0 END, NULL)"
    depth = f"aggregate(regexp_extract_all(substring(_outline, 2), '.', 0), 1, (_depth, _token) -> {next_depth})"
    well_formed = f"startswith(_outline, '<') AND {matches('_outline', f'{item}(?:,{item})*+')} AND {depth} = 0"
    json_prefix = literal('{"type":"GeometryCollection","geometries":[')
    separators = (
        f"split(replace(replace(_outline, '<', {json_prefix}), ')', ']}}'), '#')"
    )
    members = f"transform(regexp_extract_all({text}, {literal(_MEMBER)}, 0), _m -> {_member_to_geojson('_m')})"
    joined = f"array_join(zip_with({separators}, {members}, (_before, _json) -> concat_ws('', _before, _json)), '')"
    geojson = let("_outline", structure, f"IF({well_formed}, {joined}, NULL)")
    return f"IF({text} RLIKE '[#<]', NULL, {geojson})"


def _strip_srid_prefix(wkt: str) -> str:
    return _apply_replacements(wkt, {_SRID_PREFIX: ""})


def geojson_from_wkt(wkt: str) -> str:
    """Convert any of the seven WKT geometry types, with an optional `SRID=n;` prefix, to GeoJSON; null if malformed.

    Z values and the order of members, rings and positions are preserved. Geometries are not closed or repaired.
    """
    is_member = matches("_wkt", rf"\s*+{_MEMBER}\s*+")
    geojson = f"IF({is_member}, {_member_to_geojson('_wkt')}, {_collection_to_geojson('_wkt')})"
    return let("_wkt", _strip_srid_prefix(wkt), geojson)


def srid_from_wkt(wkt: str) -> str:
    """Extract the SRID from the prefix, defaulting to the lon/lat SRID."""
    digits = f"nullif(regexp_extract({wkt}, {literal(_SRID_PREFIX)}, 1), '')"
    return f"coalesce(try_cast({digits} AS INT), {LON_LAT_SRID})"


def point_from_wkt(wkt: str) -> str:
    """Parse a valid, non-empty POINT into a `(lon, lat)` struct. Any other input returns null."""
    position = rf"({_NUMBER})\s++({_NUMBER})(?:\s++{_NUMBER})?+"
    pattern = literal(rf"(?i)\A\s*+POINT{_DIMENSION}{_parenthesized(position)}\s*+\z")
    lon, lat = (f"double(regexp_extract(_wkt, {pattern}, {group}))" for group in (1, 2))
    parsed = let(
        "_wkt",
        _strip_srid_prefix(wkt),
        f"IF(_wkt RLIKE {pattern}, {struct_of(lon=lon, lat=lat)}, NULL)",
    )
    return let(
        "_point",
        parsed,
        f"IF({is_finite('_point.lon')} AND {is_finite('_point.lat')}, _point, NULL)",
    )
