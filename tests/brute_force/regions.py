"""Expected rows for the jobs on administrative regions."""

from collections import Counter
from itertools import pairwise

from tests.brute_force import geometry as g
from tests.brute_force.register import building_bbox_centres
from tests.brute_force.tables import is_blank, group_by, integer, mean, number

LEVELS = {"landsgrens": 0, "provincies": 1, "gemeente": 3, "wijk": 4, "buurt": 5}
NAME_FIELDS = dict(
    zip(LEVELS, ("landsnaam", "provincien", "gm_naam", "wk_naam", "bu_naam"))
)
CODE_FIELDS = {"gemeente": "gm_code", "wijk": "wk_code", "buurt": "bu_code"}
STRING_FIELDS = (
    "gm_code",
    "gm_naam",
    "wk_code",
    "wk_naam",
    "bu_code",
    "bu_naam",
    "water",
    "postcode",
)
INTEGER_FIELDS = """aant_inw aant_man aant_vrouw aantal_hh auto_tot bev_dichth p_00_14_jr p_15_24_jr p_25_44_jr p_45_64_jr
    p_65_eo_jr p_eenp_hh opp_land opp_water""".split()
DECIMAL_FIELDS = ("gem_hh_gr", "af_treinst")


def _region_id(record):
    gm_code, gm_name, wk_code, wk_name, bu_code, bu_name = (
        record[name] or "" for name in STRING_FIELDS[:6]
    )
    return {
        "landsgrens": "nederland",
        "provincies": "nl.prov." + (record["provincien"] or "").lower(),
        "gemeente": "nl." + (gm_code if is_blank(gm_name) else gm_name),
        "wijk": (
            f"nl.{gm_name}.{wk_name}"
            if gm_name or wk_name
            else f"nl.{gm_code}.{wk_code}"
        ),
        "buurt": f"nl.{bu_code}.{bu_name}",
    }[record["dataset"]]


def rings_to_geojson(rings):
    """Convert shapefile rings to a GeoJSON Polygon or MultiPolygon in lon/lat."""
    if g.clean_shape(rings) is None:
        return None
    polygons = [[ring] for ring in rings if g.signed_area(ring) < 0]
    for hole in (ring for ring in rings if g.signed_area(ring) >= 0):
        enclosing = [
            polygon
            for polygon in polygons
            if all(g.is_inside(vertex, polygon[:1]) for vertex in hole)
        ]
        max(
            enclosing or polygons, key=lambda polygon: g.signed_area(polygon[0])
        ).append(hole)
    polygons = [g.shape_to_lon_lat(polygon) for polygon in polygons]
    if len(polygons) == 1:
        return {"type": "Polygon", "coordinates": polygons[0]}
    return {"type": "MultiPolygon", "coordinates": polygons}


def admin_regions_layer(tables):
    for r in tables.delivered_regions:
        if (r["dataset"], _region_id(r)) not in (
            ("gemeente", "nl."),
            ("buurt", "nl.."),
        ):
            identifiers = [
                r["archive_no"],
                r["ordinal"],
                _region_id(r),
                r[NAME_FIELDS[r["dataset"]]],
                LEVELS[r["dataset"]],
            ]
            yield *identifiers, *(
                r[name] for name in CODE_FIELDS.values()
            ), *g.describe_geometry(rings_to_geojson(r["rings"]))


def region_statistics_layer(tables):
    for r in tables.delivered_regions:
        if r["dataset"] in CODE_FIELDS and (r["dataset"], _region_id(r)) != (
            "buurt",
            "nl..",
        ):
            measures = [integer(r[name]) for name in INTEGER_FIELDS] + [
                number(r[name]) for name in DECIMAL_FIELDS
            ]
            yield r["archive_no"], r["ordinal"], _region_id(r), *(
                r[name] for name in STRING_FIELDS
            ), *measures


def census_map(tables):
    regions = {row[:2]: row for row in admin_regions_layer(tables)}
    codes = {
        (r["archive_no"], r["ordinal"]): r[CODE_FIELDS.get(r["dataset"])]
        for r in tables.delivered_regions
    }
    for (region_id, code), group in group_by(
        region_statistics_layer(tables), lambda r: (r[2], codes[r[:2]])
    ).items():
        stats = min(group, key=lambda row: (row[9] == "JA", -row[0], row[1]))
        if region := regions.get(stats[:2]):
            yield f"admr:{region_id}", code, *region[3:5], *stats[11:], *region[8:]


def shapefile_archive_audit(tables):
    for archive in tables.archives:
        if (shapefile := archive.shapefile) is None:
            yield archive.archive_no, False, *[None] * 12
            continue
        rings = [ring for record in shapefile.records for ring in record["rings"] or []]
        positions = [position for ring in rings for position in ring]
        n_shells = sum(g.signed_area(ring) < 0 for ring in rings)
        n_null = sum(record["rings"] is None for record in shapefile.records)
        counts = [
            len(shapefile.records),
            shapefile.n_deleted,
            n_null,
            n_shells,
            len(rings) - n_shells,
            len(positions),
        ]
        yield archive.archive_no, True, shapefile.encoding, ",".join(
            shapefile.fields
        ), *counts, *g.bounding_box(positions)


def region_edition_merge(tables):
    def index_regions(records, parse_residents):
        regions = {}
        for record in (
            record for record in records if record["dataset"] in CODE_FIELDS
        ):
            code = record[CODE_FIELDS[record["dataset"]]]
            name = record[NAME_FIELDS[record["dataset"]]]
            if not is_blank(code):
                value = None if is_blank(name) else name.strip(" "), parse_residents(
                    record["aant_inw"]
                )
                regions.setdefault((record["dataset"], code.strip(" ")), value)
        return regions

    old = index_regions(
        sorted(map(vars, tables.rows("region_shapes")), key=lambda r: r["record_no"]),
        lambda x: x,
    )
    new = index_regions(
        sorted(
            tables.delivered_regions, key=lambda r: (-r["archive_no"], r["ordinal"])
        ),
        integer,
    )
    for key in old.keys() | new.keys():
        (old_name, old_residents), (new_name, new_residents) = (
            edition.get(key, (None, None)) for edition in (old, new)
        )
        if key in old and key in new:
            action = "keep" if old[key] == new[key] else "update"
        else:
            action = "delete" if key in old else "insert"
        yield *key, action, old_name, new_name, old_residents, new_residents


def group_neighbourhoods_by_district(tables):
    return group_by(
        (nbhd for nbhd in tables.neighbourhoods if not is_blank(nbhd.wk_code)),
        lambda nbhd: nbhd.wk_code,
    )


def _bounding_box(rings):
    return g.bounding_box([position for ring in rings for position in ring])


def _boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def keys_inside(points, rings):
    """Return the keys of the points inside the polygon defined by `rings`."""
    west, south, east, north = _bounding_box(rings)
    candidates = (
        key
        for key, (x, y) in points.items()
        if west <= x <= east and south <= y <= north
    )
    return [key for key in candidates if g.is_inside(points[key], rings)]


def region_edition_crosswalk(tables):
    new_regions = [
        r
        for r in tables.delivered_regions
        if r["dataset"] == "buurt" and g.clean_shape(r["rings"])
    ]
    new_with_bbox = [(new, _bounding_box(new["rings"])) for new in new_regions]
    for old in tables.neighbourhoods:
        area, old_bbox = g.area_where([old.shape], all), _bounding_box(old.shape)
        for new in (
            new for new, bbox in new_with_bbox if _boxes_intersect(bbox, old_bbox)
        ):
            if (overlap := g.area_where([old.shape, new["rings"]], all)) > 1:
                residents = (
                    overlap / area * old.aant_inw
                    if old.aant_inw is not None and old.aant_inw >= 0
                    else None
                )
                identifiers = [
                    old.record_no,
                    new["archive_no"],
                    new["ordinal"],
                    old.bu_code,
                    new["bu_code"],
                ]
                yield *identifiers, overlap, overlap / area, residents


def unit_neighbourhoods(tables):
    pairs = [
        (unit, nbhd)
        for nbhd in tables.neighbourhoods
        for unit in keys_inside(tables.unit_points, nbhd.shape)
    ]
    matches = group_by(pairs, lambda pair: pair[0])
    for unit in tables.unit_points:
        regions = [
            (nbhd.record_no, nbhd.bu_code, nbhd.wk_code, nbhd.gm_code)
            for _, nbhd in matches[unit]
        ]
        yield unit, len(regions), *(regions[0] if regions else [None] * 4)


def postcode_neighbourhood_shares(tables):
    region_by_unit = {row[0]: row[2:4] for row in unit_neighbourhoods(tables)}
    addresses = group_by(
        tables.rows("addresses"), lambda address: address.identificatie
    )
    postcode_units = {
        (address.postcode[:4], unit.identificatie)
        for unit in tables.by_sql("unit_rows")
        for address in addresses[unit.hoofdadres]
        if unit.identificatie in region_by_unit and not is_blank(address.postcode)
    }
    for postcode, units in group_by(postcode_units, lambda pair: pair[0]).items():
        for region, n_units in Counter(
            region_by_unit[unit] for _, unit in units
        ).items():
            yield postcode, *region, n_units, n_units / len(units)


def neighbourhood_profile(tables):
    buildings = building_bbox_centres(tables)
    centres = {index: centre for index, (centre, _) in enumerate(buildings)}
    for nbhd in tables.neighbourhoods:
        boundary = g.shape_to_lon_lat(nbhd.shape)
        years = [buildings[index][1] for index in keys_inside(centres, boundary)]
        n_units = len(keys_inside(tables.unit_points, nbhd.shape))
        n_elms = len(keys_inside(tables.elm_points, boundary))
        elms_per_100_residents = (
            100 * n_elms / nbhd.aant_inw if (nbhd.aant_inw or 0) > 0 else None
        )
        mean_year = mean([year for year in years if year is not None])
        yield nbhd.record_no, nbhd.bu_code, n_units, len(
            years
        ), mean_year, n_elms, elms_per_100_residents


def road_length_by_neighbourhood(tables):
    lines = [(road, line) for road in tables.roads for line in road.lines or []]
    segments = [
        (road, segment, _bounding_box([segment]))
        for road, line in lines
        for segment in pairwise(line)
    ]
    for nbhd in tables.neighbourhoods:
        boundary = g.shape_to_lon_lat(nbhd.shape)
        nbhd_bbox = _bounding_box(boundary)
        total_length = 0.0
        numbered_road_length = 0.0
        for road, segment, bbox in segments:
            for part in (
                g.split_segment(segment, g.ring_segments(boundary))
                if _boxes_intersect(bbox, nbhd_bbox)
                else []
            ):
                if g.is_inside(g.between(*part, 0.5), boundary):
                    total_length += g.haversine_distance(*part)
                    numbered_road_length += g.haversine_distance(*part) * (
                        road.wegnummer is not None
                    )
        yield nbhd.record_no, nbhd.bu_code, total_length, numbered_road_length
