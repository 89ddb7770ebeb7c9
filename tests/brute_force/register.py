"""Expected rows for the jobs on buildings and addresses."""

import math
import re
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

from tests.brute_force import geometry as g
from tests.brute_force.tables import is_blank, group_by, mean, nulls_last


def _describe_polygon(rings):
    shape = g.clean_shape(rings)
    return g.describe_geometry(
        shape and {"type": "Polygon", "coordinates": g.shape_to_lon_lat(shape)}
    )


def _deduplicate(rows, n_sort_columns):
    groups = group_by(rows, lambda row: row[0]).values()
    return [
        min(group, key=lambda row: nulls_last(row[:n_sort_columns])) for group in groups
    ]


def known_year(year):
    return None if year in (1005, 9999) else year


@cache
def _deduplicate_buildings(tables):
    rows = tables.rows("buildings")
    return _deduplicate(
        [
            [
                b.identificatie,
                b.pandstatus,
                b.bouwjaar,
                *_describe_polygon(b.geovlak),
                b.geovlak,
            ]
            for b in rows
        ],
        9,
    )


def deduplicated_footprints(tables):
    return {row[0]: g.clean_shape(row[-1]) for row in _deduplicate_buildings(tables)}


def building_layer(tables):
    return [row[:-1] for row in _deduplicate_buildings(tables)]


def building_bbox_centres(tables):
    """Return each footprint's bounding box centre and construction year (None if unknown)."""
    rows_with_geometry = (row for row in building_layer(tables) if row[3])
    return [
        (((row[5] + row[7]) / 2, (row[6] + row[8]) / 2), known_year(row[2]))
        for row in rows_with_geometry
    ]


def _site_layer(tables, objecttype):
    addresses = group_by(
        tables.by_sql("full_addresses"), lambda address: address.hoofdadres
    )
    joined = [
        [
            site.identificatie,
            site.status,
            *list(vars(address).values())[1:],
            *_describe_polygon(site.geovlak),
        ]
        for site in tables.rows("address_objects")
        if site.objecttype == objecttype
        for address in addresses[site.hoofdadres]
    ]
    return _deduplicate(joined, 15)


def berth_layer(tables):
    return _site_layer(tables, "ligplaats")


def pitch_layer(tables):
    return _site_layer(tables, "standplaats")


def register_import_run(tables):
    geometries_by_layer = {
        "bag.ligplaats": [row[-1] for row in berth_layer(tables)],
        "bag.standplaats": [row[-1] for row in pitch_layer(tables)],
        "bag.pand": [row[-1] for row in building_layer(tables)],
        "bag.vbo": [unit.lon for unit in tables.by_sql("address_unit_layer")],
    }
    for layer in ("bag.pc4", "bag.pc5", "bag.pc6"):
        geometries_by_layer[layer] = [
            row.lon
            for row in tables.by_sql("postcode_centroid_layers")
            if row.layer == layer
        ]
    for layer, geometries in geometries_by_layer.items():
        spec = tables.specs.get(layer, tables.base_spec)
        yield layer, spec.get("title"), spec.get("category"), spec.get("licence"), len(
            geometries
        ), geometries.count(None)


def points_by_postcode(tables):
    addresses = group_by(
        tables.rows("addresses"), lambda address: address.identificatie
    )
    pairs = [
        (address.postcode, (unit.x, unit.y))
        for unit in tables.by_sql("unit_rows")
        for address in addresses[unit.hoofdadres]
        if unit.x is not None and address.postcode is not None
    ]
    return {
        postcode: [point for _, point in group]
        for postcode, group in group_by(pairs, lambda p: p[0]).items()
    }


def sorted_multipoints(tables):
    for postcode, points in points_by_postcode(tables).items():
        positions = sorted(map(g.to_lon_lat, points))
        multipoint = {"type": "MultiPoint", "coordinates": positions}
        yield postcode, len(points), len(set(points)), *g.bounding_box(
            positions
        ), multipoint


def postcode_hulls(tables):
    points = {
        postcode: group
        for postcode, group in points_by_postcode(tables).items()
        if not is_blank(postcode)
    }
    for pc5, postcodes in group_by(points, lambda postcode: postcode[:5]).items():
        distinct_points = {
            point for postcode in postcodes for point in points[postcode]
        }
        hull = g.convex_hull(distinct_points)
        boundary = [g.to_lon_lat(vertex) for vertex in hull]
        degenerate_hulls = {1: ("Point", boundary[0]), 2: ("LineString", boundary)}
        kind, coords = degenerate_hulls.get(
            len(hull), ("Polygon", [boundary + boundary[:1]])
        )
        area = g.signed_area(hull)
        yield pc5, len(distinct_points), area * (area >= 0.01), g.perimeter([hull]), {
            "type": kind,
            "coordinates": coords,
        }


def address_geocoding(tables):
    located_units = (
        unit for unit in tables.by_sql("address_unit_layer") if unit.lon is not None
    )
    units_by_address = group_by(located_units, lambda unit: unit.postcode_huisnummer)
    centroids = {
        (c.layer, c.id): c
        for c in tables.by_sql("postcode_centroid_layers")
        if c.lon is not None
    }
    for query in tables.csv("address_csv"):
        postcode, house_no = (
            re.sub("[^A-Za-z0-9]", "", query[field] or "")
            for field in ("postcode", "huisnummer")
        )
        best_match = ["none", None, 0, None, None]
        for level, prefix in (("pc4", postcode[:4]), ("pc6", postcode)):
            if postcode and (
                centroid := centroids.get((f"bag.{level}", prefix.upper()))
            ):
                best_match = [level, None, 0, centroid.lon, centroid.lat]
        if postcode and (candidates := units_by_address[(postcode + house_no).lower()]):
            unit = min(candidates, key=lambda candidate: candidate.id)
            best_match = ["address", unit.id, len(candidates), unit.lon, unit.lat]
        yield query["record_no"], query["ref"], *best_match


def find_geometry_errors(rings):
    shape = g.clean_shape(rings)
    if shape is None:
        return ["missing"]
    checks = {
        "unclosed": any(ring[0] != ring[-1] for ring in shape),
        "collapsed": any(len(set(ring)) < 3 for ring in shape),
        "repeated_point": any(a == b for ring in shape for a, b in pairwise(ring)),
        "crossing": any(
            g.segments_cross(*pair) for pair in combinations(g.ring_segments(shape), 2)
        ),
    }
    return [error for error, has_error in checks.items() if has_error]


def footprint_validity(tables):
    error_counts = Counter(
        (b.identificatie, error)
        for b in tables.rows("buildings")
        for error in find_geometry_errors(b.geovlak)
    )
    return [(*key, n_rows) for key, n_rows in error_counts.items()]


def building_footprint_metrics(tables):
    for building, shape in deduplicated_footprints(tables).items():
        if shape:
            triangles = []
            for ring_index, ring in enumerate(shape):
                sign = (-1 if ring_index else 1) * (
                    (g.signed_area(ring) > 0) - (g.signed_area(ring) < 0)
                )
                triangles += [
                    (sign * g.turn(ring[0], a, b) / 2, (ring[0], a, b))
                    for a, b in pairwise(ring)
                ]
            area, centroid = sum(weight for weight, _ in triangles), (None, None)
            if area >= 0.01:
                moments = [
                    sum(
                        weight * p[axis] / 3
                        for weight, vertices in triangles
                        for p in vertices
                    )
                    for axis in (0, 1)
                ]
                centroid = g.to_lon_lat([moment / area for moment in moments])
            yield building, area * (area >= 0.01), g.perimeter(shape), len(
                shape
            ) - 1, *centroid


def building_age_tiles(tables):
    for zoom in range(8, 19):
        projected = [
            (
                (lon + 180) / 360,
                (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2,
                year,
                2**zoom,
            )
            for (lon, lat), year in building_bbox_centres(tables)
        ]
        for tile, group in group_by(
            projected, lambda b: (math.floor(b[0] * b[3]), math.floor(b[1] * b[3]))
        ).items():
            years = [building[2] for building in group if building[2] is not None]
            yield zoom, *tile, len(group), len(years), min(years, default=None), max(
                years, default=None
            ), mean(years)


def _all_footprints(tables):
    shapes = (
        (b.identificatie, g.clean_shape(b.geovlak)) for b in tables.rows("buildings")
    )
    by_building = group_by((pair for pair in shapes if pair[1]), lambda pair: pair[0])
    return {
        building: [shape for _, shape in pairs]
        for building, pairs in by_building.items()
    }


def units_outside_buildings(tables):
    footprints = _all_footprints(tables)
    links = group_by(tables.rows("unit_buildings"), lambda link: link.identificatie)
    for unit, point in tables.unit_points.items():
        buildings = {link.gerelateerdpand for link in links[unit]} & footprints.keys()
        distances = [
            (
                0
                if g.is_inside(point, shape)
                else min(
                    g.distance_to_segment(point, *segment)
                    for segment in g.ring_segments(shape)
                )
            )
            for building in buildings
            for shape in footprints[building]
        ]
        if distances and min(distances) > 0.1:
            yield unit, len(buildings), min(distances)


def building_blocks(tables):
    building_vertices = {
        (building, vertex)
        for building, shapes in _all_footprints(tables).items()
        for shape in shapes
        for ring in shape
        for vertex in ring
    }
    vertex_groups = group_by(building_vertices, lambda pair: pair[1]).values()
    adjacent_pairs = {
        (a, b) for group in vertex_groups for a, _ in group for b, _ in group if a != b
    }
    n_neighbours = Counter(a for a, _ in adjacent_pairs)
    blocks = g.components(
        {building for building, _ in building_vertices}, adjacent_pairs
    )
    return [
        (building, min(block), len(block), n_neighbours[building])
        for building, block in blocks.items()
    ]
