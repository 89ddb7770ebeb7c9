"""Reference implementations of standard geometry algorithms on lists of positions."""

import math
import re
from collections import defaultdict
from itertools import combinations, pairwise

TYPES = {
    name.upper(): name
    for name in (
        "Point",
        "LineString",
        "Polygon",
        "MultiPoint",
        "MultiLineString",
        "MultiPolygon",
        "GeometryCollection",
    )
}
DEPTHS = {
    "Point": 0,
    "LineString": 1,
    "MultiPoint": 1,
    "Polygon": 2,
    "MultiLineString": 2,
    "MultiPolygon": 3,
}
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:E[+-]?[0-9]+)?"


def finite(number):
    return number if number is not None and math.isfinite(number) else None


def is_position(position):
    return (
        position is not None
        and len(position) >= 2
        and None not in map(finite, position[:2])
    )


def clean_shape(rings):
    """Return the rings without Z coordinates, or None if the shape is missing or malformed."""
    if rings and all(ring and all(map(is_position, ring)) for ring in rings):
        return [[tuple(position[:2]) for position in ring] for ring in rings]
    return None


def to_lon_lat(position):
    u = (position[0] - 155000) / 1e5
    v = (position[1] - 463000) / 1e5
    east = (
        5260.52916 * u
        + 105.94684 * u * v
        + 2.45656 * u * v**2
        - 0.81885 * u**3
        + 0.05594 * u * v**3
        - 0.05607 * u**3 * v
        + 0.01199 * v
        - 0.00256 * u**3 * v**2
        + 0.00128 * u * v**4
        + 0.00022 * v**2
        - 0.00022 * u**2
        + 0.00026 * u**5
    )
    north = (
        3235.65389 * v
        - 32.58297 * u**2
        - 0.24750 * v**2
        - 0.84978 * u**2 * v
        - 0.06550 * v**3
        - 0.01709 * u**2 * v**2
        - 0.00738 * u
        + 0.00530 * u**4
        - 0.00039 * u**2 * v**3
        + 0.00033 * u**4 * v
        - 0.00012 * u * v
    )
    return 5.38720621 + east / 3600, 52.15517440 + north / 3600


def to_grid(position):
    """Convert longitude and latitude to grid coordinates by iteratively inverting `to_lon_lat`."""
    x, y = 155000.0, 463000.0
    for _ in range(12):
        lon, lat = to_lon_lat((x, y))
        x = x + (position[0] - lon) * 68000
        y = y + (position[1] - lat) * 111260
    return x, y


def shape_to_lon_lat(rings):
    return [[to_lon_lat(position) for position in ring] for ring in rings]


def haversine_distance(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a[:2], *b[:2]))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371000 * math.asin(min(1.0, math.sqrt(haversine)))


def haversine_length(lines):
    return sum(haversine_distance(a, b) for line in lines for a, b in pairwise(line))


def ring_segments(rings):
    return [(a, b) for ring in rings for a, b in pairwise([*ring, ring[0]])]


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def signed_area(ring):
    return sum(turn(ring[0], a, b) for a, b in pairwise(ring)) / 2


def perimeter(rings):
    return sum(math.dist(a, b) for a, b in ring_segments(rings))


def between(a, b, fraction):
    return a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1])


def distance_to_segment(point, a, b):
    fraction = sum((point[i] - a[i]) * (b[i] - a[i]) for i in (0, 1)) / (
        math.dist(a, b) ** 2 or 1
    )
    return math.dist(point, between(a, b, min(1, max(0, fraction))))


def segments_cross(first, second):
    (a, b), (c, d) = first, second
    return turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0


def is_inside(point, rings):
    (x, y), inside = point, False
    for a, b in ring_segments(rings):
        if min(a[1], b[1]) <= y <= max(a[1], b[1]):
            if turn(a, b, point) == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]):
                return True
            if (a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) / (b[1] - a[1]) * (
                b[0] - a[0]
            ):
                inside = not inside
    return inside


def split_segment(segment, other_segments):
    """Split a segment at its intersections with other segments."""
    a, b = segment
    fractions = {0.0, 1.0}
    for c, d in other_segments:
        if turn(a, b, c) * turn(a, b, d) <= 0 and turn(c, d, a) * turn(c, d, b) < 0:
            fractions.add(turn(c, d, a) / (turn(c, d, a) - turn(c, d, b)))
    return list(pairwise(between(a, b, fraction) for fraction in sorted(fractions)))


def area_where(shapes, predicate):
    """Sum over vertical slabs the area where `predicate`, given one containment flag per shape, is true."""
    segments = [
        (*sorted(segment), index)
        for index, rings in enumerate(shapes)
        for segment in ring_segments(rings)
    ]
    slab_bounds = {endpoint[0] for segment in segments for endpoint in segment[:2]}
    slab_bounds |= {
        split_segment(s[:2], [t[:2]])[0][1][0]
        for s, t in combinations(segments, 2)
        if segments_cross(s[:2], t[:2])
    }
    area = 0.0
    for left, right in pairwise(sorted(slab_bounds)):
        x, inside = (left + right) / 2, [False] * len(shapes)
        crossings = sorted(
            (between(a, b, (x - a[0]) / (b[0] - a[0]))[1], n)
            for a, b, n in segments
            if a[0] <= x < b[0]
        )
        for (low, index), (high, _) in pairwise(crossings):
            inside[index] = not inside[index]
            area += (right - left) * (high - low) * predicate(inside)
    return area


def union_perimeter(shapes):
    """Return the perimeter of the union by summing the subsegments that have its interior on exactly one side."""
    segments = {
        tuple(sorted(segment))
        for rings in shapes
        for segment in ring_segments(rings)
        if segment[0] != segment[1]
    }
    boundary_lengths = {}
    for a, b in (
        subsegment
        for segment in segments
        for subsegment in split_segment(segment, segments)
    ):
        if (length := math.dist(a, b)) > 1e-6:
            (x, y), dx, dy = (
                between(a, b, 0.5),
                (a[1] - b[1]) / length * 1e-5,
                (b[0] - a[0]) / length * 1e-5,
            )
            side_inside = [
                any(
                    is_inside((x + sign * dx, y + sign * dy), rings) for rings in shapes
                )
                for sign in (1, -1)
            ]
            boundary_lengths[round(x, 4), round(y, 4)] = length * (
                side_inside[0] != side_inside[1]
            )
    return sum(boundary_lengths.values())


def convex_hull(points):
    def build_half_hull(sorted_points):
        chain = []
        for point in sorted_points:
            while len(chain) > 1 and turn(chain[-2], chain[-1], point) <= 0:
                chain.pop()
            chain.append(point)
        return chain[:-1]

    sorted_points = sorted(points)
    return (
        build_half_hull(sorted_points) + build_half_hull(sorted_points[::-1])
        or sorted_points
    )


def douglas_peucker_count(ring, tolerance):
    if len(ring) < 3:
        return len(ring)
    max_distance, index = max(
        (distance_to_segment(p, ring[0], ring[-1]), i)
        for i, p in enumerate(ring[1:-1], 1)
    )
    if max_distance <= tolerance:
        return 2
    return (
        douglas_peucker_count(ring[: index + 1], tolerance)
        + douglas_peucker_count(ring[index:], tolerance)
        - 1
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        if node not in component_by_node:
            members, frontier = {node}, {node}
            while frontier:
                frontier = (
                    set().union(*(neighbours[member] for member in frontier)) - members
                )
                members |= frontier
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def read_wkt(text):
    """Parse WKT into a GeoJSON object, or return None if it is malformed."""
    body = re.sub(r"^\s*SRID\s*=\s*\d+\s*;", "", (text or "").upper())
    tokens = re.findall(r"[(),]|[^\s(),]+", body)[::-1]

    def consume(expected):
        if tokens.pop() != expected:
            raise ValueError(expected)

    def parse_list(parse_item):
        consume("(")
        items = [parse_item()]
        while tokens[-1] == ",":
            consume(",")
            items.append(parse_item())
        consume(")")
        return items

    def parse_position():
        coordinates = []
        while re.fullmatch(NUMBER, tokens[-1]):
            coordinates.append(float(tokens.pop()))
        if len(coordinates) not in (2, 3) or not is_position(coordinates):
            raise ValueError(coordinates)
        return coordinates

    def parse_point():
        (position,) = parse_list(parse_position)
        return position

    def parse_coordinates(depth):
        return (
            parse_list(lambda: parse_coordinates(depth - 1))
            if depth
            else parse_position()
        )

    def parse_geometry():
        geom_type = TYPES[tokens.pop()]
        key = "geometries" if geom_type == "GeometryCollection" else "coordinates"
        if tokens[-1] == "Z":
            consume("Z")
        if tokens[-1] == "EMPTY":
            consume("EMPTY")
            return {"type": geom_type, key: []}
        parsers = {
            "GeometryCollection": lambda: parse_list(parse_geometry),
            "MultiPoint": lambda: parse_list(
                lambda: parse_point() if tokens[-1] == "(" else parse_position()
            ),
            "Point": parse_point,
        }
        return {
            "type": geom_type,
            key: (
                parsers[geom_type]()
                if geom_type in parsers
                else parse_coordinates(DEPTHS[geom_type])
            ),
        }

    try:
        result = parse_geometry()
    except (ValueError, KeyError, IndexError):
        return None
    return None if tokens else result


def extract_geometries(geometry, geom_type):
    """Recursively collect the coordinates of all non-empty single-part geometries of the given type."""
    if geometry["type"] == "GeometryCollection":
        return [
            part
            for child in geometry["geometries"]
            for part in extract_geometries(child, geom_type)
        ]
    parts = {
        geom_type: [geometry["coordinates"]],
        "Multi" + geom_type: geometry["coordinates"],
    }.get(geometry["type"], [])
    return [part for part in parts if part]


def extract_positions(geometry):
    rings = [
        ring for polygon in extract_geometries(geometry, "Polygon") for ring in polygon
    ]
    return extract_geometries(geometry, "Point") + [
        p for line in extract_geometries(geometry, "LineString") + rings for p in line
    ]


def bounding_box(positions):
    xs, ys = ([position[axis] for position in positions] for axis in (0, 1))
    return [
        aggregate(values, default=None)
        for aggregate in (min, max)
        for values in (xs, ys)
    ]


def describe_geometry(geometry):
    """Return a layer's geometry column values: type, position count, bounding box and the geometry itself."""
    if geometry is None:
        return [None] * 7
    positions = extract_positions(geometry)
    return [geometry["type"], len(positions), *bounding_box(positions), geometry]
