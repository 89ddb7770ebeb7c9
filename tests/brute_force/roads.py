"""Expected rows for the jobs on roads."""

import math
from collections import Counter
from itertools import pairwise

from tests.brute_force import geometry as g
from tests.brute_force.tables import is_blank, group_by


def road_segment_layer(tables):
    for road in tables.roads:
        geometry = (
            None
            if road.lines is None
            else {"type": "MultiLineString", "coordinates": road.lines}
        )
        if road.lines and len(road.lines) == 1:
            geometry = {"type": "LineString", "coordinates": road.lines[0]}
        identifiers = [road.wvk_id, road.stt_naam]
        km_range = [g.finite(road.beginkm), g.finite(road.eindkm)]
        attributes = [
            road.rijrichtng,
            road.wegnummer,
            road.wegdeelltr,
            road.hecto_lttr,
            road.baansubsrt,
        ]
        yield [
            *identifiers,
            *identifiers,
            road.gme_id,
            *km_range,
            *attributes,
            *g.describe_geometry(geometry),
        ]


def _sides(road):
    return [segment for line in road.lines or [] for segment in pairwise(line)]


def road_hectometre_points(tables):
    for road in tables.roads:
        length = g.haversine_length(road.lines or [])
        if (
            None in (road.wegnummer, g.finite(road.beginkm), g.finite(road.eindkm))
            or not length
        ):
            continue
        start_m, end_m = round(road.beginkm * 1000), round(road.eindkm * 1000)
        for marker in (
            metre
            for metre in range(min(start_m, end_m), max(start_m, end_m))
            if metre % 100 == 0
        ):
            remaining_distance = (marker - start_m) / (end_m - start_m) * length
            for segment in _sides(road):
                if remaining_distance <= g.haversine_distance(*segment) + 1e-9:
                    fraction = remaining_distance / (
                        g.haversine_distance(*segment) or 1
                    )
                    yield road.wvk_id, marker, road.wegnummer, *g.between(
                        *segment, fraction
                    )
                    break
                remaining_distance -= g.haversine_distance(*segment)


def nearest_road(tables):
    segments = [
        (road, segment, sorted(end[1] for end in segment))
        for road in tables.roads
        for segment in _sides(road)
    ]
    for unit, point in tables.unit_points.items():
        lon, lat = g.to_lon_lat(point)
        lon_scale = 111195 * math.cos(math.radians(lat))
        distances = [
            (
                g.distance_to_segment(
                    (0, 0),
                    *(
                        ((end[0] - lon) * lon_scale, (end[1] - lat) * 111195)
                        for end in segment
                    ),
                ),
                road,
            )
            for road, segment, (south, north) in segments
            if south - 0.001 <= lat <= north + 0.001
        ]
        min_distance = min((distance for distance, _ in distances), default=math.inf)
        if min_distance > 100:
            yield unit, None, None, None
        else:
            road = next(
                road for distance, road in distances if distance <= min_distance + 0.001
            )
            yield unit, road.wvk_id, road.stt_naam, min_distance


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def road_street_match(tables):
    def normalize(name):
        return (name or "").strip(" ").lower()

    named_roads = [
        road
        for road in tables.roads
        if not is_blank(road.wpsnaam) and not is_blank(road.stt_naam)
    ]
    towns = {
        (town.identificatie, normalize(town.woonplaatsnaam))
        for town in tables.rows("towns")
    }
    for (town, name), n_segments in Counter(
        (normalize(r.wpsnaam), normalize(r.stt_naam)) for r in named_roads
    ).items():
        candidates = [
            (
                edit_distance(name, normalize(street.openbareruimtenaam)),
                street.identificatie,
            )
            for street in tables.rows("streets")
            if (street.gerelateerdewoonplaats, town) in towns
            and not is_blank(street.openbareruimtenaam)
        ]
        n_edits, street = min(
            (candidate for candidate in candidates if candidate[0] <= 2),
            default=(None, None),
        )
        yield town, name, n_segments, street, n_edits


def road_network_components(tables):
    endpoints = [
        (road.wvk_id, line[i][:2])
        for road in tables.roads
        for line in road.lines or []
        for i in (0, -1)
    ]
    edges = [
        (junction[0][0], road)
        for junction in group_by(endpoints, lambda e: e[1]).values()
        for road, _ in junction
    ]
    components = g.components([road.wvk_id for road in tables.roads], edges)
    return [
        (road, min(component), len(component)) for road, component in components.items()
    ]


def street_chains(tables):
    """Return the road segments of each street chain, keyed by chain ID."""
    roads = {
        road.wvk_id: road
        for road in tables.roads
        if len(road.lines or []) == 1 and not is_blank(road.stt_naam)
    }
    endpoints = [
        (road.wvk_id, road.stt_naam, road.lines[0][i][:2])
        for road in roads.values()
        for i in (0, -1)
    ]
    edges = [
        (pair[0][0], pair[1][0])
        for pair in group_by(endpoints, lambda e: e[1:]).values()
        if len(pair) == 2
    ]
    return {
        min(chain): [roads[road_id] for road_id in chain]
        for chain in g.components(roads, edges).values()
    }


def garage_road_reach(tables):
    roads_with_lines = (road for road in tables.roads if road.lines)
    edges = [
        (r.wvk_id, r.lines[0][0][:2], r.lines[-1][-1][:2], g.haversine_length(r.lines))
        for r in roads_with_lines
    ]
    adjacency = group_by(
        [e for _, a, b, length in edges for e in ((a, b, length), (b, a, length))],
        lambda e: e[0],
    )
    reachable = []
    for garage, point in tables.garages.items():
        snap_distance, start = min(
            ((g.haversine_distance(point, node), node) for node in adjacency),
            default=(999, None),
        )
        distances, queue = ({start: 0.0}, [start]) if snap_distance <= 200 else ({}, [])
        while queue:
            for src, dst, length in adjacency[queue.pop(0)]:
                if distances[src] + length < distances.get(
                    dst, math.nextafter(1000, math.inf)
                ):
                    distances[dst] = distances[src] + length
                    queue.append(dst)
        reachable += [
            (road, distances[end], garage)
            for road, a, b, _ in edges
            for end in (a, b)
            if end in distances
        ]
    nearest = map(min, group_by(reachable, lambda row: row[0]).values())
    return [(road, garage, distance) for road, distance, garage in nearest]
