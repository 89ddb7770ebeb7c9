"""Property checks for jobs that have more than one correct output."""

import json
import math
from collections import Counter
from itertools import combinations, pairwise

import pytest

from mapstrata.plans import (
    addresses,
    buildings,
    footprints,
    postcodes,
    publishing,
    region_borders,
    road_network,
)
from mapstrata.sinks.layers import read_layer
from tests.awkward import box, write_tables
from tests.brute_force import catalog, regions, register, roads
from tests.brute_force import geometry as g
from tests.brute_force.tables import group_by
from tests.compare import assert_rows, is_close, collect_rows
from tests.vector_tile_reader import read_tile


def polygons_in_grid(geojson):
    polygons = g.extract_geometries(json.loads(geojson), "Polygon")
    return [
        [[tuple(round(v, 6) for v in g.to_grid(p)) for p in ring] for ring in polygon]
        for polygon in polygons
    ]


def assert_valid_polygons(polygons):
    """Assert that rings are closed, simple and correctly oriented, holes lie in their shell, and no edges cross."""
    for shell, *holes in polygons:
        assert g.signed_area(shell) > 0
        for hole in holes:
            assert g.signed_area(hole) < 0
            assert g.is_inside(g.between(*hole[:2], 0.5), [shell])
    rings = [ring for polygon in polygons for ring in polygon]
    for ring in rings:
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
    assert not any(
        g.segments_cross(*pair) for pair in combinations(g.ring_segments(rings), 2)
    )


def test_dissolved_districts_match_union_of_members(spark, tables):
    districts = collect_rows(region_borders.region_dissolve(spark, tables.folder))
    members = regions.group_neighbourhoods_by_district(tables)
    assert sorted(district.wk_code for district in districts) == sorted(members)
    for district in districts:
        shapes, polygons = [
            member.shape for member in members[district.wk_code]
        ], polygons_in_grid(district.geojson)
        assert district.n_records == len(shapes)
        assert district.area_m2 == pytest.approx(g.area_where(shapes, any), rel=1e-7)
        assert district.perimeter_m == pytest.approx(
            g.union_perimeter(shapes), rel=1e-7
        )
        assert sum(
            g.signed_area(ring) for polygon in polygons for ring in polygon
        ) == pytest.approx(district.area_m2)
        assert_valid_polygons(polygons)


def test_repaired_footprints_are_valid_and_preserve_area(spark, tables):
    repaired = collect_rows(footprints.footprint_repair(spark, tables.folder))
    originals = register.deduplicated_footprints(tables)
    assert sorted(building.id for building in repaired) == sorted(originals)
    for building in repaired:
        shape = originals[building.id]
        errors = register.find_geometry_errors(shape)
        area = g.area_where([shape], all) if shape else 0
        assert building.faults == ",".join(errors)
        if area < 0.01:
            assert (building.outcome, building.geojson) == (
                "no_area" if shape else "missing",
                None,
            )
        else:
            assert building.outcome == "repaired" or (building.outcome, errors) == (
                "sound",
                [],
            )
            assert building.area_m2 == pytest.approx(area)
            assert_valid_polygons(polygons_in_grid(building.geojson))


def test_footprint_is_marked_repaired_if_any_edge_changes(spark, tmp_path):
    shell = box(0, 0, 10, 10)
    spiked = [shell[0], [shell[0][0] - 5, shell[0][1] - 5], *shell]
    shapes = [
        [shell, box(2, 2, 3, 3)],
        [shell, box(20, 0, 3, 3)],
        [spiked],
        [box(2, 2, 3, 3), shell],
    ]
    folder = write_tables(
        tmp_path,
        buildings=[{"identificatie": n, "geovlak": s} for n, s in enumerate(shapes)],
    )
    outcomes = footprints.footprint_repair(spark, folder).select("id", "outcome")
    assert_rows(outcomes, enumerate(["sound", "repaired", "repaired", "repaired"]))


def test_shared_borders_are_simplified_consistently(spark, tables):
    shapes = {
        r.record_no: shape
        for r in tables.rows("region_shapes")
        if (shape := g.clean_shape(r.rings))
    }
    rings = {
        (record, ring_no): ring
        for record, shape in shapes.items()
        for ring_no, ring in enumerate(shape, 1)
    }
    edges = {
        edge
        for ring in rings.values()
        for a, b in pairwise(ring)
        if a != b
        for edge in ((a, b), (b, a))
    }
    anchors = {p for p, degree in Counter(a for a, _ in edges).items() if degree >= 3}
    anchors |= {ring[end] for ring in rings.values() for end in (0, -1)}
    report = collect_rows(
        region_borders.region_simplify_shared_borders(spark, tables.folder)
    )
    assert sorted((row.record_no, row.ring_no) for row in report) == sorted(rings)
    retained_vertices = {
        rings[row.record_no, row.ring_no][i - 1] for row in report for i in row.kept
    }
    baseline_count = 0
    for row in report:
        ring = rings[row.record_no, row.ring_no]
        assert row.kept == [
            i for i, vertex in enumerate(ring, 1) if vertex in retained_vertices
        ]
        assert len(retained_vertices.intersection(ring)) >= min(3, len(set(ring)))
        errors = [
            g.distance_to_segment(p, ring[a - 1], ring[b - 1])
            for a, b in pairwise(row.kept)
            for p in ring[a:b]
        ]
        assert (
            row.max_error_m == pytest.approx(max(errors, default=0), abs=1e-8)
            and row.max_error_m <= 10
        )
        arcs = pairwise(i for i, vertex in enumerate(ring) if vertex in anchors)
        baseline_count += max(
            4,
            1 + sum(g.douglas_peucker_count(ring[a : b + 1], 10) - 1 for a, b in arcs),
        )
    assert (
        anchors <= retained_vertices
        and sum(row.n_after for row in report) <= 1.1 * baseline_count
    )


def test_simplified_rings_stay_within_tolerance(spark, tables, store):
    shapes = {
        r.record_no: shape
        for r in tables.rows("region_shapes")
        if (shape := g.clean_shape(r.rings))
    }
    rings = {
        (record, ring_no): ring
        for record, shape in shapes.items()
        for ring_no, ring in enumerate(shape, 1)
    }
    report = collect_rows(region_borders.region_simplify(spark, tables.folder, store))
    assert sorted((row.record_no, row.ring_no) for row in report) == sorted(rings)
    for row in report:
        ring = rings[row.record_no, row.ring_no]
        errors = [
            g.distance_to_segment(p, ring[a - 1], ring[b - 1])
            for a, b in pairwise(row.kept)
            for p in ring[a : b - 1]
        ]
        assert row.kept == sorted({1, *row.kept, len(ring)})
        assert (row.n_before, row.n_after) == (
            len(ring),
            len(row.kept),
        ) and row.n_after >= min(4, len(ring))
        assert (
            row.max_error_m == pytest.approx(max(errors, default=0), abs=1e-8)
            and row.max_error_m <= 10
        )
    baseline_count = sum(
        max(4, g.douglas_peucker_count(ring, 10)) for ring in rings.values()
    )
    assert sum(row.n_after for row in report) <= 1.02 * baseline_count
    stored = {
        region.record_no: region.geometry["n_points"]
        for region in collect_rows(read_layer(store, "admr.overview"))
    }
    assert stored == {
        n: sum(r.n_after for r in rows)
        for n, rows in group_by(report, lambda r: r.record_no).items()
    }


def test_postcode_multipoint_contains_all_points_in_any_order(spark, tables):
    actual = sorted(
        collect_rows(postcodes.postcode_multipoints(spark, tables.folder)),
        key=lambda row: row.postcode,
    )
    for row in actual:
        row.geojson = json.loads(row.geojson)
        row.geojson["coordinates"].sort()
    assert is_close(
        [list(vars(row).values()) for row in actual],
        sorted(register.sorted_multipoints(tables)),
    )


def test_merged_lines_traverse_each_edge_once(spark, tables):
    merged = collect_rows(road_network.road_line_merge(spark, tables.folder))
    chains = roads.street_chains(tables)
    assert sorted(chain.chain_id for chain in merged) == sorted(chains)
    for chain in merged:
        lines, line = [road.lines[0] for road in chains[chain.chain_id]], json.loads(
            chain.geojson
        )
        assert (chain.straatnaam, chain.n_segments) == (
            chains[chain.chain_id][0].stt_naam,
            len(lines),
        )
        assert chain.length_m == pytest.approx(g.haversine_length(lines))
        edge_counts = Counter(map(frozenset, pairwise(map(tuple, line["coordinates"]))))
        assert line["type"] == "LineString"
        assert edge_counts == Counter(
            frozenset(edge) for member in lines for edge in pairwise(member)
        )


def published_objects(tables):
    """Return (attributes, geometry) by (layer, id). Null attributes are dropped for buildings but kept for roads."""
    return {
        ("bag.pand", data["id"]): (
            {name: value for name, value in data.items() if value is not None},
            geometry,
        )
        for data, geometry in catalog.building_attributes(tables)
    } | {
        ("nwb", data["wegvak_id"]): (data, geometry)
        for data, geometry in catalog.road_attributes(tables)
    }


def test_geojson_export_writes_each_object_once_in_bounded_batches(
    spark, tables, store
):
    exported = collect_rows(
        publishing.geojson_batch_export(spark, tables.folder, store, batch_size=7)
    )
    expected = published_objects(tables)
    assert sorted((row.layer, row.id) for row in exported) == sorted(expected)
    for batch in group_by(exported, lambda row: row.batch).values():
        assert len(batch) <= 7 and len({row.layer for row in batch}) == 1
    for row in exported:
        data, geometry = expected[row.layer, row.id]
        title = {"title": data["straatnaam"]} if row.layer == "nwb" else {}
        properties = {"id": row.id, **title, "data": data}
        assert is_close(
            row.feature,
            {"type": "Feature", "properties": properties, "geometry": geometry},
        )
        assert [row.data_keys, row.geom_type, row.n_points] == [
            ",".join(sorted(data)),
            *g.describe_geometry(geometry)[:2],
        ]


def test_linked_data_export_includes_context_type_and_attributes(spark, tables, store):
    exported = collect_rows(
        publishing.linked_data_export(
            spark, tables.folder, store, "https://maps.example/", "town"
        )
    )
    expected = published_objects(tables)
    specs = tables.specs
    contexts = {
        "bag.pand": specs.get("bag.pand", {}).get("context", {}),
        "nwb": {"@vocab": "https://maps.example/town/layers/nwb/fields/"},
    }
    assert sorted((row.layer, row.id) for row in exported) == sorted(expected)
    for row in exported:
        (data, _), context = expected[row.layer, row.id], contexts[row.layer]
        assert (row.ld_id, row.ld_type) == (
            f"{row.layer}:{row.id}",
            specs.get(row.layer, {}).get("rdf_type"),
        )
        assert (row.vocab, row.n_terms, row.n_attributes) == (
            context.get("@vocab"),
            len(context),
            len(data),
        )
        assert is_close(
            row.document,
            {"@context": context, "@id": row.ld_id, "@type": row.ld_type, **data},
        )


def test_floor_area_quantiles_have_at_most_one_percent_rank_error(spark, tables):
    valid = [
        row
        for row in tables.by_sql("unit_rows")
        if row.oppervlakte not in (None, 1, 999999)
    ]
    units = {
        u: min(r.oppervlakte for r in rows)
        for u, rows in group_by(valid, lambda r: r.identificatie).items()
    }
    unit_usages = {
        (u.gebruiksdoel, u.identificatie)
        for u in tables.rows("unit_usages")
        if u.gebruiksdoel is not None
    }
    usages = group_by(
        (pair for pair in unit_usages if pair[1] in units), lambda pair: pair[0]
    )
    actual = collect_rows(addresses.floor_area_quantiles(spark, tables.folder))
    assert sorted((row.gebruiksdoel, row.percent) for row in actual) == [
        (u, p) for u in sorted(usages) for p in (10, 50, 90, 99)
    ]
    for row in actual:
        areas = [units[unit] for _, unit in usages[row.gebruiksdoel]]
        assert row.n_units == len(areas) and row.area in areas
        assert 100 * sum(area <= row.area for area in areas) >= (row.percent - 1) * len(
            areas
        )
        assert 100 * sum(area < row.area for area in areas) <= (row.percent + 1) * len(
            areas
        )


def test_approximate_distinct_counts_are_within_tolerance_for_town_groups(
    spark, tables, store
):
    streets = group_by(tables.rows("streets"), lambda street: street.identificatie)
    address_towns = [
        (
            address,
            {
                street.gerelateerdewoonplaats
                for street in streets[address.gerelateerdeopenbareruimte]
            }
            - {None},
        )
        for address in tables.rows("addresses")
    ]
    towns = set().union(*(town_ids for _, town_ids in address_towns))

    def assert_counts_close(row, group):
        rows = [address for address, town_ids in address_towns if town_ids & group]
        with_postcode = [a for a in rows if a.postcode is not None]
        key_parts = [
            (a.postcode, a.huisnummer, a.huisletter or "", a.huisnummertoevoeging or "")
            for a in with_postcode
        ]
        keys = {
            "".join(map(str, key)).lower() for key in key_parts if key[1] is not None
        }
        assert row.n_rows == len(rows)
        assert row.n_postcodes == pytest.approx(
            len({a.postcode for a in with_postcode}), rel=0.05, abs=2
        )
        assert row.n_keys == pytest.approx(len(keys), rel=0.05, abs=2)

    actual = collect_rows(
        addresses.distinct_address_counts(spark, tables.folder, store)
    )
    assert sorted(row.scope for row in actual) == sorted(["all", *map(str, towns)])
    for row in actual:
        assert_counts_close(row, towns if row.scope == "all" else {int(row.scope)})
    group = set(sorted(towns)[:2])
    assert_counts_close(
        addresses.estimate_counts_for_towns(
            store.table("town_summaries").read(), group
        ).first(),
        group,
    )


def to_tile_coordinates(position, zoom):
    lon, lat = g.to_lon_lat(position)
    return [
        4096 * 2**zoom * v
        for v in (
            (lon + 180) / 360,
            (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2,
        )
    ]


def test_vector_tiles_preserve_footprint_area(spark, tables, store):
    tile_square = [[(0, 0), (4096, 0), (4096, 4096), (0, 4096)]]
    tiled_areas = Counter()
    years = {
        row[0]: register.known_year(row[2]) for row in register.building_layer(tables)
    }
    for row in collect_rows(
        buildings.building_vector_tiles(spark, tables.folder, store, zooms=(14, 18))
    ):
        layer, features = read_tile(row.tile)
        assert (layer, len(features)) == ("buildings", row.n_features)
        for building, attributes, rings in features:
            assert attributes.get("bouwjaar") == years[building]
            assert all(
                -64 <= value <= 4096 + 64
                for ring in rings
                for point in ring
                for value in point
            )
            assert [g.signed_area(ring) > 0 for ring in rings] == [True] + [False] * (
                len(rings) - 1
            )
            tiled_areas[building, row.zoom] += g.area_where([rings, tile_square], all)
    for building, shape in register.deduplicated_footprints(tables).items():
        for zoom, snap in ((14, 4), (18, 1)):
            rings = [
                [to_tile_coordinates(position, zoom) for position in ring]
                for ring in shape or []
            ]
            area = g.area_where([rings], all)
            tolerance = snap * g.perimeter(rings) / 2
            assert tiled_areas[building, zoom] == pytest.approx(area, abs=tolerance)
