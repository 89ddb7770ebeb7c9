"""Operator edge cases that small tables do not cover: skewed keys, many iterations, the poles and the antimeridian."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.errors import PySparkException

from mapstrata.operators import fields
from mapstrata.operators.components import connected_components, shared_places
from mapstrata.operators.contacts import count_contacts
from mapstrata.operators.density import dbscan
from mapstrata.operators.features import build_layer
from mapstrata.operators.hulls import convex_hulls
from mapstrata.operators.nearest import nearest
from mapstrata.operators.ordering import exact_median, suffix_duplicates
from mapstrata.operators.outlines import (
    even_odd_outlines,
    assign_edges_to_cells,
    union_outlines,
    join_nearby_edges,
)
from mapstrata.operators.paths import nearest_sources
from mapstrata.operators.proximity import join_within_distance
from mapstrata.operators.spelling import fuzzy_match_names
from mapstrata.operators.tiling import vector_tiles
from tests.brute_force import environment
from tests.brute_force import geometry as g
from tests.brute_force.roads import edit_distance
from tests.brute_force.tables import group_by
from tests.compare import assert_rows, collect_rows
from tests.vector_tile_reader import read_tile


@pytest.fixture
def draw():
    return random.Random(1)


def test_field_names_are_case_insensitive_and_may_contain_dots(spark):
    records = spark.createDataFrame(
        [("1", "x", "y")], "`pm2.5` string, GM_NAAM string, gid string"
    )
    assert fields.rename_fields(records, {"gm_naam": "name", "gid": None}).columns == [
        "pm2.5",
        "name",
    ]
    assert fields.remap_fields(records, {"absent": "a", "pm2.5": "pm25"}).columns == [
        "pm25"
    ]
    assert_rows(
        fields.select_fields(fields.cast_fields(records, {"pm2.5": "INT"}), ["pm2.5"]),
        [[1]],
    )
    with pytest.raises(PySparkException, match="gid holds a value that is no INT"):
        fields.cast_fields(records, {"gid": "INT"}).collect()


def test_layer_rule_receives_only_selected_fields_after_renaming(spark):
    records = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c, NULL AS geometry")
    seen = []
    with pytest.raises(ValueError, match="must set an id"):
        build_layer(
            records,
            "mine",
            ["a", "b"],
            {"a": "x"},
            lambda df: seen.extend(df.columns) or df,
        )
    assert seen == ["x", "b", "geometry"]


def test_duplicate_suffixes_are_consecutive_across_buckets(spark, draw):
    rows = [
        (number, draw.choice("aaab"))
        for number in sorted(draw.sample(range(-500, 500), 300))
    ]
    ranks = [
        (n, k, rank)
        for k, group in group_by(rows, lambda r: r[1]).items()
        for rank, (n, _) in enumerate(group)
    ]
    df = spark.createDataFrame(
        draw.sample(rows, len(rows)), "number bigint, key string"
    )
    expected = [
        (number, key, f"{key}.{rank}" if rank else key) for number, key, rank in ranks
    ]
    assert_rows(suffix_duplicates(df, "key", "number", span_size=16), expected)


def test_exact_median_across_buckets(spark, draw):
    groups = {
        key: [draw.randint(-20, 20) for _ in range(key or 50)]
        for key in [None, *range(1, 30)]
    }
    df = spark.createDataFrame(
        [(key, v) for key, group in groups.items() for v in [*group, None]],
        "key int, v int",
    )
    assert_rows(
        exact_median(df, ["key"], "v", 3),
        [(key, median(group), len(group)) for key, group in groups.items()],
    )


def test_connected_components_over_many_iterations(spark, draw):
    ids = draw.sample(range(-(2**62), 2**62, 2**40), 2400)
    chain = ids[:1200]
    star = ids[1200:1800]
    other_nodes = ids[1800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star[1:]),
        *(draw.sample(other_nodes, 2) for _ in range(400)),
    ]
    expected = g.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges + edges[:99], "a bigint, b bigint"),
        max_edges_per_task=150,
    )
    assert_rows(
        actual,
        [(node, min(members), len(members)) for node, members in expected.items()],
    )


def test_contact_counts_with_large_overlapping_groups(spark, draw):
    members = {
        (node, draw.choice([1, 1, 2, 3, draw.randrange(99)]))
        for node in range(150)
        for _ in range(3)
    }
    groups = group_by(members, lambda member: member[1]).values()
    expected = Counter(
        a
        for a, _ in {
            (a, b) for group in groups for a, _ in group for b, _ in group if a != b
        }
    )
    shared = shared_places(
        spark.createDataFrame(sorted(members), "node bigint, spot int"), ["spot"]
    )
    assert_rows(count_contacts(shared, ["spot"], crowd_size=4), expected.items())


def test_shortest_paths_across_many_partitions(spark, draw):
    edges = [
        (n, n + step, float(draw.randrange(4)), n % 12)
        for n in range(132)
        for step in (1, 12)
    ]
    sources = [(0, "b"), (70, "a"), (70, "c"), (131, "d")]
    best = {node: (0.0, source) for node, source in sorted(sources, reverse=True)}
    for _ in edges:
        for src, dst, length in (
            edge
            for a, b, length, _ in edges
            for edge in ((a, b, length), (b, a, length))
        ):
            if src in best and best[src][0] + length <= 5:
                candidate = (best[src][0] + length, best[src][1])
                best[dst] = min(best.get(dst, candidate), candidate)
    network = spark.createDataFrame(
        edges, "a bigint, b bigint, length double, area int"
    )
    actual = nearest_sources(
        network, spark.createDataFrame(sources, "node bigint, source string"), 5, 60
    )
    assert_rows(actual, [(*path, node) for node, path in best.items()])


@pytest.fixture
def worldwide(spark, draw):
    """Return points, targets and distance rankings covering the antimeridian, a pole and duplicate coordinates."""

    def generate_points(n):
        date_line = [
            (
                (draw.uniform(179.98, 180.02) + 180) % 360 - 180,
                draw.uniform(-0.02, 0.02),
            )
            for _ in range(n)
        ]
        pole = [(draw.uniform(-180, 180), draw.uniform(89.98, 90)) for _ in range(n)]
        return date_line + pole + [(5.0, 52.0)] * 5

    points = generate_points(100) + [
        (draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(50)
    ]
    targets = generate_points(30)
    dfs = [
        spark.createDataFrame(
            [(i, *point) for i, point in enumerate(coordinates)], schema
        )
        for coordinates, schema in (
            (points, "id int, lon double, lat double"),
            (targets, "t int, near_lon double, near_lat double"),
        )
    ]
    return *dfs, [
        sorted((g.haversine_distance(p, target), t) for t, target in enumerate(targets))
        for p in points
    ]


def test_distance_join_matches_brute_force_worldwide(worldwide):
    points, targets, rankings = worldwide
    expected = [
        (point, t, d)
        for point, ranking in enumerate(rankings)
        for d, t in ranking
        if d <= 700
    ]
    assert_rows(
        join_within_distance(points, targets, 700).select("id", "t", "distance_m"),
        expected,
    )


@pytest.mark.parametrize("n_targets", [2, 65])
def test_nearest_neighbours_match_brute_force_worldwide(worldwide, n_targets):
    points, targets, rankings = worldwide
    top_k = [
        [pair for pair in ranking if pair[1] < n_targets][:3] for ranking in rankings
    ]
    expected = [
        (point, rank, t, d)
        for point, ranking in enumerate(top_k)
        for rank, (d, t) in enumerate(ranking, 1)
    ]
    actual = nearest(points, "id", targets.filter(f"t < {n_targets}"), "t", 3)
    assert_rows(actual.select("id", "rank", "t", "distance_m"), expected)


def test_dbscan_when_radius_partially_covers_dense_groups(spark, draw):
    origins = [(5 + draw.random() / 900, 52 + draw.random() / 900) for _ in range(40)]
    points = dict(
        enumerate(
            (lon + draw.random() / 3e4, lat + draw.random() / 3e4)
            for lon, lat in draw.choices(origins, k=400)
        )
    )
    df = spark.createDataFrame(
        [(point_id, *point) for point_id, point in points.items()],
        "id bigint, lon double, lat double",
    )
    assert_rows(dbscan(df, "id", 15, 35), environment.dense_clusters(points, 15, 35))


def test_fuzzy_match_finds_all_names_within_two_edits(spark, draw):
    def add_typos(name):
        for _ in range(draw.randrange(4)):
            i = draw.randint(0, len(name))
            name = (
                name[:i] + draw.choice(["", "a", "é"]) + name[i + draw.randrange(2) :]
            )
        return name

    known_names = [
        "".join(draw.choices("abcé", k=draw.randint(1, 25))) for _ in range(80)
    ]
    queries = {add_typos(name) for name in known_names * 6}
    best = {
        name: min(
            (edit_distance(name, other), i) for i, other in enumerate(known_names)
        )
        for name in queries
    }
    actual = fuzzy_match_names(
        spark.createDataFrame([(0, name) for name in queries], "town int, name string"),
        spark.createDataFrame(
            [(0, name, i) for i, name in enumerate(known_names)],
            "town int, name string, id int",
        ),
        "town",
    )
    assert_rows(
        actual.select("name", "edits", "id"),
        [(name, *match) for name, match in best.items() if match[0] <= 2],
    )


def test_convex_hulls_of_groups_spanning_tasks_and_arrow_batches(spark, draw):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {
        key: {
            (float(draw.randrange(30)), float(draw.randrange(30)))
            for _ in range(3**key)
        }
        for key in range(7)
    }
    groups |= {7: {(1.0, float(y)) for y in range(40)}}
    df = session.createDataFrame(
        [(k, *p) for k, group in groups.items() for p in group],
        "key int, x double, y double",
    )
    assert_rows(
        convex_hulls(df, "key"),
        [(key, g.convex_hull(group), len(group)) for key, group in groups.items()],
    )


@pytest.mark.parametrize(
    ("trace", "covered"),
    [(union_outlines, any), (even_odd_outlines, lambda hits: sum(hits) % 2)],
)
def test_outlines_with_coincident_vertices_and_edges(spark, draw, trace, covered):
    def make_triangle():
        ring = [(float(draw.randrange(5)), float(draw.randrange(5))) for _ in range(3)]
        return [ring if g.signed_area(ring) < 0 else ring[::-1]]

    groups = {key: [make_triangle() for _ in range(5)] for key in range(300)}
    rows = [(key, shape) for key, shapes in groups.items() for shape in shapes]
    outlines = dict(
        trace(
            spark.createDataFrame(rows, "key int, rings array<array<array<double>>>"),
            "key",
        ).collect()
    )
    for key, shapes in groups.items():
        rings = [
            [tuple(vertex) for vertex in ring]
            for polygon in outlines.get(key, [])
            for ring in polygon
        ]
        assert sum(map(g.signed_area, rings)) == pytest.approx(
            g.area_where(shapes, covered), abs=1e-4
        )
        assert all(len(set(ring)) == len(ring) - 1 for ring in rings)
        assert all(g.signed_area(polygon[0]) > 0 for polygon in outlines.get(key, []))


def test_nearby_edge_join_scales_linearly_with_strip_length(spark):
    def count_pairs(n_squares):
        edge_expr = "named_struct('x1', double(id), 'y1', 0D, 'x2', double(id), 'y2', 1D) AS side"
        edges = spark.range(n_squares).selectExpr(
            "0 AS key", edge_expr, "1 AS weight", "2D AS size"
        )
        return join_nearby_edges(assign_edges_to_cells(edges), edges, "key").count()

    assert count_pairs(400) < 4.2 * count_pairs(100)


def test_dense_tile_merges_pages_and_counts_collapsed_features(spark):
    square = "array(array(array(5D, 52D), array(5D, 52 + side), array(5 + side, 52 + side), array(5 + side, 52D)))"
    sizes = spark.range(107).selectExpr("id", "IF(id < 100, 1E-3, 1E-6) AS side")
    polygons = sizes.selectExpr("id", "int(id) AS n", f"{square} AS rings")
    (tile,) = collect_rows(vector_tiles(polygons, "a", "n", [10], page_size=20))
    assert (tile.n_features, tile.n_collapsed) == (100, 7)
    assert sorted(feature[:2] for feature in read_tile(tile.tile)[1]) == [
        (n, {"n": n}) for n in range(100)
    ]
