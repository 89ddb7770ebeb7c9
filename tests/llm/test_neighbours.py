"""Tests for approximate nearest neighbour search on small-world graphs, checked against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from mapstrata.llm.neighbours import NeighbourIndex
from mapstrata.llm.queries import nearest_embeddings
from mapstrata.llm.small_world import NO_NODE, SmallWorld
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import make_df, read_sample_rows

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_embeddings_df(spark, rows, clashing=False):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return make_df(spark, table, clashing)


def cosine_similarity(a, b):
    return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))


def exact_nearest_neighbours(vectors, query_ids, k=5):
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (-cosine_similarity(query, v), i)
            for i, v in vectors.items()
            if i != query_id and len(v) == len(query)
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(candidates)[:k], 1)
        )


def compute_recall(results, vectors, query_ids):
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in exact_nearest_neighbours(vectors, query_ids)
    }
    assert len(results) == len(expected)
    assert all(
        row.score
        == pytest.approx(
            cosine_similarity(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        for row in results
    )
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_recall_on_sample(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample, "embeddings")
    }
    results = collect_rows(nearest_embeddings(spark, sample.folder))
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.95
    )


def test_recall_of_reloaded_sharded_index_with_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 12))[rng.integers(20, size=3000)] + 0.2 * rng.normal(
        size=(3000, 12)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    built_index = NeighbourIndex.build(embeddings_df, shard_size=400, degree=8, beam=40)
    for name in ("shards", "members"):
        getattr(built_index, name).write.parquet(str(tmp_path / name))
    index = NeighbourIndex(
        *(spark.read.parquet(str(tmp_path / name)) for name in ("shards", "members"))
    )
    assert index.shards.count() == 6 and index.members.count() == 3000

    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    recall = compute_recall(
        collect_rows(index.search(queries_df, beam=12, block_size=16)),
        vectors,
        range(0, 3000, 50),
    )
    assert recall >= 0.9 and index.recall(queries_df, beam=12) == pytest.approx(recall)


def test_float32_is_not_upcast_and_block_size_does_not_affect_results(spark):
    points = np.random.default_rng(3).normal(size=(500, 8)).astype(np.float32)
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items()).selectExpr(
        "vec_id", "CAST(embedding AS ARRAY<FLOAT>) embedding"
    )
    index = NeighbourIndex.build(embeddings_df, shard_size=200)
    assert (
        sum(len(shard.vectors) for shard in collect_rows(index.shards)) == points.nbytes
    )

    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    results = collect_rows(index.search(queries_df))
    assert compute_recall(results, vectors, range(0, 500, 50)) == 1
    assert_rows(index.search(queries_df, block_size=1), results)


def test_graph_distinguishes_nearly_identical_vectors():
    rng = np.random.default_rng(4)
    points = rng.normal(size=8) + 1e-4 * rng.normal(size=(1000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    results = SmallWorld.build(points.astype(np.float32), degree=8, beam=40).search(
        points[:50].astype(np.float32), 40
    )
    expected = np.linalg.norm(points[:50, None] - points, axis=2).argsort(axis=1)[:, :5]
    assert all(len(set(row)) == len(row) for row in results)
    assert np.mean([np.isin(*pair) for pair in zip(expected, results)]) >= 0.95


def test_graph_layers_have_bounded_degree_and_no_self_loops_or_duplicate_edges():
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    graph = SmallWorld.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=4, beam=20
    )
    assert [layer.shape for layer in graph.layers] == [
        (600, 8),
        (150, 4),
        (37, 4),
        (9, 4),
        (2, 4),
    ]
    for layer in SmallWorld.from_flat(graph.units, graph.flat(), 4).layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE]
            assert 0 < len(neighbours) == len(
                set(neighbours) - {node}
            ) and neighbours.max() < len(layer)


def test_edge_case_rows(spark):
    valid = {
        1: [1, 0],
        2: [1, 0],
        3: [4, 0],
        4: [0, 1],
        5: [-1, -1],
        6: [1, 2, 3],
        7: [3, 2, 1],
        8: [5],
    }
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        *valid.items(),
        (1, [1, 0]),
        (4, [2, 2]),
        (None, [1, 0]),
        *enumerate(invalid, 10),
    ]
    embeddings_df = make_embeddings_df(spark, rows, clashing=True)
    assert_rows(
        NeighbourIndex.build(embeddings_df).search(embeddings_df),
        exact_nearest_neighbours(valid, valid),
    )


def test_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    assert NeighbourIndex.build(empty_df).search(empty_df).collect() == []
