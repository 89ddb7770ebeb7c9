"""Approximate nearest neighbour search by cosine similarity, using one small-world graph per shard.

Queries search the shards in blocks, and the per-shard results are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.llm.arrays import iter_groups
from mapstrata.llm.corpus import (
    text_digest,
    choose_join_strategy,
    choose_num_partitions,
)
from mapstrata.llm.small_world import NO_NODE, SmallWorld
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import distinct_on, top_k_per_group

_SHARD_SCHEMA = (
    "n_dims int, part bigint, degree int, ids binary, vectors binary, neighbours binary"
)
_SCORES_PER_BATCH = 2**18


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest neighbour index stored as two DataFrames, which can be written to Parquet and read back.

    `shards` has one row per shard, with its ids, vectors and neighbour lists as flat little-endian arrays. Vectors
    keep their input precision. Identical vectors are deduplicated into one node, identified by their smallest id, and
    `members` maps every `vec_id` to its `node`.
    """

    shards: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_size: int = 16_384,
        degree: int = 16,
        beam: int = 100,
    ) -> "NeighbourIndex":
        """Build an index from `vec_id` and `embedding`, hash-partitioned into shards of up to about `shard_size` vectors.

        A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite component.
        Duplicate ids keep their smallest vector. Vectors are compared only with those of the same dimension.
        Other columns are ignored, and empty input gives an empty index.
        """
        if shard_size < 1 or degree < 2 or beam < 1:
            raise ValueError("Need shard_size >= 1, degree >= 2 and beam >= 1")
        vectors = materialize(
            with_columns(
                _valid_embeddings(embeddings), digest=text_digest("string(vector)")
            )
        )
        nodes = materialize(
            vectors.groupBy("digest", "n_dims").agg(
                *aliased_columns(node="min(vec_id)")
            )
        )
        members = look_up(
            vectors.select("vec_id", "digest"), nodes.drop("n_dims"), "digest"
        )
        counts, n_shards = _count_partitions(nodes, shard_size)
        partitioned = with_columns(
            _assign_partitions(distinct_on(vectors, ["digest"], ["vec_id"]), counts),
            shard=_dimension_key("part"),
        )
        partitioned = partitioned.repartition(
            choose_num_partitions(vectors, n_shards), "shard"
        ).sortWithinPartitions("shard", "digest")
        shards = partitioned.mapInArrow(
            partial(_build_shards, degree=degree, beam=beam), _SHARD_SCHEMA
        )
        return cls(materialize(shards), members.drop("digest"))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        beam: int | None = 200,
        block_size: int = 16_384,
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query, excluding itself: `query_id`, 1-based `rank`, `vec_id`, `score`.

        Queries have the same schema and validation rules as indexed rows. The score is the cosine similarity of the
        original vectors in double precision, and ties go to the smaller id. A wider `beam` improves recall.
        With `beam=None`, the search is exact and scores every vector in every shard.

        Each block of about `block_size` queries is paired with each shard. Both are shuffled for every pair, so blocks
        as large as shards minimize the shuffle for a given task memory. Block size doesn't affect the result.
        """
        if k < 1 or block_size < 1:
            raise ValueError("k and block_size must be positive")
        queries = materialize(_valid_embeddings(queries))
        block_counts, n_blocks = _count_partitions(queries, block_size)
        shard_counts, n_shards = _count_partitions(self.shards, 1)
        shard_replicas = _replicate_across_partitions(
            self.shards, block_counts, "shard", "block"
        )
        query_replicas = _replicate_across_partitions(
            _assign_partitions(queries, block_counts), shard_counts, "block", "shard"
        )
        search_input = with_columns(
            union_all([shard_replicas, query_replicas]),
            visit=_dimension_key(f"shard * {n_blocks} + block"),
        )
        # A shard row has a null `vec_id`, so it sorts before the queries in its group.
        search_input = search_input.repartition(
            choose_num_partitions(queries, n_shards), "visit"
        ).sortWithinPartitions("visit", "vec_id")
        # Keep `k + 1` candidates throughout, because one of them may be the query itself.
        search_fn = partial(
            _search_shards, n_nodes=k + 1, beam=beam and max(beam, k + 1)
        )
        candidates = search_input.mapInArrow(
            search_fn, "query_id bigint, node bigint, score double"
        )
        candidates = top_k_per_group(
            candidates, ["query_id"], ["score DESC", "node"], k + 1
        ).drop("rank")
        top_members = top_k_per_group(self.members, ["node"], ["vec_id"], k + 1).drop(
            "rank"
        )
        neighbours = look_up(candidates, top_members, "node").filter(
            "vec_id != query_id"
        )
        return top_k_per_group(
            neighbours, ["query_id"], ["score DESC", "vec_id"], k
        ).select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int = 5, beam: int = 200) -> float:
        """Return recall@k of the approximate search against exact search, or 1 if the queries have no neighbours."""
        approximate = self.search(queries, k, beam).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        comparison = self.search(queries, k, beam=None).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return comparison.selectExpr(
            "coalesce(try_divide(count(hit), count(*)), 1D)"
        ).first()[0]


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    element_type = (
        "FLOAT"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "DOUBLE"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS vector",
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return with_columns(distinct_on(vectors, ["vec_id"]), n_dims="size(vector)")


def _count_partitions(df: DataFrame, partition_size: int) -> tuple[DataFrame, int]:
    """Return the partition count (`n_parts`) needed for each vector dimension, and the total."""
    counts = materialize(
        df.groupBy("n_dims").agg(
            *aliased_columns(n_parts=f"ceil(count(*) / {partition_size})")
        )
    )
    return counts, counts.selectExpr("coalesce(sum(n_parts), 0)").first()[0]


def _assign_partitions(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the partition number `part` by hashing `vec_id`."""
    joined = choose_join_strategy(counts)(df, counts, "n_dims")
    return with_columns(joined, part="pmod(xxhash64(vec_id), n_parts)").drop("n_parts")


def _replicate_across_partitions(
    df: DataFrame, other_counts: DataFrame, partition_col: str, other_partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of the other side that has the same vector dimension."""
    joined = choose_join_strategy(other_counts)(
        df, other_counts, "n_dims"
    ).withColumnRenamed("part", partition_col)
    return joined.selectExpr(
        "*", f"explode(sequence(0L, n_parts - 1)) AS {other_partition_col}"
    ).drop("n_parts")


def _dimension_key(partition_expr: str) -> str:
    """Combine a partition number and `n_dims` into one key, since partitions are numbered from 0 for each dimension."""
    return f"shiftleft({partition_expr}, 24) + n_dims"


def _to_scaled_matrix(components: np.ndarray, n_vectors: int) -> np.ndarray:
    """Return the vectors as a matrix, each scaled by a power of two to keep squares in range without changing cosines."""
    matrix = components.reshape(n_vectors, -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _build_shards(
    batches: Iterator[pa.RecordBatch], degree: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for shard in iter_groups(batches, "shard"):
        components = shard["vector"].flatten().to_numpy()
        arrays = {
            "ids": shard["vec_id"].to_numpy().astype("<i8"),
            "vectors": components.astype(f"<f{components.itemsize}"),
            "neighbours": SmallWorld.build(
                _unit_vectors(_to_scaled_matrix(components, len(shard))), degree, beam
            )
            .flat()
            .astype("<i4"),
        }
        metadata = {
            "n_dims": shard["n_dims"][:1],
            "part": shard["part"][:1],
            "degree": pa.array([degree], pa.int32()),
        }
        yield pa.record_batch(
            metadata | {name: [values.tobytes()] for name, values in arrays.items()}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], n_nodes: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    for group in (group for group in iter_groups(batches, "visit") if len(group) > 1):
        ids = np.frombuffer(group["ids"][0].as_py(), "<i8")
        vector_buffer = group["vectors"][0].as_py()
        itemsize = len(vector_buffer) // (len(ids) * group["n_dims"][0].as_py())
        vectors = _to_scaled_matrix(
            np.frombuffer(vector_buffer, f"<f{itemsize}"), len(ids)
        )
        query_ids = group["vec_id"][1:].to_numpy()
        queries = _to_scaled_matrix(
            group["vector"][1:].flatten().to_numpy(), len(query_ids)
        )
        if beam:
            neighbours = np.frombuffer(group["neighbours"][0].as_py(), "<i4")
            graph = SmallWorld.from_flat(
                _unit_vectors(vectors), neighbours, group["degree"][0].as_py()
            )
            candidates = graph.search(_unit_vectors(queries), beam)
        else:
            candidates = np.broadcast_to(np.arange(len(ids)), (len(queries), len(ids)))

        norms = _norms(vectors)
        batch_size = 1 + _SCORES_PER_BATCH // (candidates.shape[1] * vectors.shape[1])
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size, None]
            nodes = candidates[start : start + batch_size]
            scores = (vectors[nodes] * query_batch).sum(axis=2) / (
                norms[nodes] * _norms(query_batch)
            )
            top_indices = np.lexsort((ids[nodes], -scores, nodes == NO_NODE))[
                :, :n_nodes
            ]
            rows, ranks = np.nonzero(
                np.take_along_axis(nodes, top_indices, axis=1) != NO_NODE
            )
            selected = rows, top_indices[rows, ranks]
            results = {
                "query_id": query_ids[start + rows],
                "node": ids[nodes[selected]],
                "score": scores[selected],
            }
            yield pa.record_batch(results)
