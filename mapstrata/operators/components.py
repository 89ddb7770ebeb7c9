"""Connected components of a graph with integer nodes."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize
from mapstrata.operators.joins import look_up

MAX_EDGES_PER_TASK = 2_000_000

# Once contraction leaves at most this many edges, finishing in a single task is faster than another pass.
_LAST_PASS_EDGES = 100_000


def choose_num_tasks(spark: SparkSession, n_edges: int, max_edges_per_task: int) -> int:
    """Return the number of tasks: one per core, or more if needed for each edge partition to fit in memory."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_edges / max_edges_per_task)
    )


def shared_places(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are shared by several nodes, with the group's `n_members` and minimum node, `hub`.

    Linking each node to the hub connects a group with one edge per member rather than one per pair.
    """
    groups = (
        members.groupBy(*keys)
        .agg(*aliased_columns(hub="min(node)", n_members="count(*)"))
        .filter("n_members > 1")
    )
    return look_up(members, groups, keys)


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` id (its minimum node) and size `n_nodes` for each `node` of the edges `(a, b)`.

    Each task merges the nodes connected within its edge partition, and the graph is contracted to the merged nodes
    until few edges remain. Edges are range-partitioned by id, and nearby objects tend to have nearby ids, so one
    pass removes most edges. Otherwise random priorities still shrink the graph by a constant factor
    per pass (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    contractions = []
    while (n_edges := edges.count()) > min(
        _LAST_PASS_EDGES, max_edges_per_task
    ) or not contractions:
        partitioned_edges = edges.repartitionByRange(
            choose_num_tasks(edges.sparkSession, n_edges, max_edges_per_task), "a", "b"
        )
        contraction, edges = _contract_edges(partitioned_edges, seed=len(contractions))
        contractions.append(contraction)

    labels = _merge_within_partitions(edges.coalesce(1), seed=len(contractions)).select(
        "node", "label"
    )
    for contraction in reversed(contractions):
        propagated = look_up(
            contraction,
            labels.selectExpr("node AS label", "label AS onward"),
            "label",
            "left",
        )
        labels = propagated.selectExpr("node", "coalesce(onward, label) AS label")
    labels = materialize(labels)
    component_stats = labels.groupBy("label").agg(
        *aliased_columns(component="min(node)", n_nodes="count(*)")
    )
    return look_up(labels, component_stats, "label").drop("label")


def _contract_edges(
    partitioned_edges: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass, returning the `node` to `label` mapping and the distinct edges between labels."""
    local_labels = materialize(_merge_within_partitions(partitioned_edges, seed))
    contraction = materialize(
        local_labels.groupBy("node").agg(
            *aliased_columns(label="min_by(label, priority)")
        )
    )
    edges = (
        look_up(local_labels, contraction.selectExpr("node", "label AS a"), "node")
        .select("a", "label")
        .distinct()
    )
    edges = look_up(
        edges, contraction.selectExpr("node AS label", "label AS b"), "label"
    ).filter("a != b")
    return contraction, materialize(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    return edges.mapInArrow(
        partial(_label_local_components, seed=seed),
        "node bigint, label bigint, priority bigint",
    )


def _priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a unique pseudo-random priority per node, deterministic across tasks."""
    offset, multiplier1, multiplier2 = np.random.default_rng(seed).integers(
        2**64, size=3, dtype=np.uint64
    ) | np.uint64(1)
    mixed = (nodes.astype(np.uint64) + offset) * multiplier1
    return ((mixed ^ (mixed >> np.uint64(32))) * multiplier2).astype(np.int64)


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the minimum-priority node of its local component."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays).astype(np.int64).ravel()
    priorities, first_indices, ranks = np.unique(
        _priorities(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = union_roots(np.arange(len(priorities)), *ranks.reshape(-1, 2).T)
    yield pa.record_batch(
        {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
    )


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges `(a, b)` to the union-find `roots` and return each node's minimum connected node. Mutates `roots`."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
