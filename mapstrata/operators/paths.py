"""Compute multi-source shortest paths through a network."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.operators.components import choose_num_tasks

MAX_LINKS_PER_BLOCK = 500_000


def nearest_sources(
    links: DataFrame,
    source_nodes: DataFrame,
    max_distance: float,
    max_links_per_block: int = MAX_LINKS_PER_BLOCK,
) -> DataFrame:
    """Return the nearest `source` and its `distance` for each `node` within `max_distance` of a source.

    `links` holds undirected links `(a, b, length)` between integer nodes, plus an `area` sort key that keeps nearby
    links together. `source_nodes` holds `(node, source)`. Ties are broken by the smallest source.

    The network is partitioned into blocks of bounded size. Each iteration searches the blocks to convergence and passes
    improved border nodes to the next, so the iteration count depends on how many block borders a path crosses, not on
    its number of links. Only border nodes are compared between iterations; the rest are aggregated once, at the end.
    """
    endpoints = aliased_columns(a="least(a, b)", b="greatest(a, b)")
    links = materialize(
        links.groupBy(*endpoints).agg(
            *aliased_columns(length="min(length)", area="min(area)")
        )
    )
    n_blocks = choose_num_tasks(links.sparkSession, links.count(), max_links_per_block)
    blocks = links.repartitionByRange(n_blocks, "area", "a", "b")
    blocks = materialize(
        blocks.selectExpr("spark_partition_id() AS block", "a", "b", "length")
    )
    nodes = blocks.selectExpr("block", "explode(array(a, b)) AS node").groupBy("node")
    nodes = materialize(nodes.agg(*aliased_columns(blocks="collect_set(block)")))

    def search_block(block: pa.Table, seeds: pa.Table) -> pa.Table:
        return _relax_block_edges(
            block, seeds.select(["distance", "source", "node"]), max_distance
        )

    initial_paths = (
        source_nodes.groupBy("node")
        .agg(*aliased_columns(source="min(source)"))
        .selectExpr("0D AS distance", "source", "node")
    )
    frontier = initial_paths.join(nodes, "node")
    border_nodes = nodes.filter("size(blocks) > 1")
    border_paths = []
    paths = [initial_paths]
    while not frontier.isEmpty():
        seeds = frontier.selectExpr(
            "explode(blocks) AS block", "distance", "source", "node"
        )
        active_blocks = blocks.join(
            seeds.select("block").distinct(), "block", "left_semi"
        )
        paths.append(
            materialize(
                active_blocks.groupBy("block")
                .cogroup(seeds.groupBy("block"))
                .applyInArrow(search_block, initial_paths.schema)
            )
        )
        candidates = union_all(
            [
                *border_paths,
                with_columns(paths[-1].join(border_nodes, "node"), is_new="true"),
            ]
        )
        # Ties favour the existing path, so only strict improvements enter the next frontier.
        best_paths = candidates.groupBy("node", "blocks").agg(
            *aliased_columns(way="min(struct(distance, source, is_new))")
        )
        best_paths = materialize(best_paths.select("node", "blocks", "way.*"))
        frontier = best_paths.filter("is_new")
        border_paths = [with_columns(best_paths, is_new="false")]
    return (
        union_all(paths)
        .groupBy("node")
        .agg(*aliased_columns(way="min(struct(distance, source))"))
        .select("way.*", "node")
    )


def _relax_block_edges(
    links: pa.Table, seeds: pa.Table, max_distance: float
) -> pa.Table:
    """Relax the outgoing links of newly improved nodes within one block until convergence."""
    endpoints = np.concatenate([links["a"], links["b"]])
    nodes, tails = np.unique(endpoints, return_inverse=True)
    tail_order = np.argsort(tails)
    heads = np.roll(tails, len(links))[tail_order]
    lengths = np.tile(links["length"], 2)[tail_order]
    degrees = np.bincount(tails)
    end_offsets = np.cumsum(degrees)

    sources = pc.unique(seeds["source"]).sort()
    distance = np.full(len(nodes), np.inf)
    source = np.zeros(len(nodes), np.intp)
    frontier = np.searchsorted(nodes, seeds["node"])
    new_distance, new_source = (
        seeds["distance"].to_numpy(),
        pc.index_in(seeds["source"], sources).to_numpy(),
    )
    while len(frontier):
        order = np.lexsort((new_source, new_distance, frontier))
        best = order[np.diff(frontier[order], prepend=-1) != 0]
        frontier, new_distance, new_source = (
            frontier[best],
            new_distance[best],
            new_source[best],
        )
        improves = (new_distance < distance[frontier]) | (
            (new_distance == distance[frontier]) & (new_source < source[frontier])
        )
        frontier, new_distance, new_source = (
            values[improves & (new_distance <= max_distance)]
            for values in (frontier, new_distance, new_source)
        )
        distance[frontier], source[frontier] = new_distance, new_source

        n_links = degrees[frontier]
        outgoing_links = np.repeat(
            end_offsets[frontier] - np.cumsum(n_links), n_links
        ) + np.arange(n_links.sum())
        frontier, new_source = heads[outgoing_links], np.repeat(new_source, n_links)
        new_distance = np.repeat(new_distance, n_links) + lengths[outgoing_links]
    reached = np.isfinite(distance)
    return pa.table(
        [distance[reached], sources.take(source[reached]), nodes[reached]],
        seeds.column_names,
    )
