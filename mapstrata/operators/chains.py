"""Merge lines that share endpoints into chains."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, with_batch_column
from mapstrata.operators.components import connected_components


def merge_lines(lines: DataFrame, group_col: str) -> DataFrame:
    """Merge the lines `(node, line)` within each group wherever exactly two endpoints coincide.

    Each output row has a `chain` id (its minimum node), `n_lines`, and the merged `line`.
    Chains are the connected components of the junction graph; lines are only collected per complete chain.
    """
    lines = materialize(lines.select("node", group_col, "line"))
    endpoints = lines.selectExpr(
        "node",
        group_col,
        "posexplode(array(line[0], element_at(line, -1))) AS (at_end, position)",
    )
    by_location = endpoints.groupBy(
        group_col, *aliased_columns(x="position[0]", y="position[1]")
    )
    aggregates = aliased_columns(
        n="count(*)", one="min(struct(node, at_end))", other="max(struct(node, at_end))"
    )
    junctions = materialize(
        by_location.agg(*aggregates).filter("n = 2").select("one", "other")
    )
    chains = connected_components(
        junctions.selectExpr("one.node AS a", "other.node AS b")
    )
    connected_ends = (
        junctions.selectExpr("inline(array(one, other))")
        .groupBy("node")
        .agg(*aliased_columns(joined="collect_list(at_end)"))
    )

    members = lines.join(chains, "node", "left").join(connected_ends, "node", "left")
    member_struct = "struct(node, array_min(array_except(array(0, 1), coalesce(joined, array()))) AS free_end, line)"
    chain_aggregates = aliased_columns(
        n_lines="count(*)", members=f"sort_array(collect_list({member_struct}))"
    )
    merged = members.groupBy(
        *aliased_columns(chain="coalesce(component, node)"), group_col
    ).agg(*chain_aggregates)
    return with_batch_column(
        merged, "line", _traverse_chain_batch, "array<array<double>>", "members"
    ).drop("members")


def _traverse_chain(members: list[dict]) -> list[list[float]]:
    """Return a chain's positions in traversal order, from an unconnected endpoint or, for a cycle, its first line."""
    first = next(
        (member for member in members if member["free_end"] is not None), members[0]
    )
    unvisited = {
        member["node"]: member["line"] for member in members if member is not first
    }
    nodes_by_endpoint = defaultdict(list)
    for node, line in unvisited.items():
        for endpoint in (line[0], line[-1]):
            nodes_by_endpoint[tuple(endpoint[:2])].append(node)
    positions = first["line"][:: -1 if first["free_end"] else 1]
    while unvisited:
        junction = positions[-1][:2]
        line = unvisited.pop(
            next(
                node for node in nodes_by_endpoint[tuple(junction)] if node in unvisited
            )
        )
        positions += line[1:] if line[0][:2] == junction else line[-2::-1]
    return positions


def _traverse_chain_batch(chains: pa.Array) -> pa.Array:
    return pa.array(
        map(_traverse_chain, chains.to_pylist()), pa.list_(pa.list_(pa.float64()))
    )
