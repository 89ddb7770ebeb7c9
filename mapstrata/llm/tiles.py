"""Partition group members for pairwise comparison in tasks of bounded size, without materializing pairs as rows.

A large group is split into blocks, and each pair of blocks is a *tile* handled by one task. Before tiling, members are
compared with the most central member, the *hub*. Those close to it form the *core* and need not be compared with each
other. The cost for a group of near-duplicates is therefore linear in its size, provided they are close to the original.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapstrata.frames import (
    aliased_columns,
    materialize,
    union_all,
    with_batch_column,
    with_columns,
)
from mapstrata.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from mapstrata.llm.corpus import choose_num_partitions
from mapstrata.operators.joins import look_up

_PAIRS_PER_BATCH = 2**14
_MIN_BLOCK_BYTES = 2**16


@dataclass(frozen=True)
class Tiling:
    """Splits groups into blocks limited to roughly `block_members` members and `block_bytes` bytes.

    Members must have `group`, `node` and `n_bytes` columns.
    """

    block_members: int = 1024
    block_bytes: int = 2**21

    def in_company(self, members: DataFrame) -> DataFrame:
        """Drop singleton groups, and add the group's `n_members` and `is_large` flag to each remaining member."""
        size_aggs = aliased_columns(
            n_members="count(*)", is_large=f"{self._n_blocks(members)} > 1"
        )
        return look_up(
            members,
            members.groupBy("group").agg(*size_aggs).filter("n_members > 1"),
            "group",
        )

    def tiles_and_cores(
        self,
        members: DataFrame,
        compare_column: str,
        is_close: Callable[[pa.Array, pa.Array], pa.Array],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members of every `tile`, sorted for `iter_tile_pairs`, and the core members with their `hub`.

        A group's hub is its member with the highest `centrality`. `is_close` receives the `compare_column` values of
        a batch of members and of their hubs.
        """
        members = materialize(members)
        large_groups = members.filter("is_large")
        hub_expr = "max_by({}, struct(centrality, node))".format
        hubs = large_groups.groupBy("group").agg(
            *aliased_columns(hub=hub_expr("node"), of_hub=hub_expr(compare_column))
        )
        large_groups = with_batch_column(
            look_up(large_groups, hubs, "group"),
            "is_core",
            is_close,
            "boolean",
            compare_column,
            "of_hub",
        )
        large_groups = materialize(large_groups.drop("of_hub"))

        # Non-core blocks are numbered first, and core blocks are paired only with non-core blocks.
        counts_by_kind = large_groups.groupBy("group", "is_core").agg(
            *aliased_columns(n=self._n_blocks(members))
        )
        block_counts = counts_by_kind.groupBy("group").agg(
            *aliased_columns(n_blocks="sum(n)", n_outer="sum(IF(is_core, 0, n))")
        )
        block_expr = "IF(is_core, n_outer + pmod(xxhash64(node), n_blocks - n_outer), pmod(xxhash64(node), n_outer))"
        other_block_expr = "explode(sequence(0L, IF(is_core, n_outer, n_blocks) - 1))"
        replicated = look_up(
            large_groups, block_counts.filter("n_outer > 0"), "group"
        ).select("*", *aliased_columns(block=block_expr, other=other_block_expr))
        tiles = union_all(
            [
                replicated,
                with_columns(members.filter("NOT is_large"), block="0L", other="0L"),
            ]
        ).select(
            *members.drop(
                "group", "n_members", "is_large", "n_bytes", "centrality"
            ).columns,
            *aliased_columns(
                tile="xxhash64(group, least(block, other), greatest(block, other))"
            ),
            *aliased_columns(side="int(block > other)", is_diagonal="block = other"),
        )
        tiles = tiles.repartition(
            choose_num_partitions(members), "tile"
        ).sortWithinPartitions("tile", "side", "node")
        return tiles, large_groups.filter("is_core")

    def _n_blocks(self, members: DataFrame) -> str:
        """Return SQL for the block count: enough to bound block size and, given enough text, give every task a tile."""
        by_parallelism = f"least(sum(n_bytes) / {_MIN_BLOCK_BYTES}, {math.isqrt(2 * choose_num_partitions(members)) + 1})"
        by_bytes = f"greatest(sum(n_bytes) / {self.block_bytes}, least({by_parallelism}, sqrt(count(*)) / 2))"
        return f"bigint(ceil(greatest(count(*) / {self.block_members}, least({by_bytes}, count(*)))))"


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs: all pairs in a single-block tile, and cross-block pairs in a two-block tile."""
    bounds = run_offsets(tiles["tile"].to_numpy())
    side = tiles["side"].to_numpy()
    tile_indices = parent_indices(bounds)
    rows = np.arange(len(tiles))
    n_cross_pairs = np.add.reduceat(side, bounds[:-1])[tile_indices] * (1 - side)
    ends = bounds[1:][tile_indices]
    n_pairs = np.where(np.asarray(tiles["is_diagonal"]), ends - rows - 1, n_cross_pairs)
    for chunk in slices_by_weight(n_pairs, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], n_pairs[chunk]), concat_ranges(
            ends[chunk] - n_pairs[chunk], n_pairs[chunk]
        )
