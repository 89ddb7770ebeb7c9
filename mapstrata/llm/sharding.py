"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Each group of identical texts is an item with three dimensions. Every item goes to the shard whose remaining capacity
has the highest dot product with it (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.llm.arrays import run_offsets, rebatch_by_key
from mapstrata.llm.corpus import (
    TEXT,
    nest_row,
    count_words,
    text_digest,
    with_chunk_index,
    choose_num_partitions,
    unnest_row,
    uniform,
)
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import with_running_total

_MEASURES = ("n_bytes", "n_tokens", "n_rows")

# At most 3 / _MIN_HEAVY_SHARE items can be heavy, which bounds the size of the single task that packs them.
_MIN_HEAVY_SHARE = 1e-5
_PARTS_PER_SHARD = 8
# An item counts as large when it exceeds the mean size by this factor.
_LARGE_ITEM_FACTOR = 3


def assign_shards(
    docs: DataFrame,
    n_shards: int = 8,
    tokens: str = count_words("text"),
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Return a manifest of each row's `doc_id`, `size`, `text_crc32`, `shard`, `slot`, `tokens`, `digest` and `copy`.

    `size` is the text's UTF-8 byte length plus one, `tokens` is a SQL expression over `docs`, and `slot` numbers a
    shard's rows from 0 in shuffled order. Bytes take priority: a group exceeds a shard's byte capacity only if it fits
    in no shard. The few heavy groups are packed first. The rest are hashed into buckets (lanes) of about
    `groups_per_lane` groups, which are packed in parallel, each into its own share of the remaining capacity.

    Identical texts share a shard, unless their rows alone would overflow one; such a group is split into parts.
    Rows with the same id and text are numbered by `copy`, and each gets its own slot. A null text is treated as empty,
    a null id is a valid id, and empty input gives empty output. Ties are broken by text digest, so the result is
    deterministic.
    """
    if n_shards < 1 or groups_per_lane < 1:
        raise ValueError("n_shards and groups_per_lane must be positive")
    measures = aliased_columns(
        size=f"octet_length({TEXT}) + 1L",
        text_crc32=f"crc32(binary({TEXT}))",
        tokens=f"coalesce(bigint({tokens}), 0)",
        digest=text_digest(TEXT),
    )
    rows = materialize(docs.select("doc_id", *measures))
    size_aggs = aliased_columns(
        n_bytes="sum(size)", n_tokens="sum(tokens)", n_rows="count(*)"
    )
    totals = np.array(
        [max(total or 0, 1) for total in rows.agg(*size_aggs).first()], float
    )
    max_share = f"greatest({', '.join(f'{measure} / {total}D' for measure, total in zip(_MEASURES, totals))})"

    # Safe to collect: fewer than 3 * n_shards groups can be larger than a shard.
    n_parts = _PARTS_PER_SHARD * n_shards
    oversized = (
        rows.groupBy("digest")
        .agg(*size_aggs)
        .filter(f"{max_share} > 1 / {n_shards} AND n_rows > {n_parts}")
        .collect()
    )
    is_oversized = (
        " OR ".join(f"digest = X'{group.digest.hex()}'" for group in oversized)
        or "false"
    )
    rows = with_chunk_index(
        with_columns(rows, key="struct(doc_id, digest)"), "key", "tokens", 1, "copy"
    ).drop("key")
    rows = with_columns(
        rows, part=f"IF({is_oversized}, int(pmod(hash(doc_id) + copy, {n_parts})), 0)"
    )
    items = materialize(rows.groupBy("digest", "part").agg(*size_aggs))
    n_items = max(items.count(), 1)
    # Pack large items first. Sorting the rest by size too would leave only small items at the end to balance row counts.
    items = with_columns(
        items,
        rank=f"IF({max_share} > {_LARGE_ITEM_FACTOR / n_items}D, -{max_share}, 0)",
    )

    n_lanes = math.ceil(n_items / groups_per_lane)
    is_heavy = f"{max_share} > {max(1 / (n_parts * n_lanes), _MIN_HEAVY_SHARE)}D"
    capacity = np.full((n_shards, len(_MEASURES)), 1 / n_shards)
    heavy_items = materialize(
        _pack_items(items.filter(is_heavy), 1, capacity, totals, fills_capacity=False)
    )
    for shard, *load in heavy_items.groupBy("shard").sum(*_MEASURES).collect():
        capacity[shard] -= np.array(load) / totals
    light_items = _pack_items(
        items.filter(f"NOT {is_heavy}"),
        n_lanes,
        capacity.clip(min=0),
        totals,
        fills_capacity=True,
    )

    assigned = materialize(
        look_up(
            rows,
            heavy_items.union(light_items).select("digest", "part", "shard"),
            ["digest", "part"],
        )
    )
    assigned = with_columns(assigned, turn=uniform("doc_id", "digest", "copy"))
    bucket_expr = f"floor(turn * {math.isqrt(int(totals[-1]))})"
    numbered = with_running_total(
        assigned,
        ["shard"],
        order="turn, doc_id, digest, copy",
        span=bucket_expr,
        amount="1",
        name="nth",
    )
    return numbered.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "nth - 1 AS slot",
        "tokens",
        "digest",
        "copy",
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write the documents to a new directory as Parquet partitioned by `shard`, with a sorted range of slots per file.

    Each row in the manifest is written once with all its columns; existing `shard` or `slot` columns are replaced.
    """
    rows = nest_row(
        docs, key=f"struct(doc_id AS doc_id, {text_digest(TEXT)} AS digest)"
    )
    rows = with_chunk_index(rows, "key", "xxhash64(string(row))", 1, "copy")
    assignments = manifest.selectExpr(
        "struct(doc_id, digest) AS key", "copy", "shard", "slot"
    )
    assigned = unnest_row(
        rows.join(assignments, ["key", "copy"]), shard="shard", slot="slot"
    )
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")


def _pack_items(
    items: DataFrame,
    n_lanes: int,
    capacity: np.ndarray,
    totals: np.ndarray,
    fills_capacity: bool,
) -> DataFrame:
    """Assign each item a `shard` by hashing the items into lanes and bin packing each lane independently."""
    lanes = with_columns(items, lane=f"pmod(xxhash64(digest, part), {n_lanes})")
    lanes = lanes.repartition(
        choose_num_partitions(items, n_lanes) if n_lanes > 1 else 1, "lane"
    )
    pack_partition = partial(
        _pack_lanes,
        capacity=capacity.copy(),
        totals=totals,
        fills_capacity=fills_capacity,
    )
    schema = "digest binary, part int, n_bytes bigint, n_tokens bigint, n_rows bigint, shard int"
    return lanes.sortWithinPartitions("lane", "rank", "digest", "part").mapInArrow(
        pack_partition, schema
    )


def _pack_lanes(
    batches: Iterator[pa.RecordBatch],
    capacity: np.ndarray,
    totals: np.ndarray,
    fills_capacity: bool,
) -> Iterator[pa.RecordBatch]:
    """Pack each lane into shards. With `fills_capacity`, `capacity` is rescaled to match each lane's total size."""
    proportions = capacity / np.maximum(capacity.sum(axis=0), np.finfo(float).tiny)
    for batch in rebatch_by_key(batches, "lane"):
        sizes = np.column_stack([batch[measure] for measure in _MEASURES]) / totals
        lanes = np.split(sizes, run_offsets(batch["lane"].to_numpy())[1:-1])
        shards = [
            assign_best_fit_bins(
                lane, proportions * lane.sum(axis=0) if fills_capacity else capacity
            )
            for lane in lanes
        ]
        yield batch.select(["digest", "part", *_MEASURES]).append_column(
            "shard", pa.array(np.concatenate(shards))
        )


def assign_best_fit_bins(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each item to the bin with the highest dot product among those it fits in the first dimension.

    An item that fits no bin goes to the one it overflows least. The bin order is shuffled with a seed derived from
    the sizes, so that ties don't send the largest item of every lane to the same bin.
    """
    bin_order = np.random.default_rng(sizes.sum(axis=0).view(np.uint64)).permutation(
        len(capacity)
    )
    remaining = capacity[bin_order]
    assignments = np.empty(len(sizes), np.int32)
    primary_remaining = remaining[:, 0]
    for item, size in enumerate(sizes):
        scores = remaining @ size
        best_bin = scores.argmax()
        if primary_remaining[best_bin] < size[0]:
            fits = primary_remaining >= size[0]
            best_bin = (
                np.where(fits, scores, -np.inf).argmax()
                if fits.any()
                else primary_remaining.argmax()
            )
        remaining[best_bin] -= size
        assignments[item] = bin_order[best_bin]
    return assignments
