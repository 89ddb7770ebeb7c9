"""Tests for shard balancing with vector bin packing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from mapstrata.llm.queries import balanced_shards
from mapstrata.llm.sharding import assign_shards, assign_best_fit_bins, write_shards
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows


def compute_shard_skew(manifest):
    """Return shard skew (max / mean - 1) for bytes, tokens and rows. Also assert that slots are contiguous."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    loads = np.array(
        [
            np.sum([(row.size, row.tokens, 1) for row in rows], axis=0)
            for rows in shards.values()
        ]
    )
    return loads.max(axis=0) / loads.mean(axis=0) - 1


def compute_sizes_and_checksums(rows):
    return [
        (row[0], len(data) + 1, zlib.crc32(data))
        for row in rows
        for data in [(row[1] or "").encode()]
    ]


def test_sample_shards_are_balanced_and_duplicates_are_colocated(spark, sample):
    manifest = balanced_shards(spark, sample.folder).toArrow()
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    assert_rows(
        manifest.select(["doc_id", "size", "text_crc32"]),
        compute_sizes_and_checksums(texts.items()),
    )
    assignments = collect_rows(manifest)
    assert {row.shard for row in assignments} == set(range(8)) and (
        compute_shard_skew(assignments) < 0.02
    ).all()
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_assigns_item_to_bin_with_most_capacity_in_its_dominant_dimension():
    capacity = np.array([[9.0, 1, 5], [9, 5, 1], [0.5, 9, 9]])
    assert assign_best_fit_bins(
        np.array([[1.0, 4, 0], [1, 0, 4]]), capacity
    ).tolist() == [1, 0]


def test_partitioned_packing_offsets_large_groups_and_is_deterministic(spark):
    texts = [
        generate_text(n, 5 + n % 60).replace(" ", "" if n % 4 == 0 else " ")
        for n in range(3000)
    ]
    rows = list(
        enumerate(
            texts
            + [generate_text(1, 9000), generate_text(2, 7000)]
            + [generate_text(3, 30)] * 200
        )
    )
    manifest, rerun = (
        assign_shards(documents(spark, data), groups_per_lane=500).toArrow()
        for data in (rows, rows[::-1])
    )
    assert (
        compute_shard_skew(collect_rows(manifest)) < [0.01, 0.05, 0.1]
    ).all() and manifest.sort_by("doc_id") == rerun.sort_by("doc_id")


@pytest.mark.parametrize(
    "ids",
    [range(-1000, 0), [0] * 1000, [None] * 1000],
    ids=["distinct", "equal", "null"],
)
def test_heavily_duplicated_text_is_split_across_shards_regardless_of_ids(spark, ids):
    rows = [(n, generate_text(n, 30)) for n in range(1, 2001)] + [
        (doc_id, generate_text(0, 30)) for doc_id in ids
    ]
    assert (
        compute_shard_skew(collect_rows(assign_shards(documents(spark, rows)))) < 0.02
    ).all()


@pytest.mark.usefixtures("losses")
def test_write_preserves_other_columns_for_rows_with_same_id_and_text(spark, tmp_path):
    rows = [
        (n % 2 or None, generate_text(n % 3, 5), "en", f"source {n // 12}")
        for n in range(60)
    ]
    docs_df = documents(spark, rows)
    write_shards(docs_df, assign_shards(docs_df, n_shards=2), str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(docs_df.columns), rows
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, odd_docs, tmp_path):
    manifest_df = assign_shards(odd_docs, n_shards=3)
    assert_rows(
        manifest_df.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(EDGE_CASE_ROWS),
    )
    assert len(compute_shard_skew(collect_rows(manifest_df))) == 3
    write_shards(odd_docs, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).filter("key = 'own'")
    assert_rows(
        written_df.select("doc_id", "shard", "slot"),
        manifest_df.select("doc_id", "shard", "slot").collect(),
    )


def test_empty_input(no_docs):
    assert assign_shards(no_docs).collect() == []
