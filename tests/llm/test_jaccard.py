"""Tests for the n-gram Jaccard similarity join, checked against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mapstrata.llm.jaccard import JaccardSimilarityJoin
from mapstrata.llm.queries import near_duplicate_classes
from mapstrata.llm.similarity import CandidatePruner, Similarity
from mapstrata.llm.tiles import Tiling
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    words_in,
)


def brute_force_clusters(rows, n=5, threshold=0.8):
    ids = [row[0] for row in rows]
    texts = [row[1] or "" for row in rows]
    shingles = [
        {" ".join(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in map(words_in, texts)
    ]
    n_links = [0] * len(rows)
    clusters = [{row_index} for row_index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        n_shared = (
            len(shingles[a] & shingles[b])
            if 2 * min_size >= threshold * max_size
            else 0
        )
        if (
            texts[a] == texts[b]
            or n_shared
            and n_shared / (min_size + max_size - n_shared) >= threshold
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for row_index in (merged := clusters[a] | clusters[b]):
                clusters[row_index] = merged
    min_ids = [
        min((ids[i] for i in cluster if ids[i] is not None), default=None)
        for cluster in clusters
    ]
    return list(zip(ids, min_ids, n_links, map(len, clusters)))


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    assert_rows(
        near_duplicate_classes(spark, sample.folder), brute_force_clusters(rows)
    )


def test_large_groups_near_threshold_with_small_tiles(spark):
    near_duplicates = [
        replace_random_words(generate_text(1, 200), n % 5, n) for n in range(150)
    ]
    chain = [
        " ".join(words_in(generate_text(2, 400))[10 * n : 10 * n + 120])
        for n in range(20)
    ]
    with_passage = [
        f"{generate_text(3, 60)} {generate_text(100 + n, 2 + n % 30)}"
        for n in range(100)
    ]
    at_threshold = [
        " ".join(words_in(generate_text(4, 104))[:n_words]) for n_words in (104, 84, 67)
    ]
    rows = list(enumerate(near_duplicates + chain + with_passage + at_threshold))
    expected = brute_force_clusters(rows)
    assert [n_links for _, _, n_links, _ in expected[-3:]] == [1, 1, 0]
    assert_rows(
        JaccardSimilarityJoin(
            documents(spark, rows), tiling=Tiling(16, 9000)
        ).classes(),
        expected,
    )


def test_core_members_are_compared_with_outliers_but_not_each_other(spark):
    page = generate_text(1, 200)
    texts = [f"{page} visit{n}" for n in range(3000)] + [
        replace_random_words(page, 4, n) for n in range(5)
    ]
    members_df = documents(spark, enumerate(texts)).selectExpr(
        "0 AS group", "doc_id AS node", "text", "0 AS n_bytes"
    )
    members_df = members_df.withColumn("centrality", -members_df["node"])
    tiling = Tiling(block_members=100)
    tiles_df, cores_df = tiling.tiles_and_cores(
        tiling.in_company(members_df), "text", Similarity().within_half_reach
    )
    assert (cores_df.count(), tiles_df.count()) == (3000, 3000 + 5 * (30 + 1))


def test_near_duplicates_close_only_to_original_skip_pairwise_comparison(
    spark, monkeypatch
):
    tiles_and_cores = Tiling.tiles_and_cores
    tile_row_counts = {}

    def tiles_and_cores_spy(tiling, members, compared, is_close):
        tiles_df, cores_df = tiles_and_cores(tiling, members, compared, is_close)
        tile_row_counts[compared] = tiles_df.count()
        return tiles_df, cores_df

    monkeypatch.setattr(Tiling, "tiles_and_cores", tiles_and_cores_spy)
    page = generate_text(1, 200)
    rows = list(
        enumerate([f"{page} {generate_text(100 + n, 20)}" for n in range(300)] + [page])
    )
    clusters_df = JaccardSimilarityJoin(
        documents(spark, rows), tiling=Tiling(block_members=50)
    ).classes()
    assert_rows(clusters_df, [(doc_id, 0, 300, 301) for doc_id, _ in rows])
    assert tile_row_counts["text"] == 0


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert Similarity().posterior(32)[22] == pytest.approx(
        density[grid > 0.8].sum() / density.sum(), rel=1e-4
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = Similarity()
    base_idx = np.arange(0, 1500, 3)
    texts = [
        " ".join(words_in(generate_text(seed, 104))[:n_words])
        for seed in range(500)
        for n_words in (104, 84, 44)
    ]
    pruner = CandidatePruner(
        similarity.signatures(pa.array(texts)), similarity.least_agreements()
    )
    assert (
        len(pruner.survivors(base_idx, base_idx + 1)[0]) == 500
        and len(pruner.survivors(base_idx, base_idx + 2)[0]) == 0
    )


def test_edge_case_rows(odd_docs):
    join = JaccardSimilarityJoin(odd_docs, Similarity(n_words=3, threshold=0.5))
    assert_rows(join.classes(), brute_force_clusters(EDGE_CASE_ROWS, 3, 0.5))
    deduped_df = join.first_of_each_class()
    assert deduped_df.columns == odd_docs.columns and {
        row.key for row in collect_rows(deduped_df)
    } == {"own"}
    assert_rows(
        deduped_df.select("doc_id"),
        [[doc_id] for doc_id in (1, 1, None, 3, 5, 6, -7, 8, 2**63 - 1, 10, 11)],
    )


def test_empty_input(no_docs):
    join = JaccardSimilarityJoin(no_docs)
    assert join.classes().count() == join.first_of_each_class().count() == 0
