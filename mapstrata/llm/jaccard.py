"""Self-join a corpus on the Jaccard similarity of word n-grams, without materializing the pairs as rows.

1. Identical texts are deduplicated, and each distinct text gets a MinHash signature.
2. Texts that match in an LSH band are candidate pairs, and Bayesian pruning drops those unlikely to meet the threshold.
   The connected components of the remaining pairs are the *candidate groups*.
3. Text is fetched only for members of candidate groups. Within a group, pairs that pass pruning are verified exactly.

LSH buckets and candidate groups are compared in tiles of bounded size. A tile returns at most one row per text: its
link count, and one edge that preserves the connectivity of the linked texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapstrata.frames import (
    aliased_columns,
    materialize,
    with_batch_column,
    with_columns,
)
from mapstrata.llm.arrays import iter_groups, rebatch_by_key
from mapstrata.llm.corpus import (
    TEXT,
    nest_row,
    text_digest,
    limit_arrow_batch_size,
    spread,
    unnest_row,
)
from mapstrata.llm.similarity import (
    BYTES_PER_HASH,
    N_HASHES,
    CandidatePruner,
    ShingleSets,
    Similarity,
)
from mapstrata.llm.tiles import Tiling, iter_tile_pairs
from mapstrata.operators.components import connected_components, union_roots
from mapstrata.operators.joins import look_up

_ROW_KEY = f"struct(doc_id AS doc_id, {text_digest(TEXT)} AS digest)"


class JaccardSimilarityJoin:
    """Find near-duplicate documents (`doc_id`, `text`). The constructor runs the Spark jobs eagerly.

    Documents are linked if their texts are identical or meet the `similarity` threshold; a *class* is a connected
    component of those links. `tiling` controls task size and doesn't affect the result.

    Null text is treated as empty. A text shorter than a shingle is one shingle, and one without words is linked only to
    exact duplicates. Duplicate rows count as separate documents, null ids sort last, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tiling: Tiling = Tiling(),
    ) -> None:
        self._docs = docs
        self._similarity = similarity
        self._tiling = tiling
        text_metadata = aliased_columns(
            digest=text_digest(TEXT), n_bytes=f"octet_length({TEXT})"
        )
        rows = limit_arrow_batch_size(spread(docs)).select(
            "doc_id", "text", *text_metadata
        )
        self._rows = materialize(
            with_batch_column(
                rows, "signature", similarity.signatures, "binary", "text"
            ).drop("text")
        )
        text_aggs = aliased_columns(
            doc_id="min(doc_id)",
            n_copies="count(*)",
            n_bytes="max(n_bytes)",
            signature="max(signature)",
        )
        texts = materialize(
            with_columns(
                self._rows.groupBy("digest").agg(*text_aggs),
                node="monotonically_increasing_id()",
            )
        )

        verified = materialize(
            self._verified(texts.join(self._families(texts), "node"))
        )
        link_counts = (
            verified.groupBy("a")
            .agg(*aliased_columns(n_linked="sum(n_linked)"))
            .withColumnRenamed("a", "node")
        )
        texts = texts.join(link_counts, "node", "left").join(
            connected_components(verified), "node", "left"
        )
        self._texts = materialize(
            texts.select(
                "doc_id",
                "digest",
                "n_copies",
                *aliased_columns(
                    component="coalesce(component, node)",
                    n_links="n_copies - 1 + coalesce(n_linked, 0)",
                ),
            )
        )
        min_key = "min(struct(doc_id IS NULL, struct(doc_id, digest) AS key)).key"
        self._classes = self._texts.groupBy("component").agg(
            *aliased_columns(key=min_key, class_size="sum(n_copies)")
        )

    def classes(self) -> DataFrame:
        """Return each input row's `class_id` (the smallest id in its class), `n_links` to other rows and `class_size`."""
        texts = look_up(self._texts.drop("doc_id"), self._classes, "component")
        rows = look_up(self._rows.select("doc_id", "digest"), texts, "digest")
        return rows.selectExpr(
            "doc_id", "key.doc_id AS class_id", "n_links", "class_size"
        )

    def first_of_each_class(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each class with all columns unchanged."""
        representatives = nest_row(self._docs, key=_ROW_KEY).join(
            self._classes, "key", "left_semi"
        )
        # Break ties on id and text with a hash of the whole row, so that the result is deterministic.
        return unnest_row(
            representatives.groupBy("key").agg(
                *aliased_columns(row="min_by(row, xxhash64(string(row)))")
            )
        )

    def _families(self, texts: DataFrame) -> DataFrame:
        """Return the candidate `group` of each `node` that has a candidate pair left after pruning.

        A node's `centrality` is the total size of its LSH buckets. An original shares more bands with its near-duplicates
        than they do with each other, so it has the highest centrality.
        """
        band_bytes = BYTES_PER_HASH * self._similarity.band_size
        n_bands = N_HASHES // self._similarity.band_size
        signatures = texts.filter("signature IS NOT NULL").select("node", "signature")
        bands = signatures.selectExpr(
            "*", f"explode(sequence(0, {n_bands - 1})) AS band"
        )
        bucket_key = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
        members = self._tiling.in_company(
            bands.select("node", *aliased_columns(group=bucket_key, n_bytes="0"))
        )
        # A text is usually in many buckets, so aggregate by node first to join its signature only once.
        bucket_aggs = aliased_columns(
            buckets="collect_list(struct(group, is_large))", centrality="sum(n_members)"
        )
        buckets = materialize(members.groupBy("node").agg(*bucket_aggs))
        members = (
            buckets.join(signatures, "node")
            .selectExpr("*", "inline(buckets)", "0 AS n_bytes")
            .drop("buckets")
        )
        tiles, cores = self._tiling.tiles_and_cores(
            members, "signature", self._similarity.may_link
        )
        edges = tiles.mapInArrow(
            partial(_connect_candidates, similarity=self._similarity),
            "a bigint, b bigint",
        )
        components = connected_components(
            edges.union(cores.select("hub", "node")).distinct()
        )
        return components.join(buckets, "node").selectExpr(
            "node", "component AS group", "centrality"
        )

    def _verified(self, members: DataFrame) -> DataFrame:
        """Verify candidates. Per tile or core, return each text `a`, its linked document count and a text `b` in its class."""
        members = with_columns(
            self._tiling.in_company(materialize(members)), key="struct(doc_id, digest)"
        )
        member_texts = (
            self._docs.select(*aliased_columns(key=_ROW_KEY), "text")
            .join(members, "key")
            .dropDuplicates(["key"])
        )
        member_texts = member_texts.drop("key", "doc_id", "digest")
        tiles, cores = self._tiling.tiles_and_cores(
            member_texts, "text", self._similarity.within_half_reach
        )
        links = tiles.mapInArrow(
            partial(_verify, similarity=self._similarity),
            "a bigint, b bigint, n_linked bigint",
        )
        cores = look_up(
            cores,
            cores.groupBy("hub").agg(*aliased_columns(n_in_core="sum(n_copies)")),
            "hub",
        )
        return links.union(cores.selectExpr("node", "hub", "n_in_core - n_copies"))


def _connect_candidates(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    min_matches = similarity.least_agreements()
    for tiles in rebatch_by_key(batches, "tile"):
        nodes, first_rows, row_to_node = np.unique(
            tiles["node"], return_index=True, return_inverse=True
        )
        pruner = CandidatePruner(tiles["signature"].take(first_rows), min_matches)
        roots = np.arange(len(nodes))
        for left, right in iter_tile_pairs(tiles):
            a, b = row_to_node[left], row_to_node[right]
            is_disconnected = roots[a] != roots[b]
            roots = union_roots(
                roots, *pruner.survivors(a[is_disconnected], b[is_disconnected])
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _verify(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    min_matches = similarity.least_agreements()
    for tiles in rebatch_by_key(batches, "tile"):
        tile_results = [
            _verify_tile(tile, similarity, min_matches)
            for tile in iter_groups([tiles], "tile")
        ]
        yield pa.record_batch(
            list(map(np.concatenate, zip(*tile_results))), ["a", "b", "n_linked"]
        )


def _verify_tile(
    tile: pa.RecordBatch, similarity: Similarity, min_matches: list[int]
) -> list[np.ndarray]:
    pruner = CandidatePruner(tile["signature"], min_matches)
    shingle_sets = ShingleSets(tile["text"], similarity.n_words)
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    roots, n_linked = np.arange(len(tile)), np.zeros(len(tile), np.int64)
    for pairs in iter_tile_pairs(tile):
        a, b = pruner.survivors(*pairs)
        is_link = shingle_sets.jaccard(a, b) >= similarity.threshold
        a, b = a[is_link], b[is_link]
        np.add.at(n_linked, a, n_copies[b])
        np.add.at(n_linked, b, n_copies[a])
        roots = union_roots(roots, a, b)
    return [values[n_linked > 0] for values in (nodes, nodes[roots], n_linked)]
