"""Remove passages that duplicate text in an earlier document, using a suffix tree partitioned by prefix.

The full corpus tree is never built. Prefixes are counted and extended until the suffixes under each fit in memory
(Mansour, Allam, Skiadopoulos and Kalnis, "ERA", 2011). Tasks then build the subtrees and find repeats at their deep
internal nodes. Hashes are only used to partition the suffixes; the trees compare the words themselves.

A passage that occurs in a large share of documents is too skewed for one task at any prefix length, so its subtree is
salted into parts. Each part finds its own repeats, and the remaining windows are compared across parts by digest.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import (
    aliased_columns,
    materialize,
    union_all,
    with_batch_column,
    with_columns,
)
from mapstrata.functions.sql import let
from mapstrata.llm.arrays import list_array, text_slices, rebatch_by_key
from mapstrata.llm.corpus import (
    TEXT,
    nest_row,
    text_digest,
    limit_arrow_batch_size,
    choose_num_partitions,
    spread,
    unnest_row,
    split_words,
)
from mapstrata.llm.suffix_trees import PATH_BITS, anchors, repeated_windows
from mapstrata.llm.words import Words
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import distinct_on

# The hash is only needed to distinguish rows that share an id.
_ROW_KEY_COLUMNS = ("doc_id", "text_hash")
_ANCHORS_SCHEMA = "n_words bigint, anchors array<struct<path: bigint, first: int, n_windows: int, lead: int>>"
_SPAN_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, digest binary"
)
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_suffixes: int = 20_000
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a row with a smaller `doc_id`.

    Windows are matched against the original input. A passage is removed with its trailing whitespace; all other text
    is unchanged. Adds or replaces `n_words`, `n_removed` and `removed` (the maximal removed spans, as word offsets).
    `max_suffixes` is an approximate limit on the leaves per subtree and doesn't affect the result.

    A null text stays null and has no words. Repeats within one id are ignored, so duplicate rows all get the same
    result. Rows with a null id are excluded from matching. All rows and other columns are preserved.
    """
    if window < 1 or max_suffixes < 1:
        raise ValueError("window and max_suffixes must be positive")

    def sample_anchors_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sample_anchors(Words(texts[chunk]), window)
                for chunk in text_slices(texts)
            ]
        )

    keyed_docs = nest_row(
        limit_arrow_batch_size(spread(docs)),
        key=_join_key("doc_id", f"xxhash64({TEXT})"),
        text="text",
    )
    sampled = keyed_docs.filter("key.doc_id IS NOT NULL").select(
        "key.*", "text", *aliased_columns(digest=text_digest(TEXT))
    )
    sampled = with_batch_column(
        sampled, "found", sample_anchors_batch, _ANCHORS_SCHEMA, "text"
    ).select(*_ROW_KEY_COLUMNS, "digest", "found.*")
    sampled = materialize(sampled.filter(f"n_words >= {window}"))

    # Deduplicate identical texts before building the tree. Every window of a later copy repeats the first.
    suffixes = distinct_on(sampled, ["digest"], ["doc_id"]).selectExpr(
        *_ROW_KEY_COLUMNS, "inline(anchors)"
    )
    suffixes = _with_texts(
        look_up(suffixes, _choose_prefixes(suffixes, max_suffixes), "path"),
        keyed_docs,
        window,
    )
    subtrees = suffixes.repartition(
        choose_num_partitions(docs), "subtree"
    ).sortWithinPartitions("subtree")
    candidate_spans = subtrees.mapInArrow(
        partial(_scan_subtrees, window=window), _SPAN_SCHEMA
    )
    spans = _aggregate_by_row_key(
        _find_repeated_spans(candidate_spans).unionByName(
            _duplicate_text_spans(sampled)
        ),
        spans="collect_set(struct(start, end))",
    )

    deduplicated = with_batch_column(
        keyed_docs.join(spans, "key", "left"),
        "cut",
        _remove_spans_batch,
        _REMOVAL_SCHEMA,
        "text",
        "spans",
    )
    removal_stats = {
        name: f"cut.{name}" for name in ("n_words", "n_removed", "removed")
    }
    doc_id = f"CAST(key.doc_id AS {docs.select('doc_id').dtypes[0][1]})"
    return unnest_row(
        deduplicated, doc_id=doc_id, text="coalesce(cut.text, text)", **removal_stats
    )


def _choose_prefixes(suffixes: DataFrame, max_suffixes: int) -> DataFrame:
    """Map each `path` shared between documents to its shortest `prefix` with at most `max_suffixes` suffixes.

    Other paths cannot lead to a node that is both deep and shared. `n_parts` is 1 unless even the full path has too
    many suffixes.
    """
    paths = suffixes.groupBy("path").agg(
        *aliased_columns(n="count(*)", is_shared="min(doc_id) < max(doc_id)")
    )
    pending = materialize(paths.filter("is_shared").select("path", "n"))
    resolved = []
    for n_bits in accumulate(PATH_BITS):
        prefixed = pending.selectExpr(
            "path", "n", f"path & {-(2 ** (64 - n_bits))}L AS prefix"
        )
        part_counts = prefixed.groupBy("prefix").agg(
            *aliased_columns(n_parts=f"ceil(sum(n) / {max_suffixes})")
        )
        counted = materialize(look_up(prefixed, part_counts, "prefix"))
        resolved.append(counted.filter("n_parts = 1"))
        pending = counted.filter("n_parts > 1")
        if not pending.count():
            break
    return union_all([*resolved, pending]).drop("n")


def _with_texts(suffixes: DataFrame, keyed_docs: DataFrame, window: int) -> DataFrame:
    """Add each suffix's `subtree` key, an `is_part` flag for salted subtrees, and the `text` of its windows."""
    subtree_expr = "prefix ^ pmod(xxhash64(doc_id, first), n_parts) AS subtree, n_parts > 1 AS is_part"
    suffixes_by_doc = _aggregate_by_row_key(
        suffixes, chosen=f"collect_list(struct({subtree_expr}, first, n_windows, lead))"
    )
    text_expr = (
        f"array_join(slice(_words, _own.first + 1, _own.n_windows + {window - 1}), ' ')"
    )
    texts = let(
        "_words",
        split_words("text"),
        f"transform(chosen, _own -> struct(_own AS suffix, {text_expr} AS text))",
    )
    joined = (
        keyed_docs.select("key", "text")
        .join(suffixes_by_doc, "key")
        .dropDuplicates(["key"])
    )
    return joined.selectExpr("key", f"inline({texts})").select(
        "key.*", "suffix.*", "text"
    )


def _find_repeated_spans(spans: DataFrame) -> DataFrame:
    """Return confirmed repeats (null `digest`) and spans whose digest also occurs with a smaller `doc_id`."""
    # Each part emits a digest for at most one document. Null digests are partitioned by id to avoid skew.
    min_doc_id = "min(doc_id) OVER (PARTITION BY digest, IF(digest IS NULL, doc_id, 0))"
    return with_columns(spans, earliest=min_doc_id).filter(
        "digest IS NULL OR doc_id > earliest"
    )


def _duplicate_text_spans(sampled: DataFrame) -> DataFrame:
    """Return a full-length span for each text that also occurs with a smaller `doc_id`."""
    min_doc_ids = sampled.groupBy("digest").agg(
        *aliased_columns(earliest="min(doc_id)")
    )
    full_spans = sampled.select(
        *_ROW_KEY_COLUMNS, "digest", *aliased_columns(start="0L", end="n_words")
    )
    return look_up(full_spans, min_doc_ids, "digest").filter("doc_id > earliest")


def _join_key(doc_id: str, text_hash: str) -> str:
    """Build the join key expression. All joins to the texts use exactly this type so they can reuse one shuffle."""
    return f"CAST(struct({doc_id}, {text_hash}) AS STRUCT<doc_id: BIGINT, text_hash: BIGINT>)"


def _aggregate_by_row_key(df: DataFrame, **aggregates: str) -> DataFrame:
    return (
        df.groupBy(*_ROW_KEY_COLUMNS)
        .agg(*aliased_columns(**aggregates))
        .selectExpr(f"{_join_key(*_ROW_KEY_COLUMNS)} AS key", *aggregates)
    )


def _sample_anchors(words: Words, window: int) -> pa.Array:
    return pa.StructArray.from_arrays(
        [words.counts, anchors(words, window)], ["n_words", "anchors"]
    )


def _scan_subtrees(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans for runs of repeated windows, plus a span with a digest per remaining window of a salted subtree.

    Small subtrees are processed together in one batch.
    """
    for suffixes in rebatch_by_key(batches, "subtree"):
        words = Words(suffixes["text"])
        is_repeat = repeated_windows(suffixes, words, window)
        rows, run_bounds = np.nonzero(np.diff(is_repeat, axis=1, prepend=False))
        yield _make_span_batch(
            suffixes,
            rows[::2],
            run_bounds[::2],
            run_bounds[1::2] - 1 + window,
            [None] * (len(rows) // 2),
        )

        n_salted_windows = suffixes["n_windows"].to_numpy() * np.asarray(
            suffixes["is_part"]
        )
        rows, offsets = np.nonzero(
            ~is_repeat & (np.arange(is_repeat.shape[1]) < n_salted_windows[:, None])
        )
        byte_ranges = zip(
            words.starts[words.bounds[rows] + offsets],
            words.ends[words.bounds[rows] + offsets + window - 1],
        )
        digests = [
            blake2b(words.data[start:end], digest_size=16).digest()
            for start, end in byte_ranges
        ]
        yield _make_span_batch(suffixes, rows, offsets, offsets + window, digests)


def _make_span_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: list[bytes | None],
) -> pa.RecordBatch:
    base_offsets = suffixes["first"].to_numpy()[rows]
    key_columns = {name: suffixes[name].take(rows) for name in _ROW_KEY_COLUMNS}
    span_columns = {
        "start": base_offsets + starts,
        "end": base_offsets + ends,
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(key_columns | span_columns)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans(texts[chunk], spans[chunk]) for chunk in text_slices(texts)]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them. The output text is null if unchanged."""
    words, flat_spans = Words(texts), spans.flatten()
    # Pad each text with one unused position so that spans from adjacent texts don't merge.
    base_offsets = words.bounds + np.arange(len(words.bounds))
    shift = base_offsets[spans.value_parent_indices().to_numpy()]
    coverage_deltas = np.zeros(base_offsets[-1], np.int32)
    np.add.at(coverage_deltas, shift + flat_spans.field("start").to_numpy(), 1)
    np.add.at(coverage_deltas, shift + flat_spans.field("end").to_numpy(), -1)
    starts, ends = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(base_offsets, starts, side="right") - 1
    bounds = np.searchsorted(starts, base_offsets)

    text_ends = words.offsets[:-1] + pc.binary_length(texts).fill_null(0).to_numpy()
    byte_starts = words.starts[starts - rows]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends - rows], text_ends[rows]
    )
    cleaned_texts = [None] * len(texts)
    for row in np.unique(rows):
        row_spans = slice(bounds[row], bounds[row + 1])
        retained_ranges = zip(
            [words.offsets[row], *byte_ends[row_spans]],
            [*byte_starts[row_spans], text_ends[row]],
        )
        cleaned_texts[row] = b"".join(
            words.data[start:end].tobytes() for start, end in retained_ranges
        )

    removed = pa.StructArray.from_arrays(
        [starts - base_offsets[rows], ends - base_offsets[rows]], ["start", "end"]
    )
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    fields = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        list_array(removed, bounds),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed"]
    )
