"""Build and query sparse word-level suffix trees within a task.

Every window of a text has one *anchor*, or minimizer: the position of its n-gram with the smallest hash. Identical
windows select the same offset, so indexing only the suffixes at anchors still finds every repeated window (Grabowski
and Raniszewski, "Sampling the suffix array with minimizers", 2015), with a twentieth of the leaves.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from mapstrata.llm.arrays import (
    as_records,
    list_array,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from mapstrata.llm.words import Words, ngram_hashes

ANCHOR_WORDS = 10

# A suffix's *path* packs the hashes of its first 1, 2, 4 and all anchor words into fields of PATH_BITS bits, most
# significant first. Suffixes with a common word prefix therefore have a common bit prefix.
PREFIX_WORDS = (1, 2, 4)
PATH_BITS = (12, 12, 12, 28)


def anchors(words: Words, window: int) -> pa.Array:
    """Return the list of anchors for each text.

    Each anchor has a `path`, the offset of the `first` of the `n_windows` windows that select it, and `lead`, the
    number of words before the anchor in that first window.
    """
    n_words = min(ANCHOR_WORDS, window)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, n_words)
    position_mask = np.uint64(2**32 - 1)
    minimizers = _sliding_minimum(
        (ngrams & ~position_mask) | np.arange(len(ngrams), dtype=np.uint64),
        window - n_words + 1,
    )
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    window_anchors = (minimizers[window_starts] & position_mask).astype(np.int64)
    runs = run_offsets(window_anchors)
    first_windows = window_starts[runs[:-1]]
    anchor_positions = window_anchors[runs[:-1]]
    bounds = np.searchsorted(first_windows, words.bounds)

    path, prefix_hash = np.zeros((2, len(anchor_positions)), np.uint64)
    for start, end, n_bits in zip(
        (0, *PREFIX_WORDS), (*PREFIX_WORDS, n_words), PATH_BITS
    ):
        for offset in range(start, min(end, n_words)):
            prefix_hash = splitmix64(
                prefix_hash + word_hashes[anchor_positions + offset]
            )
        path = path << np.uint64(n_bits) | prefix_hash >> np.uint64(64 - n_bits)
    offsets_in_text = first_windows - np.repeat(words.bounds[:-1], np.diff(bounds))
    fields = [
        path.view(np.int64),
        *np.array(
            [offsets_in_text, np.diff(runs), anchor_positions - first_windows], np.int32
        ),
    ]
    return list_array(
        pa.StructArray.from_arrays(fields, ["path", "first", "n_windows", "lead"]),
        bounds,
    )


class SuffixTree:
    """A sparse suffix tree truncated at `depth`, stored as suffix ranks and a longest common prefix (LCP) array.

    A maximal run of leaves whose LCP is at least some depth holds all the leaves of one internal node at least that
    deep (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, depth: int) -> None:
        labels = sliding_window_view(np.pad(symbols, (0, depth + 1)), depth + 1)[starts]
        labels[:, depth] = np.arange(len(starts))
        suffix_array = np.argsort(as_records(labels))
        self._parting_depths = (
            labels[suffix_array[1:]] != labels[suffix_array[:-1]]
        ).argmax(axis=1)
        self._places = np.argsort(suffix_array)

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each suffix, the id of its shallowest ancestor that is at least `depth` deep."""
        return np.concatenate([[0], np.cumsum(self._parting_depths < depth)])[
            self._places
        ]


def repeated_windows(suffixes: pa.RecordBatch, words: Words, window: int) -> np.ndarray:
    """Return a suffix-by-window mask of windows that also occur with a smaller `doc_id`. The last column is all false.

    The `words` of a suffix cover all its windows. Two windows with `n` words before their anchors are equal if and
    only if their suffixes share an ancestor at depth `window - n` and the match extends `n` words to the left.
    A tree of the reversed texts checks the latter. A label may run past the end of its text but is never read that far.
    """
    doc_id, n_windows, lead = (
        suffixes[name].to_numpy() for name in ("doc_id", "n_windows", "lead")
    )
    symbols = words.numbers()
    starts = words.bounds[:-1] + lead
    max_lead = int(lead.max())
    forward_tree = SuffixTree(symbols, starts, window)
    reverse_tree = SuffixTree(symbols[::-1], len(symbols) - starts, max_lead)

    is_repeat = np.zeros((len(suffixes), max_lead + 2), bool)
    for n_before in range(max_lead + 1):
        rows = np.flatnonzero((n_before <= lead) & (lead - n_before < n_windows))
        window_keys = (
            forward_tree.nodes(window - n_before)[rows] * len(suffixes)
            + reverse_tree.nodes(n_before)[rows]
        )
        _, group_ids = np.unique(window_keys, return_inverse=True)
        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_id[rows])
        is_repeat[rows, lead[rows] - n_before] = doc_id[rows] > min_doc_ids[group_ids]
    return is_repeat


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
