"""Extract words and word n-grams from a batch of texts without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from mapstrata.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """Word `i` is `data[starts[i]:ends[i]]`. `bounds` holds per-text word offsets and `offsets` per-text byte offsets."""

    def __init__(self, texts: pa.Array) -> None:
        # Padding separates consecutive texts and allows words to be read eight bytes at a time.
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", " " * 8
        )
        self.data, self.offsets = utf8_bytes(padded)
        self._edges = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.offsets) // 2
        self.counts = np.diff(self.bounds)

    def numbers(self) -> np.ndarray:
        """Return a positive id per word. Within this batch, two words share an id if and only if they are equal."""
        words_and_gaps = binary_array(self.data, np.append(self._edges, len(self.data)))
        return (
            words_and_gaps.take(np.arange(0, len(self._edges), 2))
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, stable across batches."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * _ODD_MULTIPLIER
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_tail_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_tail_blocks)
            offsets = 8 * concat_ranges(1, n_tail_blocks)
            tail_blocks = (
                blocks[self.starts[word_idx] + offsets]
                & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            tail_blocks += offsets.view(np.uint64) * _ODD_MULTIPLIER
            hashes[long_words] += np.add.reduceat(
                splitmix64(tail_blocks), lengths_to_offsets(n_tail_blocks)[:-1]
            )
        return splitmix64(hashes)

    def shingle_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each `n`-word shingle and per-text bounds. A shorter, non-empty text is one shingle."""
        padded, starts, bounds = self._shingled(self.hashes(), n)
        return ngram_hashes(padded, n)[starts], bounds

    def shingle_rows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingle_hashes`, but return each shingle as a row of word ids instead of a hash."""
        padded, starts, bounds = self._shingled(self.numbers(), n)
        return sliding_window_view(padded, n)[starts], bounds

    def _shingled(
        self, values: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `values` padded with `n` zeros after each text, the shingle start indices, and per-text bounds."""
        padded = np.zeros(len(values) + n * len(self.bounds), values.dtype)
        padded[np.arange(len(values)) + n * parent_indices(self.bounds)] = values
        n_shingles = np.maximum(self.counts - n + 1, self.counts > 0)
        return (
            padded,
            concat_ranges(
                self.bounds[:-1] + n * np.arange(len(n_shingles)), n_shingles
            ),
            lengths_to_offsets(n_shingles),
        )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive values."""
    n_grams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_grams].copy()
    for position in range(1, n):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[position : position + n_grams]
    return splitmix64(hashes)
