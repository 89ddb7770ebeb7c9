"""Compare texts by their word shingles within a task: MinHash signatures, Bayesian pruning and exact Jaccard similarity.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapstrata.llm.arrays import (
    binary_array,
    byte_lengths,
    parent_indices,
    run_offsets,
    splitmix64,
    slices_by_weight,
    text_slices,
    utf8_bytes,
)
from mapstrata.llm.words import Words

N_HASHES = 128
BYTES_PER_HASH = 2
HASHES_PER_STEP = 32

_MULTIPLIERS = splitmix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `n_words`-word shingles have a Jaccard similarity of at least `threshold`.

    A pair is pruned once its probability of reaching the threshold falls below `tolerance`. The false negative rate
    is a small multiple of `tolerance` for a pair exactly at the threshold, and drops sharply for more similar pairs.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.n_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "Need n_words >= 1, and a threshold and a tolerance between 0 and 1"
            )
        if self._miss_rate(1) > self.tolerance:
            raise ValueError(
                f"{N_HASHES} hashes can't find pairs this unlike within the tolerance"
            )

    @property
    def band_size(self) -> int:
        """The largest LSH band size that keeps the false negative rate at the threshold within `tolerance`."""
        return max(
            size
            for size in range(1, N_HASHES + 1)
            if self._miss_rate(size) <= self.tolerance
        )

    def posterior(self, n_compared: int) -> list[float]:
        """Return the probability that a pair reaches the threshold, indexed by the number of matching hashes.

        Under a uniform prior this is the upper tail of a beta distribution, which equals a binomial lower tail.
        """
        n, t = n_compared + 1, self.threshold
        return list(
            accumulate(math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(n))
        )

    def least_agreements(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a pair needs to pass each pruning step."""
        hash_counts = range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP)
        return [
            min(
                n,
                sum(probability < self.tolerance for probability in self.posterior(n)),
            )
            for n in hash_counts
        ]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the low bits of each text's MinHash values, or null for a text with no words."""
        min_hashes = np.zeros((N_HASHES, len(texts)), np.uint32)
        has_words = np.zeros(len(texts), bool)
        for chunk in text_slices(texts):
            hashes, bounds = Words(texts[chunk]).shingle_hashes(self.n_words)
            non_empty = np.flatnonzero(np.diff(bounds))
            hashes = hashes.astype(np.uint32)
            starts = bounds[non_empty]
            columns = chunk.start + non_empty
            has_words[columns] = True
            for row, multiplier in zip(min_hashes, _MULTIPLIERS):
                row[columns] = np.minimum.reduceat(hashes * multiplier, starts)
        signatures = binary_array(
            min_hashes.T.astype("<u2").ravel(), N_HASHES * np.arange(len(texts) + 1)
        )
        return pc.if_else(has_words, signatures, None)

    def may_link(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of signatures is still a candidate after pruning."""
        pruner = CandidatePruner(
            pa.concat_arrays([left, right]), self.least_agreements()
        )
        rows = np.arange(len(left))
        candidates, _ = pruner.survivors(rows, rows + len(left))
        return pa.array(np.isin(rows, candidates))

    def within_half_reach(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair's Jaccard distance is less than half the maximum distance for a match.

        By the triangle inequality, all texts within this distance of the same text also match each other.
        """
        similarities = np.zeros(len(left))
        for chunk in slices_by_weight(byte_lengths(left) + byte_lengths(right), 2**18):
            shingle_sets = ShingleSets(
                pa.concat_arrays([left[chunk], right[chunk]]), self.n_words
            )
            rows = np.arange(chunk.stop - chunk.start)
            similarities[chunk] = shingle_sets.jaccard(rows, rows + len(rows))
        return pa.array(similarities > (1 + self.threshold) / 2)

    def _miss_rate(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (N_HASHES // band_size)


class CandidatePruner:
    """Compares signature pairs a few hashes at a time, pruning each pair as soon as it has too few matches."""

    def __init__(self, signatures: pa.Array, min_matches_per_step: list[int]) -> None:
        hashes = (
            utf8_bytes(signatures)[0]
            .view("<u2")
            .reshape(len(signatures), -1, HASHES_PER_STEP)
        )
        self._steps = list(
            zip(np.ascontiguousarray(hashes.transpose(1, 0, 2)), min_matches_per_step)
        )

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_matches = np.zeros(len(left), np.uint8)
        for hashes, min_matches in self._steps:
            is_match = hashes.take(left, axis=0) == hashes.take(right, axis=0)
            n_matches += np.bitwise_count(np.packbits(is_match).view(np.uint32))
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right


class ShingleSets:
    """Exact shingle sets stored as bitsets. Only shingles shared between texts get a bit; the rest are just counted."""

    def __init__(self, texts: pa.Array, n_words: int) -> None:
        rows, bounds = Words(texts).shingle_rows(n_words)
        shingles = (
            binary_array(rows.ravel(), n_words * np.arange(len(rows) + 1))
            .dictionary_encode()
            .indices
        )
        occurrences = np.sort(
            shingles.to_numpy().astype(np.int64) * len(texts) + parent_indices(bounds)
        )
        shingle_ids, text_ids = np.divmod(
            occurrences[run_offsets(occurrences)[:-1]], len(texts)
        )
        self._sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        self._bits = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = text_ids * self._bits.shape[1] + bit_indices // 64
        np.add.at(
            self._bits.ravel(),
            flat_indices,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_shared = np.zeros(len(left), np.int64)
        for chunk in self._slices(len(left)):
            n_shared[chunk] = np.bitwise_count(
                self._bits[left[chunk]] & self._bits[right[chunk]]
            ).sum(axis=1)
        return n_shared / (self._sizes[left] + self._sizes[right] - n_shared)

    def _slices(self, n_pairs: int) -> Iterator[slice]:
        step = 1 + 2**17 // self._bits.shape[1]
        return (slice(start, start + step) for start in range(0, n_pairs, step))
