"""One-permutation MinHash document fingerprints, built as SQL expressions that need no shuffle or Python UDF.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled from the first non-empty bin in their own random probe sequence, using optimal
densification (Shrivastava, 2017). Only the lowest bits of each bin are stored (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mapstrata.frames import with_columns
from mapstrata.functions.sql import let
from mapstrata.llm.corpus import split_words

_HASH_BITS = 62
_PACK_BITS = 32
_HEX_PER_PACK = _PACK_BITS // 4
_SINGLE_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `n_bins * bits` bits over shingles of `n_words` words.

    Texts with the same word sequence have the same fingerprint. A text shorter than a shingle counts as one shingle,
    so all texts without words, including null, share a fingerprint. Fingerprint size is independent of text length.
    """

    n_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.n_words < 1 or self.n_bins < _PACK_BITS or self.n_bins.bit_count() != 1:
            raise ValueError(
                f"Need n_words >= 1, and for n_bins a power of two from {_PACK_BITS}"
            )
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    def with_fingerprint(
        self, docs: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace the fingerprint column `name`, preserving other columns and all rows, including duplicates."""
        return with_columns(docs, **{name: self.fingerprint(text)})

    def fingerprint(self, text: str) -> str:
        """Return the fingerprint of a text as a lowercase hex string."""
        shingle_starts = f"sequence(1, greatest(size(_words) - {self.n_words - 1}, 1))"
        shingle_hash = f"shiftrightunsigned(xxhash64(slice(_words, _at, {self.n_words})), {64 - _HASH_BITS})"
        hashes = let(
            "_words",
            split_words(text),
            f"transform({shingle_starts}, _at -> {shingle_hash})",
        )
        return self._packed(self._densified(self._least_per_bin(hashes)))

    def likeness(self, left: str, right: str) -> str:
        """Estimate the Jaccard similarity of two texts' shingles, from 0 to 1, given their fingerprints.

        The estimate is corrected for the bias from different hashes colliding in their stored bits.
        """

        def extract_pack(fingerprint: str) -> str:
            return f"bigint(conv(substring({fingerprint}, _pack * {_HEX_PER_PACK} + 1, {_HEX_PER_PACK}), 16, 10))"

        any_bit_differs = " | ".join(
            f"shiftright(_unlike, {shift})" for shift in range(self.bits)
        )
        low_bit_mask = sum(1 << shift for shift in range(0, _PACK_BITS, self.bits))
        differences = f"transform({self._packs}, _pack -> {extract_pack(left)} ^ {extract_pack(right)})"
        n_mismatches = f"aggregate({differences}, 0, (_n, _unlike) -> _n + bit_count(({any_bit_differs}) & {low_bit_mask}L))"
        expected_if_unrelated = self.n_bins * (1 - 2.0**-self.bits)
        return let(
            "_estimate",
            f"1 - {n_mismatches} / {expected_if_unrelated}D",
            "IF(_estimate < 0, 0D, _estimate)",
        )

    @property
    def _packs(self) -> str:
        return f"sequence(0, {self.n_bins * self.bits // _PACK_BITS - 1})"

    def _bin_of(self, value: str) -> str:
        return f"shiftright({value}, {_HASH_BITS + 1 - self.n_bins.bit_length()})"

    def _least_per_bin(self, hashes: str) -> str:
        """Return each bin's minimum hash, or null if empty. A sentinel at each bin's upper bound reserves its slot."""
        width = 2**_HASH_BITS // self.n_bins
        sentinels = f"sequence({width - 1}L, {2**_HASH_BITS - 1}L, {width}L)"
        is_first_in_bin = (
            f"_at = 0 OR {self._bin_of('_hash')} != {self._bin_of('_sorted[_at - 1]')}"
        )
        sorted_hashes = f"sort_array(concat({hashes}, {sentinels}))"
        min_hashes = let(
            "_sorted",
            sorted_hashes,
            f"filter(_sorted, (_hash, _at) -> {is_first_in_bin})",
        )
        return f"transform({min_hashes}, _hash -> IF((_hash & {width - 1}L) = {width - 1}L, NULL, _hash))"

    def _densified(self, bins: str) -> str:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        The first few probes run sequentially. Further probes would visit the bins in a uniformly random order, so
        that order is derived directly by hashing, which guarantees termination. A copied hash is rehashed with its
        target bin index, so that one collision in the stored bits is not repeated in every bin that copies it.
        """
        probes = [
            f"_bins[int(xxhash64(_bin, {attempt}) & {self.n_bins - 1})]"
            for attempt in range(_SINGLE_PROBES)
        ]
        probe_order = f"xxhash64(-1, _bin, {self._bin_of('_own')})"
        candidates = (
            f"transform(_filled, _own -> struct({probe_order} AS turn, _own AS own))"
        )
        source_hash = f"coalesce({', '.join(probes)}, array_min({candidates}).own)"
        dense = f"transform(_bins, (_hash, _bin) -> coalesce(_hash, xxhash64({source_hash}, _bin)))"
        return let(
            "_bins",
            bins,
            let("_filled", "filter(_bins, _hash -> _hash IS NOT NULL)", dense),
        )

    def _packed(self, bins: str) -> str:
        bins_per_pack = _PACK_BITS // self.bits
        append_bits = f"(_bits, _hash) -> shiftleft(_bits, {self.bits}) | (_hash & {2**self.bits - 1})"
        pack = f"aggregate(slice(_dense, _pack * {bins_per_pack} + 1, {bins_per_pack}), 0L, {append_bits})"
        packs = f"transform({self._packs}, _pack -> lpad(hex({pack}), {_HEX_PER_PACK}, '0'))"
        return let("_dense", bins, f"lower(array_join({packs}, ''))")
