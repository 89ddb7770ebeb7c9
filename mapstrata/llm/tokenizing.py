"""Load tokenizer definitions and encode batches of texts as token ids with the `tokenizers` library."""

import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mapstrata.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    list_array,
    concat_ranges,
    release_memory,
    text_slices,
    utf8_bytes,
)

_LATIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORDS_PER_CALL = 256
_ENCODED_BYTES = 2**22


def read_tokenizer(path: str | os.PathLike) -> str:
    """Read a tokenizer definition to ship to executors. A bare file name is resolved against `$TOKENIZER_DIR`."""
    directory = "" if os.path.dirname(path) else os.environ["TOKENIZER_DIR"]
    return Path(directory, path).read_text(encoding="utf-8")


class Vocabulary:
    """A dictionary-encoded batch of texts: `indices` into the distinct `words`, with per-text offsets in `bounds`."""

    def __init__(self, texts: pa.Array) -> None:
        chunks, word_counts = [], []
        for text_slice in text_slices(texts, _ENCODED_BYTES):
            word_lists = pc.ascii_split_whitespace(
                texts[text_slice].fill_null("").cast(pa.string())
            )
            chunks.append(word_lists.flatten().dictionary_encode())
            word_counts.append(word_lists.value_lengths().to_numpy())
        release_memory()
        self.words, word_ids = _dictionary_encode(
            pa.concat_arrays([chunk.dictionary for chunk in chunks])
        )
        release_memory()
        word_ids = np.split(
            word_ids,
            lengths_to_offsets([len(chunk.dictionary) for chunk in chunks])[1:-1],
        )
        self.indices = np.concatenate(
            [ids[chunk.indices.to_numpy()] for ids, chunk in zip(word_ids, chunks)]
        )
        self.bounds = lengths_to_offsets(np.concatenate(word_counts))


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and each word's index into them. Bucketing by length keeps hash tables small."""
    buckets = byte_lengths(words) % 8
    indices = np.zeros(len(words), np.int32)
    dictionaries = []
    for bucket in range(8):
        positions = np.flatnonzero(buckets == bucket)
        encoded = words.take(positions).dictionary_encode()
        indices[positions] = encoded.indices.to_numpy() + sum(map(len, dictionaries))
        dictionaries.append(encoded.dictionary)
    return pa.concat_arrays(dictionaries), indices


@dataclass(frozen=True)
class EncodedBatch:
    """Token ids for a batch of texts. Each text is a list of `units` (words or the whole text), each a list of `ids`."""

    units: np.ndarray
    text_bounds: np.ndarray
    ids: np.ndarray
    unit_bounds: np.ndarray

    def lengths(self, text_slice: slice) -> np.ndarray:
        _, lengths, text_bounds = self._units_of(text_slice)
        return np.diff(lengths_to_offsets(lengths)[text_bounds])

    def ids_of(self, text_slice: slice) -> np.ndarray:
        """Return the concatenated token ids of the texts in the slice."""
        starts, lengths, _ = self._units_of(text_slice)
        return self.ids[concat_ranges(starts, lengths)]

    def _units_of(self, text_slice: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds = self.text_bounds[text_slice.start : text_slice.stop + 1]
        units = self.units[bounds[0] : bounds[-1]]
        starts = self.unit_bounds[units]
        return starts, self.unit_bounds[units + 1] - starts, bounds - bounds[0]


class Encoder:
    """Encode texts as token ids without adding special tokens.

    Some tokenizers fold case, drop whitespace, and mark the last token of each run of letters. For those, each
    distinct word in a batch is tokenized only once, which is several times faster. This fast path is enabled only if it
    matches the tokenizer on every Latin-1 character in every kind of position; otherwise whole texts are tokenized.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        tokenizer = self._tokenizer()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                i
                for token, i in tokenizer.get_vocab().items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.is_word_by_word = self._ends_word.any() and self._passes_trial()

    def encode(self, texts: pa.Array, vocabulary: Vocabulary) -> EncodedBatch:
        return (
            self._by_word(vocabulary) if self.is_word_by_word else self._by_text(texts)
        )

    def _passes_trial(self) -> bool:
        characters = map(chr, range(1, 256))
        samples = pa.array(
            [
                f"{c} The{c}\t{c}and\n\nA{c}b, x{c}{c} it's{c}. 12{c} ΟΔΟΣ{c}"
                for c in characters
            ]
        )
        by_word = self._by_word(Vocabulary(samples))
        by_text = self._by_text(samples)
        return np.array_equal(by_word.ids_of(slice(0, len(samples))), by_text.ids)

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_text(self, texts: pa.Array) -> EncodedBatch:
        tokenizer, ids = self._tokenizer(), []
        for text_slice in text_slices(texts):
            encodings = tokenizer.encode_batch_fast(
                texts[text_slice].fill_null("").to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        bounds = np.arange(len(ids) + 1)
        return EncodedBatch(
            bounds[:-1],
            bounds,
            np.concatenate(ids),
            lengths_to_offsets([len(text_ids) for text_ids in ids]),
        )

    def _by_word(self, vocabulary: Vocabulary) -> EncodedBatch:
        """Encode each word as a Latin-letter stem and a punctuation suffix. Any other word is treated as all suffix."""
        data, bounds = utf8_bytes(vocabulary.words)
        trimmed = pc.ascii_rtrim(vocabulary.words, string.punctuation)
        stem_ends = bounds[:-1] + byte_lengths(trimmed) * np.asarray(
            pc.match_substring_regex(trimmed, _LATIN_LETTERS)
        )
        segments = binary_array(
            data, np.append(np.column_stack([bounds[:-1], stem_ends]), bounds[-1])
        ).view(pa.string())
        stems = pc.utf8_lower(
            segments.take(np.arange(0, len(segments), 2))
        ).dictionary_encode()
        suffixes = segments.take(np.arange(1, len(segments), 2)).dictionary_encode()
        del data, bounds, trimmed, stem_ends, segments
        release_memory()

        tokenizer = self._tokenizer()
        suffix_ids, suffix_lengths = _encode_words(tokenizer, suffixes.dictionary)
        stem_ids, stem_lengths = self._encode_stems(tokenizer, stems.dictionary)
        del tokenizer
        release_memory()

        lengths = np.concatenate([stem_lengths, suffix_lengths])
        indices = np.column_stack(
            [stems.indices.to_numpy(), suffixes.indices.to_numpy() + len(stem_lengths)]
        ).ravel()
        ids, starts = np.concatenate([stem_ids, suffix_ids]), lengths_to_offsets(
            lengths
        )
        ids = np.concatenate(
            [
                ids[concat_ranges(starts[chunk], lengths[chunk])]
                for chunk in np.array_split(indices, 16)
            ]
        )
        return EncodedBatch(
            vocabulary.indices,
            vocabulary.bounds,
            ids,
            lengths_to_offsets(lengths[indices])[::2].astype(np.int32),
        )

    def _encode_stems(
        self, tokenizer: Tokenizer, stems: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_words`, but skip normalisation and offset tracking, which dominate tokenization time."""
        tokenizer.normalizer, ids = None, []
        for start in range(0, len(stems), _WORDS_PER_CALL):
            batch = stems[start : start + _WORDS_PER_CALL]
            joined = pc.binary_join(list_array(batch, [0, len(batch)]), " ").to_pylist()
            ids.append(
                np.array(
                    tokenizer.encode_batch_fast(joined, add_special_tokens=False)[
                        0
                    ].ids,
                    np.uint32,
                )
            )
        ids = np.concatenate(ids)
        is_nonempty = byte_lengths(stems) > 0
        lengths = np.zeros(len(stems), np.int64)
        stem_indices = np.cumsum(self._ends_word[ids]) - self._ends_word[ids]
        lengths[is_nonempty] = np.bincount(stem_indices, minlength=is_nonempty.sum())[
            : is_nonempty.sum()
        ]
        return ids, lengths


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count per word."""
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(lengths)
