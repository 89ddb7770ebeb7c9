"""Tests for word tokenization and hashing in Arrow batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mapstrata.llm.arrays import iter_groups, slices_by_weight
from mapstrata.llm.words import Words
from tests.llm.corpora import words_in

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaaaab\x00é \t\n\x0b\x1c ", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_ids_and_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_in(text)]
    assert words.counts.tolist() == [len(words_in(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    for values in (words.numbers(), words.hashes()):
        assert len(set(values)) == len(set(expected)) == len(set(zip(values, expected)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shingles_do_not_cross_text_boundaries(texts):
    words = Words(pa.array(texts, pa.string()))
    tokenized = list(map(words_in, texts))
    expected = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized
        for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    for values in (
        words.shingle_hashes(3)[0].tolist(),
        list(map(tuple, words.shingle_rows(3)[0])),
    ):
        assert len(values) == len(expected)
        assert len(set(values)) == len(set(expected)) == len(set(zip(values, expected)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_iter_groups_yields_complete_groups_across_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    actual = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_oversized_item_ends_its_slice():
    assert list(slices_by_weight(np.array([1, 1, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
