"""Tests for repeated passage removal, checked against a brute-force index of all sliding windows."""

import random

import numpy as np
import pytest

from mapstrata.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from mapstrata.llm.substrings import remove_repeated_passages
from mapstrata.llm.suffix_trees import SuffixTree
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    run_sql,
    words_in,
)


def assert_matches_brute_force(deduped_df, rows, window):
    def iter_windows(words):
        return enumerate(zip(*(words[i:] for i in range(window))))

    tokenized = [(row[0], words_in(row[1])) for row in rows]
    min_doc_ids = {}
    expected = []
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for _, passage in iter_windows(words):
            min_doc_ids.setdefault(passage, doc_id)
    for doc_id, words in tokenized:
        starts = [
            i
            for i, passage in iter_windows(words)
            if doc_id is not None and min_doc_ids[passage] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        expected.append(
            (
                doc_id,
                len(words),
                sorted(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )

    actual = []
    for row in collect_rows(deduped_df):
        removed = [
            pos for span in row.removed for pos in range(span["start"], span["end"])
        ]
        assert row.n_removed == len(removed) and all(
            a["end"] < b["start"] for a, b in zip(row.removed, row.removed[1:])
        )
        actual.append((row.doc_id, row.n_words, removed, words_in(row.text)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr) and any(
        removed for _, _, removed, _ in actual
    )


def test_sample_matches_reference_sql(spark, sample):
    assert_rows(
        repeated_passages(spark, sample.folder),
        run_sql(REPEATED_PASSAGES_SQL, sample.folder, "documents"),
    )


def test_suffixes_share_node_iff_prefixes_match():
    tree = SuffixTree(np.array(list(b"banana"), np.int32), np.arange(6), 4)
    for depth in range(1, 5):
        prefixes = ["banana"[i : i + depth] for i in range(6)]
        assert (
            len(set(prefixes))
            == len(set(tree.nodes(depth)))
            == len(set(zip(prefixes, tree.nodes(depth))))
        )


@pytest.mark.parametrize("max_suffixes", [20_000, 12])
def test_removes_shared_passages_and_near_duplicates_for_any_subtree_size(
    spark, max_suffixes
):
    passage = words_in(generate_text(1, 140))
    with_passage = [
        f"{generate_text(n, n % 9)}\n{' '.join(passage[n % 7 : 45 + n])}\t{generate_text(-n, n % 4)}"
        for n in range(2, 90)
    ]
    near_duplicates = [
        replace_random_words(generate_text(200, 400), n % 4, n) for n in range(10)
    ]
    rows = list(enumerate(random.Random(1).sample(with_passage + near_duplicates, 98)))
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), max_suffixes=max_suffixes),
        rows,
        50,
    )


@pytest.mark.parametrize(("window", "max_suffixes"), [(1, 10_000), (7, 40), (14, 30)])
def test_removes_overlapping_repeats_with_two_word_vocabulary(
    spark, window, max_suffixes
):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("ab", (3, 1), k=rng.randrange(120))))
        for n in range(60)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), window, max_suffixes),
        rows,
        window,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "one two three"),
        (2, " é\tone  two\nthree  stays\n\nhere one two three\n"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_rows(
        deduped_df.select("doc_id", "text"), [rows[0], (2, " é\tstays\n\nhere ")]
    )


def test_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs)
    assert deduped_df.columns == [*odd_docs.columns, "n_removed", "removed"]
    assert_matches_brute_force(
        deduped_df.filter("key = 'own' AND cut = 'own'"), EDGE_CASE_ROWS, 50
    )


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
