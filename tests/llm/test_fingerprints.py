"""Tests for one-permutation MinHash fingerprints."""

import re

import numpy as np
import pytest

from mapstrata.frames import evaluate_once
from mapstrata.llm.fingerprints import Fingerprinter
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, words_in


def estimate_similarities(spark, fingerprinter, n_shared, n_unique):
    """Estimate Jaccard similarity for 300 text pairs with `n_shared` common shingles and `n_unique` more per text."""

    def make_text(pair, side):
        shared = [f"{pair}-{n}" for n in range(n_shared + fingerprinter.n_words - 1)]
        return " ".join(shared + [f"{pair}{side}{n}" for n in range(n_unique)])

    pairs_df = spark.createDataFrame(
        [(make_text(i, "a"), make_text(i, "b")) for i in range(300)],
        "a string, b string",
    )
    fingerprints_df = evaluate_once(
        pairs_df,
        left=fingerprinter.fingerprint("a"),
        right=fingerprinter.fingerprint("b"),
    )
    return np.array(
        fingerprints_df.selectExpr(fingerprinter.likeness("left", "right")).collect()
    )


@pytest.mark.parametrize(("n_shared", "n_own"), [(2, 1), (20, 20), (800, 100)])
@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(
    spark, bits, n_shared, n_own
):
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), n_shared, n_own)
    assert (
        estimates.mean() == pytest.approx(n_shared / (n_shared + 2 * n_own), abs=0.015)
        and estimates.std() < 0.08
    )


def test_similarity_of_identical_and_unrelated_texts(spark):
    fingerprinter = Fingerprinter(n_words=2, n_bins=64, bits=16)
    assert (
        estimate_similarities(spark, fingerprinter, 30, 0).min() == 1
        and estimate_similarities(spark, fingerprinter, 0, 30).max() < 0.05
    )


def test_each_bin_stores_low_bits_of_min_hash(spark):
    hashes = (
        spark.range(2000)
        .selectExpr("shiftrightunsigned(xxhash64(string(id)), 2)")
        .collect()
    )
    min_hashes = [
        min(value for (value,) in hashes if value >> 57 == bin_index)
        for bin_index in range(32)
    ]
    fingerprint = Fingerprinter(n_words=1, n_bins=32, bits=8).fingerprint(
        "array_join(sequence(0, 1999), ' ')"
    )
    assert (
        spark.range(1).selectExpr(fingerprint).first()[0]
        == bytes(value & 255 for value in min_hashes).hex()
    )


def test_fingerprints_edge_case_rows_without_python_udfs(odd_docs):
    result_df = Fingerprinter().with_fingerprint(odd_docs)
    assert not re.search(
        "EvalPython|InArrow|InPandas",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = collect_rows(result_df)
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        re.fullmatch("[0-9a-f]{256}", row.fingerprint) for row in actual
    )
    distinct_pairs = {
        (frozenset(words_in(row.text)), row.fingerprint) for row in actual
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint for _, fingerprint in distinct_pairs})
    )


def test_empty_input(no_docs):
    assert Fingerprinter().with_fingerprint(no_docs).collect() == []
