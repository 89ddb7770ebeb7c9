"""Tests for the predefined jobs on a corpus where every text is null."""

import pytest

from mapstrata.llm import queries
from tests.compare import assert_rows
from tests.llm.corpora import documents


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        (queries.source_mix, "taken", 0),
        (queries.language_predictions, "lang_pred", "und"),
        (queries.near_duplicate_classes, "n_links", 2),
        (queries.repeated_passages, "n_words", 0),
        (queries.balanced_shards, "size", 1),
    ],
)
def test_handles_all_null_texts(spark, tmp_path, job, column, value):
    documents(spark, [(1,), (2,), (3,)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        job(spark, str(tmp_path)).select("doc_id", column),
        [(doc_id, value) for doc_id in (1, 2, 3)],
    )
