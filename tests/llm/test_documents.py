"""Test removing documents from a table by key."""

import pytest

from tests.builders import collect_records
from tests.llm.builders import create_docs_df
from tickframe.llm import documents

ROWS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(300)),
    (3, "another text"),
    (4, "text 4"),
    (None, None),
]


@pytest.mark.parametrize(
    "bitmap_words", [1, 1 << 19], ids=["full bitmap", "sparse bitmap"]
)
def test_removes_exactly_the_rejected_rows(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(documents, "_BITMAP_WORDS", bitmap_words)
    docs = create_docs_df(spark, ROWS)
    rejected = [*ROWS[:300:3], (None, None), (999, "absent")]
    filtered_df = documents.without(
        docs, documents.with_document_key(create_docs_df(spark, rejected))
    )
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(
        (row["doc_id"], row["text"]) for row in collect_records(filtered_df)
    ) == sorted(row for row in ROWS if row not in rejected)


def test_join_prefilter_is_selective(spark):
    keyed_df = documents.with_document_key(create_docs_df(spark, ROWS))
    candidates, non_candidates = documents.split_by_candidate_keys(
        keyed_df, keyed_df.where("document.doc_id < 3")
    )
    assert (candidates.count(), non_candidates.count()) == (3, len(ROWS) - 3)
