"""Tests for filters that also evaluate a document's original text from before line removal."""

from collections import Counter

from tests.builders import collect_records
from tests.llm.builders import create_docs_df, generate_text
from tickframe.llm.jaccard_join import drop_near_duplicates
from tickframe.llm.versions import Versions


def count_documents(docs):
    return Counter((row["doc_id"], row["text"]) for row in collect_records(docs))


def test_includes_original_only_for_rows_with_removed_lines(spark):
    long_lines = [f"line {number}" for number in range(50_000)]
    restored = [(1, "a\nb\nc"), (2, "d\ne"), (3, "\n".join(long_lines))]
    shortened = [(1, "a\nc"), (2, "e"), (2, "e"), (3, "\n".join(long_lines[3:]))]
    original_rows = [
        (4, "same"),
        (5, "other"),
        (6, "a\n\nb"),
        (7, "a\n"),
        (8, None),
        (None, "a\nb"),
        (9, "gone"),
    ]
    current_rows = [
        (4, "same"),
        (5, "unrelated"),
        (6, ""),
        (7, None),
        (8, "a"),
        (None, "a"),
        (10, "new"),
    ]
    duplicate_id_originals = [(11, "a\nb"), (11, "a\nc"), (12, "a\nb")]
    duplicate_id_rows = [(11, "a"), (12, "a"), (12, "b")]
    rows = shortened + current_rows + duplicate_id_rows
    docs = create_docs_df(
        spark,
        ((*row, 0, 0, 0) for row in rows),
        "original int, current int, document int",
    )

    versions = Versions(
        docs,
        create_docs_df(
            spark, [*restored, restored[0], *original_rows, *duplicate_id_originals]
        ),
    )
    assert count_documents(versions.texts) == Counter(
        (doc_id, text or "") for doc_id, text in rows + restored
    )


def test_either_table_may_be_empty(spark):
    non_empty_df = create_docs_df(spark, [(1, "a")])
    empty_df = create_docs_df(spark, [])
    assert count_documents(Versions(non_empty_df, empty_df).texts) == {(1, "a"): 1}
    assert Versions(empty_df, non_empty_df).texts.isEmpty()


def test_deduplicates_on_either_version_and_ignores_self_matches(spark):
    body = generate_text(300, 1)
    shared_text = generate_text(100, 2)
    dropped_text = generate_text(300, 3)
    trimmed = {doc_id: generate_text(200, doc_id) for doc_id in range(10, 20)}
    expected = {1: body, 3: shared_text, 6: "All that is left", **trimmed}
    originals = {
        1: body,
        2: f"{body}\nA copy at first",
        3: f"{generate_text(300, 4)}\n{shared_text}",
        4: f"{generate_text(300, 5)}\n{shared_text}",
        5: dropped_text,
        6: f"{dropped_text}\nAll that is left",
        **{doc_id: f"{text}\nfooter" for doc_id, text in trimmed.items()},
    }
    docs = create_docs_df(
        spark,
        [
            *expected.items(),
            (2, "A copy at first"),
            (4, shared_text),
            (10, trimmed[10]),
        ],
    )
    assert count_documents(
        drop_near_duplicates(docs, originals=create_docs_df(spark, originals.items()))
    ) == Counter(expected.items())
