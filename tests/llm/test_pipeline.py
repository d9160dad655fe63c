"""Test the pipeline on a small corpus with a synthetic case targeting each stage."""

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import create_df, collect_records
from tests.llm.builders import create_docs_df, generate_text
from tickframe.llm.scratch import stored

ITEM = generate_text(40, 900)
FOOTER = "\n".join(generate_text(12, seed) for seed in (901, 902, 903))
ITEM_LINES = [generate_text(12, seed) for seed in range(910, 914)]
CLEAN_DOCS = {doc_id: generate_text(150, doc_id) for doc_id in range(40)}
# The low-quality documents are deliberately corrupted.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(150, doc_id).upper().replace(" ", "!! ")
    for doc_id in range(40, 60)
}
EDGE_CASE_DOCS = {
    60: f"{generate_text(100, 60)}\n{FOOTER}",
    61: f"{generate_text(100, 61)}\n{FOOTER}",
    62: FOOTER,
    63: CLEAN_DOCS[3],
    64: CLEAN_DOCS[4] + " More.",
    65: f"{generate_text(100, 65)} {ITEM}",
    66: None,
    67: "",
    68: generate_text(20_000, 68),
    None: generate_text(150, 69),
}


@pytest.fixture
def folder(spark, tmp_path):
    """Create a data directory with the ``labels`` and ``benchmark`` tables, but no ``documents`` table."""
    labels = (
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in range(0, 60, 2)
    )
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items = [
        {"item_id": 1, "text": ITEM},
        {"item_id": 2, "text": "\n".join(ITEM_LINES)},
    ]
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def documents(spark, folder, rows):
    """Write the rows to ``folder`` as the ``documents`` table and return them as a DataFrame."""
    docs = create_docs_df(
        spark,
        ((*row, None, "site", 0) for row in rows),
        "lang string, source string, n_chars bigint",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_each_stage_affects_only_its_target_documents(spark, folder, plain_ids):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS
    docs = documents(spark, folder, [*texts.items(), (7, CLEAN_DOCS[7])])
    dtypes = docs.dtypes
    dropped_ids_by_stage = [{*LOW_QUALITY_DOCS, 66, 67}, {62}, {63, 64}, {65}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = stored(stage(spark, docs, folder), "test")
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        texts |= {61: generate_text(100, 61)} if name == "line_dedup" else {}
        assert (
            docs.dtypes == dtypes
            and {row["doc_id"]: row["text"] for row in collect_records(docs)} == texts
        ), name
    assert sorted(row["n_chars"] for row in collect_records(docs)) == sorted(
        map(len, texts.values())
    )

    pieces = collect_records(
        corpus_pipeline.pack(spark, docs, folder), "sequence_id", "offset"
    )
    expected = [
        token
        for doc_id in sorted(texts, key=lambda i: -1 if i is None else i)
        for token in plain_ids(texts[doc_id])
    ]
    assert (
        np.frombuffer(b"".join(piece["token_ids"] for piece in pieces), "<u4").tolist()
        == expected
    )


def test_line_dedup_does_not_mask_near_duplicates_or_contamination(
    spark, folder, plain_ids
):
    lines = [generate_text(30, seed) for seed in range(920, 930)]
    retained_docs = CLEAN_DOCS | {70: "\n".join(lines), 74: EDGE_CASE_DOCS[60]}
    masked_docs = {
        71: "\n".join([*lines[:-1], lines[-1] + " More."]),
        72: "\n".join([generate_text(100, 72), *ITEM_LINES[:3]]),
        73: "\n".join([generate_text(100, 73), *ITEM_LINES]),
    }
    documents(
        spark,
        folder,
        (
            retained_docs | LOW_QUALITY_DOCS | masked_docs | {75: EDGE_CASE_DOCS[61]}
        ).items(),
    )

    pieces = collect_records(
        corpus_pipeline.run(spark, folder), "sequence_id", "offset"
    )
    assert {piece["doc_id"] for piece in pieces} == {*retained_docs, 75}
    expected = [
        token
        for text in (*retained_docs.values(), generate_text(100, 61))
        for token in plain_ids(text)
    ]
    assert (
        np.frombuffer(b"".join(piece["token_ids"] for piece in pieces), "<u4").tolist()
        == expected
    )


def test_stages_after_quality_filter_keep_null_and_empty_texts(spark, folder):
    rows = [(1, None), (2, ""), (3, None), (4, "")]
    docs = documents(spark, folder, rows)
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert [
            (row["doc_id"], row["text"]) for row in collect_records(docs, "doc_id")
        ] == rows, name
    assert [
        piece["length"]
        for piece in collect_records(corpus_pipeline.pack(spark, docs, folder))
    ] == [1] * 4


def test_empty_input_produces_empty_output(spark, folder):
    documents(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
