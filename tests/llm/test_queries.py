"""Test the built-in corpus queries on the sample tables against DuckDB or direct tokenizer output."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import collect_records
from tests.comparing import assert_same_rows, connect_duckdb
from tickframe.llm import queries, queries_sql


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def ids(texts, plain_ids):
    return {
        doc_id: np.array(plain_ids(text), "<u4")
        for doc_id, text in sorted(texts.items())
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["urls", "near_duplicates"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(
        query(spark, data_dir), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def test_flags_documents_containing_benchmark_items_with_few_false_positives(
    spark, data_dir, texts
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = {
        row["doc_id"]
        for row in collect_records(queries.benchmark_contamination(spark, data_dir))
        if row["contaminated"]
    }
    assert (
        expected
        and expected <= flagged
        and len(flagged - expected) <= len(expected) / 4
    )


def test_quality_predictions_agree_with_labels(spark, data_dir, texts):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_records(queries.quality_posteriors(spark, data_dir))
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert set(predictions) == set(texts) and sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.9 * len(labels)


def test_line_dedup_empties_later_duplicates_and_leaves_most_texts_unchanged(
    spark, data_dir, texts
):
    deduped = {
        row["doc_id"]: row["text"]
        for row in collect_records(queries.deduplicated_lines(spark, data_dir))
    }
    first_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_ids[text] < doc_id and sum(map(bool, text.split("\n"))) >= 3
    ]
    assert duplicate_ids and not any(
        deduped[doc_id].strip() for doc_id in duplicate_ids
    )
    assert (
        sum(deduped[doc_id] == text for doc_id, text in texts.items()) > len(texts) / 2
    )


def test_shards_are_balanced_and_contain_each_document_once(spark, data_dir, texts):
    rows = collect_records(queries.balanced_shards(spark, data_dir), "doc_id")
    sizes = Counter()
    assert [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert sorted(sizes) == list(range(16))
    assert max(abs(size - sizes.total() / 16) for size in sizes.values()) <= max(
        row["size"] for row in rows
    )


def test_packed_pieces_contain_each_token_once_with_little_padding(
    spark, data_dir, ids
):
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in collect_records(
        queries.packed_pieces(spark, data_dir), "sequence_id", "offset"
    ):
        doc_id, start, length = piece["doc_id"], piece["start"], piece["length"]
        assert (start, piece["offset"]) == (
            doc_offsets[doc_id],
            sequence_lengths[piece["sequence_id"]],
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(ids[doc_id][start:][:length]),
            len(ids[doc_id]),
        )
        doc_offsets[doc_id] += length
        sequence_lengths[piece["sequence_id"]] += length
    assert list(doc_offsets.items()) == [
        (doc_id, len(tokens)) for doc_id, tokens in ids.items()
    ]
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)


def test_stored_token_ids_match_tokenizer(spark, data_dir, ids):
    starts = itertools.accumulate(map(len, ids.values()), initial=0)
    assert [
        tuple(row.values())
        for row in collect_records(queries.stored_token_ids(spark, data_dir), "doc_id")
    ] == [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]
