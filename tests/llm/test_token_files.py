"""Lossless round-trip tests for the entropy coder and the token store."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import collect_records
from tests.llm.builders import create_docs_df, generate_text
from tickframe.llm.queries import END_ID, tokenizer_path
from tickframe.llm.rans import CorruptBlock, FrequencyTable, decode_block, encode_block
from tickframe.llm.token_files import read_token_store, write_token_store

IDS = np.random.default_rng(1).zipf(1.2, 100_000) % 70_000
TABLE = FrequencyTable.from_counts(np.bincount(IDS))


@pytest.mark.parametrize("n_tokens", [0, 1, 511, 512, 513, 1025, 4096, 100_000])
@pytest.mark.parametrize("max_lanes", [3, 2048])
def test_blocks_of_any_length_round_trip(n_tokens, max_lanes):
    assert (
        decode_block(encode_block(IDS[:n_tokens], TABLE, max_lanes), TABLE).tolist()
        == IDS[:n_tokens].tolist()
    )


@pytest.mark.parametrize("counts", [[0, 9], [10**15, 1, 0, 1]])
def test_single_symbol_and_highly_skewed_distributions_round_trip(counts):
    table = FrequencyTable.from_counts(np.array(counts))
    ids = np.tile(np.flatnonzero(counts), 900)
    assert (decode_block(encode_block(ids, table), table) == ids).all()
    with pytest.raises(ValueError, match="no slot"):
        encode_block(np.array([counts.index(0)]), table)


def test_encoded_size_is_close_to_entropy():
    assert (
        8 * len(encode_block(IDS, TABLE))
        < 1.04 * -np.log2(np.bincount(IDS)[IDS] / len(IDS)).sum()
    )


def test_corruption_is_detected_and_isolated_to_its_segment():
    block = encode_block(IDS[:20_000], TABLE, max_lanes=4)
    # These blocks are intentionally corrupted.
    flipped = bytearray(block)
    flipped[len(block) // 2] ^= 1
    for corrupted in (
        bytes(flipped),
        block[:-8],
        block[:-1],
        block[:30],
        b"",
        b"x" + block[1:],
    ):
        with pytest.raises(CorruptBlock):
            decode_block(corrupted, TABLE)
    with pytest.raises(CorruptBlock):
        decode_block(block, FrequencyTable.from_counts(np.bincount(IDS) + 1))
    for start, stop in ((0, 5), (2047, 4097), (15_000, 20_000), (2048, 2048)):
        assert (
            decode_block(bytes(flipped), TABLE, start, stop).tolist()
            == IDS[start:stop].tolist()
        )


def test_store_contains_all_documents_in_id_order(spark, tmp_path, plain_ids):
    rows = [
        (None, "No id."),
        (-5, None),
        (0, ""),
        (1, generate_text(30_000, 1)),
        (2, "Twice, 字😀."),
        (2, "Twice, 字😀."),
    ]
    rows += [(3 * i, generate_text(i, i)) for i in range(1, 200)]
    path = str(tmp_path / "store")
    write_token_store(
        create_docs_df(spark, rows[::-1]),
        path,
        tokenizer_path(),
        END_ID,
        block_bytes=8_000,
        file_bytes=40_000,
    )

    tokenized_docs = [plain_ids(text) for _, text in rows]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(token_ids),
            "token_ids": np.array(token_ids, "<u4").tobytes(),
        }
        for (doc_id, _), token_ids, start in zip(
            rows,
            tokenized_docs,
            itertools.accumulate(map(len, tokenized_docs), initial=0),
        )
    ]
    assert collect_records(read_token_store(spark, path), "start") == expected
    for min_id, max_id in ((100, 400), (-9, 0), (301, 302)):
        expected_in_range = [
            row for row in expected[1:] if min_id <= row["doc_id"] <= max_id
        ]
        assert (
            collect_records(read_token_store(spark, path, (min_id, max_id)), "start")
            == expected_in_range
        )

    files = sorted((tmp_path / "store" / "blocks").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 2 and stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_texts_with_duplicate_id_are_all_stored_in_deterministic_order(
    spark, tmp_path, plain_ids
):
    rows = [(7, generate_text(30, seed)) for seed in range(40)]
    stores = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        write_token_store(
            create_docs_df(spark, input_rows),
            str(tmp_path / name),
            tokenizer_path(),
            END_ID,
            file_bytes=4_000,
        )
        stores.append(
            [
                row["token_ids"]
                for row in collect_records(
                    read_token_store(spark, str(tmp_path / name)), "start"
                )
            ]
        )
    assert stores[0] == stores[1]
    assert sorted(stores[0]) == sorted(
        np.array(plain_ids(text), "<u4").tobytes() for _, text in rows
    )


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(
        create_docs_df(spark, []), str(tmp_path), tokenizer_path(), END_ID
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            create_docs_df(spark, [(1, "text")]),
            str(tmp_path),
            tokenizer_path(),
            END_ID,
        )
