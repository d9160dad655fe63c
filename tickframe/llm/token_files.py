"""Store a tokenized corpus as entropy-coded blocks that can be decoded in parallel.

A store is a directory of three Parquet tables, so Spark can commit it on any file system and tolerate executor loss:

``frequencies``
    The corpus-wide token frequency table used to encode all blocks.
``blocks``
    The documents in id order; the output of one task is a run. Each row is a block of whole documents in the
    ``tickframe.llm.rans`` format, with their ids and lengths.
``runs``
    The starting token offset of each run. It is written last; a store without it can't be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.arrays import Lists, rebatch_by_size, sizes_to_offsets, raw_values
from tickframe.llm.ordering import range_partition_by_id
from tickframe.llm.rans import FrequencyTable, decode_block, encode_block
from tickframe.llm.scratch import Scratch
from tickframe.llm.tokenizing import broadcast_encoder
from tickframe.runtime import share, repartition_small_scan

_BLOCK_SCHEMA = (
    "run int, start_in_run bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, block binary"
)
_TOKENIZING_BYTES = 8 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_bytes: int = 4 << 20,
    file_bytes: int = 16 << 20,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the token ids to a new store sorted by ``doc_id``.

    ``block_bytes`` and ``file_bytes`` are uncompressed sizes. A null or empty text is stored as just ``eos_id``, and
    an oversized text enlarges its block. Null ids sort first, duplicate rows are preserved, and empty input gives an
    empty store. Different texts with the same id are stored consecutively in a deterministic order. An existing store
    is never overwritten.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, eos_id)
    id_type = encoder.value.narrow_type

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", _TOKENIZING_BYTES):
            ids = encoder.value.encode(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids.to_binary_array()}
            )

    with Scratch(spark, "tokens") as scratch:
        texts = repartition_small_scan(
            docs.select(documents.doc_id(), documents.text())
        )
        tokenized = scratch.keep(
            texts.mapInArrow(tokenize, "doc_id bigint, ids binary")
        )
        freq_table = FrequencyTable.from_counts(
            _count_token_ids(tokenized, id_type, encoder.value.n_ids)
        )
        _write_frequency_table(spark, freq_table, f"{path}/frequencies")
        blocks = _encode_blocks(
            range_partition_by_id(tokenized, "ids", file_bytes),
            freq_table,
            id_type,
            block_bytes,
        )
        writer = blocks.write.option("maxRecordsPerFile", file_bytes // block_bytes + 2)
        writer.parquet(f"{path}/blocks", compression="none")

    # The unpartitioned window is safe: there is one row per task, and at most ``MAX_PARTITIONS`` tasks.
    run_start = F.sum("n_tokens").over(Window.orderBy("run")) - F.col("n_tokens")
    runs = (
        _read_blocks(spark, path)
        .groupBy("run")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    runs.withColumn("run_start", run_start).write.parquet(f"{path}/runs")


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``token_ids`` (little-endian uint32).

    With an inclusive ``id_range``, only the blocks and segments containing those documents are decoded. A corrupt
    block fails the job with ``CorruptBlock``.
    """
    broadcast_table = share(
        spark,
        FrequencyTable(_collect_frequencies(spark.read.parquet(f"{path}/frequencies"))),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = row["doc_ids"].values
            start, end = (
                _find_id_range(doc_ids, *id_range) if id_range else (0, len(doc_ids))
            )
            offsets = sizes_to_offsets(row["doc_lengths"].values.to_numpy())[
                start : end + 1
            ]
            ids = decode_block(
                row["block"].as_py(),
                broadcast_table.value,
                int(offsets[0]),
                int(offsets[-1]),
            )
            yield pa.record_batch(
                {
                    "run": pa.repeat(row["run"], end - start),
                    "doc_id": doc_ids[start:end],
                    "start_in_run": row["start_in_run"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": Lists(ids, offsets - offsets[0]).to_binary_array(),
                }
            )

    blocks = _read_blocks(spark, path)
    if id_range:
        blocks = blocks.where(
            (F.col("last_doc_id") >= id_range[0])
            & (F.col("first_doc_id") <= id_range[1])
        )
    return (
        blocks.mapInArrow(
            decode,
            "run int, doc_id bigint, start_in_run bigint, n_tokens bigint, token_ids binary",
        )
        .join(
            F.broadcast(spark.read.parquet(f"{path}/runs").select("run", "run_start")),
            "run",
        )
        .select(
            "doc_id",
            (F.col("run_start") + F.col("start_in_run")).alias("start"),
            "n_tokens",
            "token_ids",
        )
    )


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in rebatch_by_size(batches, "ids"):
            counts += np.bincount(
                raw_values(chunk["ids"], id_type).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id bigint, frequency bigint"
    )
    return _collect_frequencies(
        counts.groupBy("token_id").agg(F.sum("frequency").alias("frequency"))
    )


def _collect_frequencies(frequencies: DataFrame) -> np.ndarray:
    """Collect frequencies to the driver as an array indexed by token id. The vocabulary size bounds the row count."""
    table = frequencies.toArrow()
    ids = table["token_id"].to_numpy()
    values = np.zeros(ids.max(initial=0) + 1, np.int64)
    values[ids] = table["frequency"].to_numpy()
    return values


def _write_frequency_table(
    spark: SparkSession, table: FrequencyTable, path: str
) -> None:
    rows = pa.table(
        {
            "token_id": np.arange(len(table.frequencies)),
            "frequency": table.frequencies.astype(np.int64),
        }
    )
    spark.createDataFrame(rows).coalesce(1).write.parquet(path)


def _encode_blocks(
    runs: DataFrame, table: FrequencyTable, id_type: np.dtype, block_bytes: int
) -> DataFrame:
    broadcast_table = share(runs.sparkSession, table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunk in rebatch_by_size(batches, "ids", block_bytes):
            ids = raw_values(chunk["ids"], id_type)
            doc_ids = chunk["doc_id"]
            yield pa.record_batch(
                {
                    "run": chunk["partition"][:1],
                    "start_in_run": [start],
                    "n_tokens": [len(ids.values)],
                    "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
                    "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "doc_lengths": [ids.sizes],
                    "block": [encode_block(ids.values, broadcast_table.value)],
                }
            )
            start += len(ids.values)

    return runs.mapInArrow(encode, _BLOCK_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _find_id_range(doc_ids: pa.Array, min_id: int, max_id: int) -> tuple[int, int]:
    """Return the slice bounds of an inclusive id range in ``doc_ids``, which is sorted ascending with nulls first."""
    non_null_ids = doc_ids.drop_null().to_numpy()
    start = np.searchsorted(non_null_ids, min_id)
    end = np.searchsorted(non_null_ids, max_id, "right")
    return doc_ids.null_count + int(start), doc_ids.null_count + int(max(start, end))
