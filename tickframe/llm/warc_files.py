"""Read directories of WARC files into a DataFrame with one record per row.

Spark's text reader streams and decompresses each file, splitting it at every line that starts with ``WARC/``. A payload
may also contain such a line, so the chunks are reassembled using each record's declared length. A task buffers one
batch of records at a time rather than a whole file.
"""

import itertools
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_END = b"\n"
_RECORD_START = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*0*(\d{1,9})\b", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read each ``record`` of the ``.warc.gz`` and ``.warc`` files in ``input_dir``, for ``parse_records``.

    ``file`` is the source URI and ``offset`` the record's uncompressed byte offset. Every byte is in exactly one row.
    A record with an incorrect declared length ends at the next ``WARC/`` line, so other records are unaffected. Any
    data before a file's first record becomes a separate row. Empty files and directories produce no rows. A corrupt
    compressed file fails the job, unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    compressed_df, uncompressed_df = (
        _pieces(spark, input_dir, pattern) for pattern in ("*.warc.gz", "*.warc")
    )
    # Gzip files aren't splittable, but an uncompressed file can span tasks, so its chunks must be regrouped and sorted.
    uncompressed_df = uncompressed_df.repartition("file").sortWithinPartitions(
        "file", "split_start", "place"
    )
    return compressed_df.union(uncompressed_df).mapInArrow(
        _record_batches, "file string, offset bigint, record binary"
    )


def _pieces(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    separator = (_LINE_END + _RECORD_START).decode()
    return spark.read.text(
        input_dir, lineSep=separator, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("piece"),
    )


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["file"].to_pylist(), batch["piece"].to_pylist())
    )
    rows, n_bytes = [], 0
    for file, file_chunks in itertools.groupby(chunks, itemgetter(0)):
        offset = 0
        for record in _assemble_records(
            _restore_separators(chunk for _, chunk in file_chunks)
        ):
            rows.append({"file": file, "offset": offset, "record": record})
            offset += len(record)
            n_bytes += len(record)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _restore_separators(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Restore the separator bytes that the text reader stripped between a file's chunks."""
    prefix = b""
    for chunk, next_chunk in itertools.pairwise(itertools.chain(chunks, [None])):
        yield prefix + chunk + (b"" if next_chunk is None else _LINE_END)
        prefix = _RECORD_START


def _assemble_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Concatenate consecutive chunks that total exactly the size declared by the first; otherwise yield it alone."""
    pushback_stack = []

    def read_chunk() -> bytes | None:
        return pushback_stack.pop() if pushback_stack else next(chunks, None)

    for first_chunk in iter(read_chunk, None):
        lookahead = []
        remaining_bytes = _declared_size(first_chunk) - len(first_chunk)
        while remaining_bytes > 0 and (chunk := read_chunk()) is not None:
            lookahead.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes == 0:
            yield b"".join([first_chunk, *lookahead])
        else:
            pushback_stack.extend(reversed(lookahead))
            yield first_chunk


def _declared_size(chunk: bytes) -> int:
    """Return a record's size in bytes (header, block and both blank lines); 0 if its length is missing or >= 1 GB."""
    n_header_bytes = chunk.find(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(chunk, 0, max(n_header_bytes, 0))
    return (
        n_header_bytes + int(length_match[1]) + 2 * len(_BLANK_LINE)
        if length_match
        else 0
    )
