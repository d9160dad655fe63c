"""Change the number or sizes of a corpus's shards while moving as few bytes as possible.

A shard is a list of Parquet files. A minimum-cost flow determines how many bytes move between each pair of shards.
Blocks of consecutive rows move from the end of the source shard, and only files that lose a block are rewritten. No
text is shuffled, and the driver holds one entry per file and per block, similar to Spark's own file index.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.llm.flow import Transfer, min_cost_flow
from tickframe.llm.ordering import with_preceding_aggregate
from tickframe.llm.scratch import Scratch
from tickframe.operators.joins import join_lookup

_MANIFEST_SCHEMA = "place bigint, shard int, file string, n_rows bigint, n_bytes bigint"


class ShardFile(NamedTuple):
    """A file in a shard, identified by its URI."""

    shard: int
    file: str
    n_rows: int
    n_bytes: int


class Block(NamedTuple):
    """A file's row range from ``first_row`` up to the next block, and its target shard."""

    file: str
    first_row: int
    shard: int


@dataclass(frozen=True)
class Layout:
    """The assignment of files to shards. Row order within a shard follows the order of ``files``."""

    schema: StructType
    files: Sequence[ShardFile]

    def shard_sizes(self) -> list[int]:
        sizes = [0] * (max((entry.shard for entry in self.files), default=-1) + 1)
        for entry in self.files:
            sizes[entry.shard] += entry.n_bytes
        return sizes

    def even_capacities(self, n_shards: int) -> list[int]:
        """Return capacities that sum to the total size and differ by at most one byte."""
        base_capacity, remainder = divmod(sum(self.shard_sizes()), n_shards)
        return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def document_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` plus one, treating null as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def table_layout(spark: SparkSession, path: str) -> Layout:
    """Map each non-empty file of an unpartitioned Parquet table with a ``text`` column to a shard, in name order."""
    df = spark.read.parquet(path)
    return Layout(
        df.schema,
        [ShardFile(shard, *sizes) for shard, sizes in enumerate(_file_sizes(df))],
    )


def load_layout(spark: SparkSession, path: str) -> Layout:
    """Load a layout saved by ``reshard``."""
    entries = sorted(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").collect()
    )
    return Layout(
        spark.read.parquet(f"{path}/schema").schema,
        [ShardFile(*entry[1:]) for entry in entries],
    )


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: Sequence[int],
    path: str,
    costs: np.ndarray | None = None,
) -> Layout:
    """Redistribute rows into shards with the given byte capacities, minimizing ``costs`` (see ``min_cost_flow``).

    New files are written to the new directory ``path``, followed by a manifest that references unchanged files in
    place. Existing files are never modified or deleted, so a failed run leaves the old layout intact.

    Documents aren't split. Each is assigned by its middle byte, so each end of a transfer is off by at most half a
    document, and with very long or very few documents a shard may stay empty. Rows are identified by their position in
    a file, so nulls, duplicate rows and columns of any name are preserved. An empty layout stays empty.
    """
    _read(spark, layout.schema, []).write.parquet(f"{path}/schema")
    blocks = _flow_to_blocks(
        spark, layout, min_cost_flow(layout.shard_sizes(), capacities, costs)
    )
    shard_by_file = {entry.file: entry.shard for entry in layout.files}
    affected_files = {
        block.file for block in blocks if block.shard != shard_by_file[block.file]
    }

    files = [entry for entry in layout.files if entry.file not in affected_files]
    if affected_files:
        files += _rewrite_blocks(
            spark,
            layout.schema,
            [block for block in blocks if block.file in affected_files],
            f"{path}/files",
        )
    files.sort(key=lambda entry: entry.shard)
    manifest = _frame(
        spark, [(index, *entry) for index, entry in enumerate(files)], _MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.parquet(f"{path}/manifest")
    return Layout(layout.schema, files)


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read each document as a ``row`` struct, with its ``shard`` and zero-based ``slot`` within that shard."""
    n_rows, file_offsets = defaultdict(int), []
    for entry in layout.files:
        file_offsets.append((entry.file, entry.shard, n_rows[entry.shard]))
        n_rows[entry.shard] += entry.n_rows
    df = _with_file_position(
        _read(spark, layout.schema, [entry.file for entry in layout.files])
    )
    df = join_lookup(
        df,
        _frame(spark, file_offsets, "file string, shard int, first_slot bigint"),
        ["file"],
    )
    return df.select(
        "shard", (F.col("first_slot") + F.col("row_index")).alias("slot"), "row"
    )


def _flow_to_blocks(
    spark: SparkSession, layout: Layout, flow: Sequence[Transfer]
) -> list[Block]:
    """Convert byte transfers into row blocks, reading only the files with bytes that move to another shard."""
    cuts = _byte_cuts(layout, flow)
    if not cuts:
        return []
    files = list(dict.fromkeys(file for file, _, _ in cuts))
    with Scratch(spark, "reshard") as scratch:
        file_indices = _frame(spark, list(enumerate(files)), "number int, file string")
        sizes = join_lookup(
            _with_file_position(_read(spark, layout.schema, files)),
            file_indices,
            ["file"],
        ).select(
            "file",
            "number",
            "row_index",
            document_size(F.col("row.text")).alias("size"),
        )
        sizes = with_preceding_aggregate(
            scratch.keep(sizes),
            ["number", "row_index"],
            "size",
            F.sum,
            F.try_add,
            scratch,
        )
        middle_byte = F.expr("ifnull(preceding, 0) + size div 2")
        block_starts = (
            _assign_shards(sizes, cuts, middle_byte)
            .groupBy("file", "shard")
            .min("row_index")
        )
        return sorted(
            Block(file, first_row, shard)
            for file, shard, first_row in block_starts.collect()
        )


def _byte_cuts(layout: Layout, flow: Sequence[Transfer]) -> list[tuple[str, int, int]]:
    """Return ``(file, byte offset, shard)`` split points for files that lose bytes. Offsets accumulate over these files."""
    cuts, offset, shard_key = [], 0, attrgetter("shard")
    outflows = {
        shard: list(transfers)
        for shard, transfers in itertools.groupby(flow, attrgetter("old"))
    }
    for shard, entries in itertools.groupby(
        sorted(layout.files, key=shard_key), shard_key
    ):
        _, targets, amounts = zip(
            *sorted(outflows[shard], key=lambda transfer: transfer.new != transfer.old)
        )
        bounds, file_start = [0, *itertools.accumulate(amounts)], 0
        for entry in entries:
            file_cuts = [
                (entry.file, offset + max(start - file_start, 0), target)
                for target, start, end in zip(targets, bounds, bounds[1:])
                if start < file_start + entry.n_bytes and end > file_start
            ]
            if file_cuts[-1][2] != shard:
                cuts += file_cuts
                offset += entry.n_bytes
            file_start += entry.n_bytes
    return cuts


def _rewrite_blocks(
    spark: SparkSession, schema: StructType, blocks: list[Block], path: str
) -> list[ShardFile]:
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    df = _with_file_position(
        _read(spark, schema, sorted({block.file for block in blocks}))
    )
    assigned = _assign_shards(df, blocks, F.col("row_index"))
    assigned.select("row.*", F.col("shard").alias(partition_col)).write.parquet(
        path, partitionBy=partition_col
    )
    written_files = _file_sizes(spark.read.schema(schema).parquet(path))
    return [
        ShardFile(int(unquote(file).split("/")[-2].partition("=")[2]), file, *sizes)
        for file, *sizes in written_files
    ]


def _assign_shards(
    df: DataFrame, starts: Sequence[tuple[str, int, int]], position: Column
) -> DataFrame:
    """Add ``shard`` from the file's last ``(file, start, shard)`` at or before ``position``. Starts must be ascending."""
    routes = [
        (file, [{"start": start, "shard": shard} for _, start, shard in entries])
        for file, entries in itertools.groupby(starts, lambda entry: entry[0])
    ]
    lookup = _frame(
        df.sparkSession,
        routes,
        "file string, routes array<struct<start: bigint, shard: int>>",
    )
    candidates = F.filter("routes", lambda route: route["start"] <= position)
    return (
        join_lookup(df, lookup, ["file"])
        .withColumn("shard", F.element_at(candidates, -1)["shard"])
        .drop("routes")
    )


def _file_sizes(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        _with_file_position(df)
        .groupBy("file")
        .agg(F.count("*"), F.sum(document_size(F.col("row.text"))))
        .collect()
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
        F.struct("*").alias("row"),
    )


def _read(spark: SparkSession, schema: StructType, files: Sequence[str]) -> DataFrame:
    """Read Parquet files by URI. Paths are decoded and escaped because Spark reports URIs but expects glob patterns."""
    return spark.read.schema(schema).parquet(
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files)
    )


def _frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
