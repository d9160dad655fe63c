"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the retained rows with all columns of ``docs``, regardless
of their names. All stages accept an empty table, and long texts are never truncated.

Each stage evaluates the full output of the previous one. Line deduplication can mask a near-duplicate or a benchmark
item, so the next two stages also check the original version of each shortened text in ``documents``. Removed lines are
never restored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    site_quality,
)
from tickframe.llm.queries import END_ID, document_site_columns, tokenizer_path
from tickframe.llm.scratch import Scratch, stored
from tickframe.queries.inputs import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or whose text is null or blank.

    Duplicate rows are either all kept or all dropped. ``docs`` must have the nullable columns ``source`` and ``lang``,
    which are used as each document's host and path.
    """
    return site_quality.drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), *document_site_columns()
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, drop documents left empty, and recompute ``n_chars``.

    Null and short texts are unchanged, and identical rows are not deduplicated against each other.
    """
    deduped = line_dedup.drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest ID, from each group of exact and near-duplicates.

    Rows with no words or a null ID are always kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs, originals=read_table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose current or original text contains at least half of a benchmark item.

    Original texts are looked up by ID. Null and empty texts are kept.
    """
    benchmark, originals = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontamination.drop_contaminated(docs, benchmark, originals=originals)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece, with its token IDs.

    A null text is encoded as the end token alone.
    """
    pieces = packing.sequence_pieces(
        packing.pack_sequences(docs, tokenizer_path(), END_ID)
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "packed-corpus")
