"""Predefined full-table corpus queries with the signature ``query(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    decontamination,
    documents,
    jaccard_join,
    line_dedup,
    packing,
    periodic_runs,
    quality_rules,
    resharding,
    site_quality,
    substring_dedup,
    token_files,
    url_filter,
    whitening,
)
from tickframe.queries.inputs import read_table, table_path
from tickframe.runtime import scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
N_SHARDS = 16
N_COMPONENTS = 32
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the queries' tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(directory, TOKENIZER_FILE)


def document_site_columns() -> tuple[Column, Column]:
    """Return the source and language columns as substitutes for host and path, since ``documents`` has no URL."""
    return F.col("source"), F.col("lang")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, given its text and site, and whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return (
        site_quality.score_quality(docs, labels, *document_site_columns())
        .select("document.doc_id", "*")
        .drop("document")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus from each document, and report what was removed."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard ``documents`` into 16 shards of nearly equal byte size, then read back each row's shard and slot."""
    old_layout = resharding.table_layout(spark, table_path(data_dir, "documents"))
    new_layout = resharding.reshard(
        spark,
        old_layout,
        old_layout.even_capacities(N_SHARDS),
        scratch_path(spark, "shards"),
    )
    return resharding.read_shards(spark, new_layout).select(
        "row.doc_id",
        resharding.document_size(F.col("row.text")).alias("size"),
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    sequences = packing.pack_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_path(), END_ID
    )
    return packing.sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    path = scratch_path(spark, "token-store")
    token_files.write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer_path(), END_ID
    )
    decoded = token_files.read_token_store(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, its distances from its language's corpus reference, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.fit_references(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = substring_dedup.dedup_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", documents.words_digest().alias("kept_sha256")
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of periodic runs of at least 12 words, and its longest run."""
    return periodic_runs.run_report(
        periodic_runs.collapse_runs(read_table(spark, data_dir, "documents"))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid vector in ``embeddings`` onto the top 32 principal components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), N_COMPONENTS)[1]
