"""Join keys and join helpers for document DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Number of 64-bit words in the document prefilter bitmap, which is also the maximum number of broadcast rows.
_BITMAP_WORDS = 1 << 19


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def words_digest() -> Column:
    """Return the hex SHA-256 of the text's words joined by single spaces, so whitespace differences are ignored."""
    return F.sha2(F.trim(F.regexp_replace(text(), r"[\x09-\x0D]\s*| \s+", " ")), 256)


def document_key() -> Column:
    """Return a composite key of id and text hash, which identifies a document even if its id is null or reused.

    Only duplicate rows share a key. Keys sort by id, nulls first.
    """
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key, with all input columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, so that the plan is the same at any scale."""
    return df.hint("merge")


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``document`` may be in ``keys`` and definite misses.

    Only the first group needs a join, which avoids shuffling every text to look up a few documents. The bitmap filter
    has a fixed size, so its false positive rate climbs once there are tens of millions of keys.
    """
    word_index = (
        F.shiftright(F.xxhash64("document"), 6)
        .bitwiseAND(_BITMAP_WORDS - 1)
        .alias("word")
    )
    bit_mask = F.expr("shiftleft(1L, CAST(xxhash64(document) & 63 AS int))")
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "word", "left")
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(is_set).select(*rows.columns), joined.where(~is_set).select(
        *rows.columns
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` column of ``excluded_keys``."""
    candidates, non_candidates = split_by_candidate_keys(
        with_document_key(docs), excluded_keys
    )
    false_positives = candidates.join(
        hint_sort_merge_join(excluded_keys.select("document")), "document", "left_anti"
    )
    return non_candidates.unionByName(false_positives).select("row.*")
