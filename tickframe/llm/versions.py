"""Give filters access to the original text of documents that had lines removed by an upstream step.

Line deduplication removes the lines that identify a near-duplicate, and may leave too little of a benchmark item to
detect. Downstream filters therefore evaluate both the current and the original version of a shortened document.
Unchanged documents are detected by hash and evaluated once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.scratch import Scratch, stored


class Versions:
    """The current texts in ``docs``, plus the texts in ``originals`` for documents that were shortened.

    A row's original has the same id and contains all of its lines. A row has no original if its id is null, its text
    is null or blank, or either table has conflicting texts for that id. Duplicate rows count once, texts are never
    truncated, and either table may be empty. Originals with no matching document in ``docs`` are ignored.
    """

    def __init__(self, docs: DataFrame, originals: DataFrame):
        docs, originals = (
            df.select(documents.doc_id(), documents.text()) for df in (docs, originals)
        )
        with Scratch(docs.sparkSession, "changed-ids") as scratch:
            changed_ids_df = scratch.keep(_changed_ids(docs, originals))
            original_texts_df = _select_texts_by_id(
                originals, changed_ids_df
            ).withColumnRenamed("text", "original")
            shortened_df = (
                _select_texts_by_id(docs, changed_ids_df)
                .where(F.col("text").rlike(r"\S"))
                .join(documents.hint_sort_merge_join(original_texts_df), "doc_id")
                .where(
                    F.size(
                        F.array_except(F.split("text", "\n"), F.split("original", "\n"))
                    )
                    == 0
                )
                .select(
                    documents.document_key().alias("current"),
                    "doc_id",
                    F.col("original").alias("text"),
                )
            )
            self._docs = docs
            self._restored = stored(shortened_df, "original-texts")

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` of all current and original versions."""
        return self._docs.unionByName(self._restored.drop("current"))

    def as_current(self, results_df: DataFrame) -> DataFrame:
        """Map each original's ``document`` key to its current version's key, in results computed on ``texts``."""
        key_map_df = documents.hint_sort_merge_join(
            self._restored.select(documents.document_key(), "current")
        )
        joined_df = results_df.join(key_map_df, "document", "left")
        return joined_df.withColumn("document", F.coalesce("current", "document")).drop(
            "current"
        )


def _changed_ids(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return, as ``document``, the ids with one distinct text in ``docs`` and a different one in ``originals``."""
    current_hashes_df = docs.select("doc_id", F.xxhash64("text").alias("now"))
    original_hashes_df = originals.select("doc_id", F.xxhash64("text").alias("before"))
    return (
        current_hashes_df.unionByName(original_hashes_df, allowMissingColumns=True)
        .where("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("document"))
        .agg(
            *(
                F.when(F.min(column) == F.max(column), F.min(column)).alias(column)
                for column in ("now", "before")
            )
        )
        .where(F.col("now") != F.col("before"))
        .select("document")
    )


def _select_texts_by_id(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    candidates_df, _ = documents.split_by_candidate_keys(
        df.withColumnRenamed("doc_id", "document"), ids_df
    )
    matched_df = candidates_df.dropDuplicates(["document"]).join(
        documents.hint_sort_merge_join(ids_df), "document", "left_semi"
    )
    return matched_df.withColumnRenamed("document", "doc_id")
