"""Deduplicate runs of consecutive lines across a corpus.

Each sliding window of lines is hashed, and an aggregation finds the first occurrence of each repeated window. Lines
covered by later occurrences are merged into spans and removed. Only hashes and positions are shuffled until the spans
are joined back to the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.scratch import Scratch, stored

_WHITESPACE = " \t\n\v\f\r"
_NO_SPANS = "CAST(array() AS array<struct<first_line: int, last_line: int>>)"


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed_lines`` and ``removed_spans``.

    Lines are split on ``\\n``, numbered from 0 and compared after trimming whitespace. Blank lines don't count towards
    a window, and are removed only if they fall inside a removed window. Occurrences are ordered by ``doc_id`` (nulls
    first, ties broken by text hash) and line number, so duplicates within a text are removed too, and every distinct
    line is kept at least once.

    A text with fewer than ``window_lines`` lines is unchanged, a null text stays null and has zero lines, and a text
    with all lines removed becomes empty. Texts are never truncated. Duplicate rows count as one occurrence and get
    identical results. Empty input gives an empty result.
    """
    return _remove_repeated_spans(docs, window_lines).select(
        "document.doc_id", "text", "n_lines", "n_removed_lines", "removed_spans"
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate the texts of ``docs`` as in ``dedup_lines``, and drop rows that become blank as a result."""
    should_drop = (F.col("n_removed_lines") > 0) & (
        F.btrim("text", F.lit(_WHITESPACE)) == ""
    )
    rows = _remove_repeated_spans(docs, window_lines).select(
        F.when(~should_drop, F.col("row").withField("text", F.col("text")))
    )
    # Drop rows with a generator. A filter would be pushed down below the text rewrite and repeat it for every span.
    return rows.toDF("row").select(F.inline(F.array_compact(F.array("row"))))


def repeated_spans(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the sorted, non-adjacent ``removed_spans`` of each ``document`` that repeats an earlier window."""
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    with Scratch(docs.sparkSession, "line-windows") as scratch:
        windows = scratch.keep(_windows(docs, window_lines))
        position = F.struct("document", "first_line")
        stats = windows.groupBy("hash", "check").agg(
            F.min(position).alias("earliest"), F.count("*").alias("n")
        )
        duplicates = windows.join(
            scratch.keep(stats.where("n > 1")), ["hash", "check"]
        ).where(position > F.col("earliest"))
        return stored(
            _merge_spans(
                duplicates.select("document", "first_line", "last_line").distinct()
            ),
            "repeated-lines",
        )


def _windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's position and two hashes. Using two makes a collision unlikely among 10**13 windows."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(_WHITESPACE)).alias("line")
        )

    lines = F.filter(
        F.transform(F.split(documents.text(), "\n"), to_line_struct),
        lambda entry: entry["line"] != "",
    )
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    member_cols = [f"member_{offset}" for offset in range(window_lines)]
    shifted = (
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(member_cols)
    )
    line_cols = [f"{name}.line" for name in member_cols]
    return (
        docs.select(documents.document_key(), lines.alias("lines"))
        .select("document", F.inline(F.arrays_zip(*shifted)))
        .select(
            "document",
            F.col(f"{member_cols[0]}.number").alias("first_line"),
            F.col(f"{member_cols[-1]}.number").alias("last_line"),
            F.xxhash64(*line_cols).alias("hash"),
            F.xxhash64(F.lit(1), *line_cols).alias("check"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent line spans. Assumes that a document's spans sort the same by start as by end."""
    window_spec = Window.partitionBy("document").orderBy("first_line")
    starts_new_span = F.col("first_line") > F.lag("last_line").over(window_spec) + 1
    return (
        spans.withColumn("is_apart", starts_new_span)
        .withColumn("span", F.count_if("is_apart").over(window_spec))
        .groupBy("document", "span")
        .agg(
            F.struct(
                F.min("first_line").alias("first_line"),
                F.max("last_line").alias("last_line"),
            ).alias("lines")
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("lines")).alias("removed_spans"))
    )


def _remove_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    spans = F.col("removed_spans")
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    starts = F.array_prepend(
        F.transform(spans["last_line"], lambda last_line: last_line + 1), 0
    )
    ends = F.array_append(spans["first_line"], n_lines)
    remaining = F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
        )
    )
    n_removed = F.aggregate(
        spans,
        F.lit(0),
        lambda total, span: total + span["last_line"] - span["first_line"] + 1,
    )
    return (
        documents.with_document_key(docs)
        .join(
            documents.hint_sort_merge_join(repeated_spans(docs, window_lines)),
            "document",
            "left",
        )
        .withColumns(
            {
                "removed_spans": F.coalesce(spans, F.expr(_NO_SPANS)),
                "lines": F.split("row.text", "\n"),
            }
        )
        .withColumns(
            {
                "text": F.array_join(remaining, "\n"),
                "n_lines": n_lines,
                "n_removed_lines": n_removed,
            }
        )
    )
