"""Remove substrings that already occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks (anchors) of half the minimum match length. Every occurrence of a
duplicate span therefore contains a complete anchor, which matches a sliding window in every other occurrence.

1. **Probe.** Look up every block-sized sliding window in the anchor index. This is the only step that shuffles data
   for every word, at four bytes per word.
2. **Extend.** Expand each matched anchor to every minimum-length window that contains it. Among identical
   extensions, only the earliest is kept as the source, so a block shared by a million documents never causes
   pairwise comparisons.
3. **Merge.** Combine consecutive extensions into one span while they remain contiguous in the same source.

Documents are processed in pages of a few MB, and the index is hash-partitioned into buckets. Blocks and extensions
are deduplicated within each page before lookup. This limits skew: even a substring that occurs in a third of all
documents contributes at most one entry per page for each block or extension.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import arrays, documents
from tickframe.llm.arrays import (
    Lists,
    rebatch_by_size,
    mix64,
    local_indices,
    raw_values,
    window_hashes,
    window_starts,
)
from tickframe.llm.cutting import Words
from tickframe.llm.scratch import Scratch
from tickframe.runtime import repartition_small_scan

_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "repeats array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>, "
    "n_removed bigint, text string"
)
# Each lookup request or response between a page and a bucket is one row with a binary-encoded array of entries.
_QUESTIONS = "bucket bigint, page bigint, entries binary"
_ANSWERS = "page bigint, entries binary"
_PAGES_PER_BUCKET = 2

# A probe packs 30 bits of a block's hash with these two flags. Other hash bits select the bucket. The bucket count
# scales with the input, so the false positive rate stays near 0.1% of anchors. The extend step discards these.
_IS_ANCHOR = np.uint32(1)
_IS_SHARED = np.uint32(2)
_IS_HIT = _IS_ANCHOR | _IS_SHARED

# An extension's two hashes, its first occurrence in a page, and whether it recurs in that page.
_EXTENSION = np.dtype(
    [
        ("hash", "<u8"),
        ("check", "<u4"),
        ("place", "<i4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("recurs", "?"),
    ]
)
# An extension's word offset in a page, plus the document ID and word offset of its first occurrence in the corpus.
_SOURCE = np.dtype([("place", "<i4"), ("doc_id", "<i8"), ("start", "<i4")])


def dedup_substrings(
    docs: DataFrame, min_length: int = 13, page_bytes: int = 4 << 20
) -> DataFrame:
    """Remove duplicate spans, returning ``n_words``, ``repeats``, ``n_removed`` and the remaining ``text`` per row.

    Words are split on ASCII whitespace and indexed from 0. A word is removed if it belongs to a window of
    ``min_length`` words that also occurs in the original text of a document with a smaller ID. Each entry in
    ``repeats`` is a maximal span whose windows all first occur consecutively in the same source document, starting at
    word ``source_start``. Spans may overlap, and ``n_removed`` counts the words they cover. Windows are compared by a
    96-bit hash, and the result is independent of ``page_bytes`` and partitioning.

    Rows with the same ID are not deduplicated against each other, so duplicate rows get the same result and repetition
    within a document is allowed. Rows with a null ID keep all their words and are never used as sources. Null text is
    treated as empty, an oversized document produces a larger page, and empty input returns no rows.
    """
    if min_length < 1 or page_bytes < 1:
        raise ValueError("min_length and page_bytes must be positive")
    result_scratch = Scratch(docs.sparkSession, "repeats")
    # Lookup results are keyed by page ID, so materialize the pages first to keep their IDs stable.
    pages, n_pages = result_scratch.keep_and_count(_build_pages(docs, page_bytes))
    n_buckets = math.ceil(n_pages / _PAGES_PER_BUCKET)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _Page(batch[row:], min_length).probes(n_buckets)
                for row in range(len(batch))
            )

    def extend_anchors(page: pa.Table, hits: pa.Table) -> pa.Table:
        return pa.table(
            _Page(page, min_length).extensions(
                _decode_entries(hits, np.uint32).values, n_buckets
            )
        )

    def remove_duplicate_spans(page: pa.Table, sources: pa.Table) -> pa.Table:
        return _Page(page, min_length).without(_decode_entries(sources, _SOURCE).values)

    with Scratch(docs.sparkSession, "anchors") as scratch:
        hits = scratch.keep(
            pages.mapInArrow(generate_probes, _QUESTIONS)
            .groupBy("bucket")
            .applyInArrow(_find_repeated_anchors, _ANSWERS)
        )
        extensions = (
            pages.groupBy("page")
            .cogroup(hits.groupBy("page"))
            .applyInArrow(extend_anchors, _QUESTIONS)
        )
        sources = result_scratch.keep(_earliest_sources(extensions))
    return (
        pages.groupBy("page")
        .cogroup(sources.groupBy("page"))
        .applyInArrow(remove_duplicate_spans, _SCHEMA)
    )


class _Page:
    """A tokenized page, read from the first input row. The ``place`` field is a word offset within the page."""

    def __init__(self, page_rows: pa.Table | pa.RecordBatch, min_length: int):
        self._number = page_rows["page"][0]
        self._doc_ids, self._texts = (
            pa.ipc.open_stream(page_rows["rows"][0].as_buffer())
            .read_next_batch()
            .columns
        )
        self._length = min_length
        self._block = (min_length + 1) // 2
        self._words = arrays.word_hashes(raw_values(self._texts))
        self._positions = local_indices(self._words.sizes)

    def probes(self, n_buckets: int) -> pa.RecordBatch:
        """Build lookup requests for the page's distinct block-sized sliding windows, with anchors flagged."""
        is_anchor = (
            self._positions[window_starts(self._words, self._block).values]
            % self._block
            == 0
        )
        hashes = window_hashes(self._words, self._block).values
        probes = (hashes.astype(np.uint32) & ~_IS_HIT) | is_anchor * _IS_ANCHOR
        bucketed_probes = _merge_probes(((hashes >> 32) % n_buckets) << 32 | probes)
        return self._questions(bucketed_probes >> 32, bucketed_probes.astype(np.uint32))

    def extensions(self, hits: np.ndarray, n_buckets: int) -> pa.RecordBatch:
        """Build lookup requests for the distinct extensions of the matched anchors."""
        offsets = window_starts(self._words, self._block).values
        is_anchor = self._positions[offsets] % self._block == 0
        anchors = (
            window_hashes(self._words, self._block).values[is_anchor].astype(np.uint32)
            | _IS_HIT
        )
        hit_offsets = offsets[is_anchor][pc.is_in(anchors, pa.array(hits))]
        is_start = np.zeros(len(self._positions), bool)
        for n_left in range(self._length - self._block + 1):
            is_start[hit_offsets[self._positions[hit_offsets] >= n_left] - n_left] = (
                True
            )

        windows = self._windows()
        candidates = windows[is_start[windows["place"]]]
        first_indices, counts = np.unique(
            _first_occurrence_indices(candidates), return_counts=True
        )
        candidates["recurs"][first_indices] = counts > 1
        distinct = candidates[
            first_indices[
                np.argsort(candidates["hash"][first_indices] % n_buckets, kind="stable")
            ]
        ]
        return self._questions(distinct["hash"] % n_buckets, distinct)

    def without(self, sources: np.ndarray) -> pa.Table:
        """Remove duplicate spans from the page, given the earliest source of each candidate extension."""
        windows = self._windows()
        source_windows = windows[np.searchsorted(windows["place"], sources["place"])]
        source_windows["doc_id"], source_windows["start"] = (
            sources["doc_id"],
            sources["start"],
        )
        matches = windows[
            pc.is_in(pa.array(windows["hash"]), pa.array(source_windows["hash"]))
        ]
        combined = np.concatenate([matches, source_windows])
        earliest = combined[_first_occurrence_indices(combined)[: len(matches)]]
        is_duplicate = earliest["doc_id"] < matches["doc_id"]
        matches = matches[is_duplicate]
        earliest = earliest[is_duplicate]

        continues_span = np.zeros(len(matches) + 1, bool)
        deltas = np.diff([matches["place"], matches["start"], earliest["start"]])
        continues_span[1:-1] = (deltas == 1).all(axis=0) & (
            np.diff(earliest["doc_id"]) == 0
        )
        offsets = matches["place"].astype(np.int64)
        span_sources = earliest[~continues_span[:-1]]
        starts = offsets[~continues_span[:-1]]
        ends = offsets[~continues_span[1:]] + self._length
        source_fields = {
            "source_id": span_sources["doc_id"],
            "source_start": span_sources["start"].astype(np.int64),
        }

        words = Words(self._texts)
        repeats = words.listed(starts, {"length": ends - starts, **source_fields})
        columns = {"doc_id": self._doc_ids, "n_words": words.sizes, "repeats": repeats}
        return pa.table(columns | words.without(starts, ends))

    def _windows(self) -> np.ndarray:
        """Return an ``_EXTENSION`` record for every ``min_length``-word window in rows with a non-null ID."""
        offsets = window_starts(self._words, self._length)
        windows = np.zeros(len(offsets.values), _EXTENSION)
        windows["hash"] = window_hashes(self._words, self._length).values
        windows["check"] = window_hashes(
            self._words._replace(values=mix64(self._words.values)), self._length
        ).values
        windows["place"], windows["start"] = (
            offsets.values,
            self._positions[offsets.values],
        )
        windows["doc_id"] = np.repeat(self._doc_ids.fill_null(0), offsets.sizes)
        return (
            windows[np.repeat(self._doc_ids.is_valid(), offsets.sizes)]
            if self._doc_ids.null_count
            else windows
        )

    def _questions(
        self, sorted_buckets: np.ndarray, entries: np.ndarray
    ) -> pa.RecordBatch:
        buckets, bucket_starts = np.unique(
            sorted_buckets.astype(np.int64), return_index=True
        )
        encoded_entries = Lists(
            entries, np.append(bucket_starts, len(entries))
        ).to_binary_array()
        return pa.record_batch(
            {
                "bucket": buckets,
                "page": pa.repeat(self._number, len(buckets)),
                "entries": encoded_entries,
            }
        )


def _build_pages(docs: DataFrame, page_bytes: int) -> DataFrame:
    """Pack rows into compressed pages in scan order to avoid skew from duplicate texts or IDs."""

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", page_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(batch)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    texts = repartition_small_scan(docs.select(documents.doc_id(), documents.text()))
    return texts.mapInArrow(serialize_pages, "rows binary").withColumn(
        "page", F.monotonically_increasing_id()
    )


def _find_repeated_anchors(questions: pa.Table) -> pa.Table:
    """Return each page's anchors in this bucket that occur more than once, at any word offset."""
    probes = _decode_entries(questions, np.uint32)
    index = _merge_probes(probes.values)
    anchors = probes._replace(values=probes.values | _IS_HIT).where(
        probes.values & _IS_ANCHOR
    )
    return _build_lookup_results(
        questions,
        anchors.where(
            pc.is_in(anchors.values, pa.array(index[index & _IS_HIT == _IS_HIT]))
        ),
    )


def _earliest_sources(extensions: DataFrame) -> DataFrame:
    """Find the first occurrence of each page's extensions, omitting those that cannot match an earlier document."""

    def resolve_sources(questions: pa.Table) -> pa.Table:
        entries = _decode_entries(questions, _EXTENSION)
        candidates = entries.values
        earliest = candidates[_first_occurrence_indices(candidates)]
        sources = np.zeros(len(candidates), _SOURCE)
        sources["place"], sources["doc_id"], sources["start"] = (
            candidates["place"],
            earliest["doc_id"],
            earliest["start"],
        )
        may_be_duplicate = candidates["recurs"] | (
            earliest["doc_id"] < candidates["doc_id"]
        )
        return _build_lookup_results(
            questions, entries._replace(values=sources).where(may_be_duplicate)
        )

    return extensions.groupBy("bucket").applyInArrow(resolve_sources, _ANSWERS)


def _first_occurrence_indices(extensions: np.ndarray) -> np.ndarray:
    """Return the index of each extension's first occurrence, ordered by document ID and word offset."""
    keys = pa.table(
        {name: extensions[name] for name in ("hash", "check", "doc_id", "start")}
    )
    order = (
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
        .to_numpy()
        .astype(np.int64)
    )
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(extensions["hash"][order]) != 0) | (
        np.diff(extensions["check"][order]) != 0
    )
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_first][is_first.cumsum() - 1]
    return first_indices


def _merge_probes(probes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate probes, combining their flags and setting ``_IS_SHARED`` on those with duplicates."""
    sorted_probes = np.sort(probes)
    run_starts = np.flatnonzero(
        Lists(sorted_probes | _IS_HIT, np.array([0, len(sorted_probes)])).run_starts()
    )
    has_duplicates = np.diff(run_starts, append=len(sorted_probes)) > 1
    return (
        np.bitwise_or.reduceat(sorted_probes, run_starts) | has_duplicates * _IS_SHARED
    )


def _decode_entries(rows: pa.Table, dtype: np.dtype) -> Lists:
    return raw_values(rows["entries"].combine_chunks(), dtype)


def _build_lookup_results(questions: pa.Table, entries: Lists) -> pa.Table:
    return pa.table(
        {"page": questions["page"], "entries": entries.to_binary_array()}
    ).filter(entries.sizes > 0)
