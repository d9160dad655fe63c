"""Detect and collapse periodic runs (tandem repeats) in text, such as looping model output or a repeated menu.

In a run of period ``q``, at least ``q`` consecutive words equal the word ``q`` positions later, so only every ``q``-th
position needs checking. Across all periods this gives a harmonic grid of about ``n ln n`` candidates. The grammar from
``tickframe.llm.recompression`` gives each candidate's exact longest common extension in both directions.

Each text is processed independently, so the job is a single pass without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.arrays import Lists, rebatch_by_size, local_indices
from tickframe.llm.cutting import Words
from tickframe.llm.recompression import common_extensions, recompress
from tickframe.runtime import repartition_small_scan

_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_removed bigint, text string"
)
# The candidate grid of a long text is processed in slices of about this many candidates.
_GRID_SLICE = 1 << 18


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return each row's ``n_words``, ``runs`` sorted by start and period, and ``text`` with ``n_removed`` words removed.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of at least ``min_length``
    words that contains its smallest period at least twice. Runs may overlap and nest, and a word is removed if it
    falls after the first period of any run that contains it.

    Null text is treated as empty, and text without runs is unchanged. Long texts are not split, so memory use is
    proportional to text length. Null ids and duplicate rows pass through, and empty input gives empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text"):
            words = Words(chunk["text"])
            starts, ends, periods = find_runs(words.numbered(), min_length)
            runs = words.listed(starts, {"length": ends - starts, "period": periods})
            columns = {"doc_id": chunk["doc_id"], "n_words": words.sizes, "runs": runs}
            yield pa.record_batch(columns | words.without(starts + periods, ends))

    return repartition_small_scan(
        docs.select(documents.doc_id(), documents.text())
    ).mapInArrow(collapse_partition, _SCHEMA)


def run_report(collapsed: DataFrame) -> DataFrame:
    """Summarize ``collapse_runs`` output per row: run count, longest run, and digests of the runs and remaining words.

    Ties for the longest run go to the first, and its four columns are null if there are no runs. ``exponent_milli`` is
    its length divided by its period, in thousandths.
    """
    longest_run_expr = "array_min(transform(runs, run -> struct(-run.length, run.start, run.period, run))).run AS longest"
    run_lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return collapsed.selectExpr("*", longest_run_expr).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        F.expr(f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256"),
        documents.words_digest().alias("collapsed_sha256"),
        "n_words",
        "n_removed",
    )


def find_runs(words: Lists, min_length: int) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start and period. Positions index ``words.values``."""
    # Build one grammar for all rows. Unique sentinel symbols stop extensions from crossing row boundaries.
    sentinels = words.values.max(initial=0) + 1 + np.arange(len(words.offsets))
    symbols = np.insert(words.values, words.offsets, sentinels)
    row_starts = words.offsets[:-1] + np.arange(1, len(words.offsets))
    forward = recompress(symbols)
    backward = [level.mirrored() for level in forward]

    run_chunks = [np.empty((3, 0), np.int64)]
    for positions, periods in _candidate_grid(row_starts, words.sizes, min_length):
        is_match = symbols[positions] == symbols[positions + periods]
        positions = positions[is_match]
        periods = periods[is_match]
        pairs = np.array([positions, positions + periods])
        n_after = common_extensions(forward, pairs)
        n_before = common_extensions(backward, len(symbols) - pairs)
        min_matches = _min_required_matches(periods, min_length)
        is_first_of_run = (n_before + n_after >= min_matches) & (n_before < min_matches)
        run_chunks.append(
            np.array([positions - n_before, positions + periods + n_after, periods])[
                :, is_first_of_run
            ]
        )

    # Deduplicate by span: a run is also found at multiples of its smallest period, always with the same start and end.
    runs = np.concatenate(run_chunks, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    runs[:2] -= np.searchsorted(row_starts, runs[0], "right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _min_required_matches(periods: np.ndarray, min_length: int) -> np.ndarray:
    """Return the number of consecutive words that must equal the word one period later."""
    return np.maximum(periods, min_length - periods)


def _candidate_grid(
    row_starts: np.ndarray, sizes: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate positions and periods that cover at least one matching position of every run, at its period."""
    n_periods = sizes // 2
    periods = local_indices(n_periods) + 1
    strides = _min_required_matches(periods, min_length)
    starts = np.repeat(row_starts, n_periods) + strides - 1
    counts = (np.repeat(sizes, n_periods) - periods) // strides
    split_indices = np.flatnonzero(np.diff(counts.cumsum() // _GRID_SLICE)) + 1
    for start, stride, period, n in zip(
        *(
            np.split(values, split_indices)
            for values in (starts, strides, periods, counts)
        )
    ):
        yield np.repeat(start, n) + np.repeat(stride, n) * local_indices(n), np.repeat(
            period, n
        )
