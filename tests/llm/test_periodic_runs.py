"""Test periodic run detection and grammar-based longest common extensions against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_records
from tests.llm.builders import create_docs_df, words
from tickframe.llm import periodic_runs
from tickframe.llm.arrays import Lists, sizes_to_offsets
from tickframe.llm.periodic_runs import collapse_runs, find_runs, run_report
from tickframe.llm.queries import periodic_run_report
from tickframe.llm.recompression import common_extensions, recompress

# Sequences over a small alphabet, built by concatenating repeated patterns.
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 9)), max_size=6
).map(
    lambda patterns: [
        symbol for pattern, n_repeats in patterns for symbol in pattern * n_repeats
    ]
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def brute_force_runs(symbols: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return every run as ``(start, length, period)``, sorted by start and period."""
    symbols = np.unique(np.array(symbols, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(symbols) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for start, length in (
            np.array([starts, lengths])
            .T[lengths >= max(min_length, 2 * period)]
            .tolist()
        ):
            segment = symbols[start : start + length]
            if not any(
                (segment[shift:] == segment[:-shift]).all()
                for shift in range(1, period)
            ):
                runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_report(doc_id: int | None, doc_words: list[str]) -> dict:
    runs = brute_force_runs(doc_words)
    removed = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for position, word in enumerate(doc_words) if position not in removed
    )
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": hashlib.sha256(
            "".join("%d,%d,%d\n" % run for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(collapsed_text.encode()).hexdigest(),
        "n_words": len(doc_words),
        "n_removed": len(removed),
    }


def fibonacci_word(n_steps: int) -> list[str]:
    previous, current = ["b"], ["a"]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None, derandomize=True)
@given(REPETITIVE_SEQUENCES)
def test_common_extensions_match_brute_force_in_both_directions(sequence):
    symbols = np.array([3, *sequence, 4], np.int32)
    levels = recompress(symbols)
    pairs = np.array(np.triu_indices(len(symbols), 1))
    for text, grammar in (
        (symbols, levels),
        (symbols[::-1], [level.mirrored() for level in levels]),
    ):
        expected = [
            np.argmin(text[i:][: len(text) - j] == text[j:]) for i, j in pairs.T
        ]
        assert common_extensions(grammar, pairs).tolist() == expected


def test_grammar_is_shallow_and_small_for_repetitive_text():
    symbols = np.unique(fibonacci_word(22), return_inverse=True)[1]
    levels = recompress(symbols)
    assert len(levels) < 6 * np.log2(len(symbols)) and sum(
        len(level.symbols) for level in levels
    ) < 8 * len(symbols)
    assert levels[-1].symbols.max() < 400 < len(symbols) / 100


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=4), st.sampled_from([2, 5, 12])
)
def test_runs_match_brute_force_and_do_not_cross_row_boundaries(rows, min_length):
    offsets = sizes_to_offsets([len(row) for row in rows])
    actual = find_runs(Lists(np.array(sum(rows, []), np.int32), offsets), min_length)
    assert actual.T.tolist() == [
        [offset + start, offset + start + length, period]
        for row, offset in zip(rows, offsets)
        for start, length, period in brute_force_runs(row, min_length)
    ]


def test_grid_slice_size_does_not_affect_results(monkeypatch):
    symbols = np.unique(fibonacci_word(13), return_inverse=True)[1]
    monkeypatch.setattr(periodic_runs, "_GRID_SLICE", 16)
    starts, ends, periods = find_runs(Lists(symbols, np.array([0, len(symbols)])), 12)
    assert list(zip(starts, ends - starts, periods)) == brute_force_runs(
        symbols.tolist()
    )


def test_report_handles_edge_cases(spark):
    rng = random.Random(1)
    nested = (["x"] * 14 + words(5, 1)) * 3
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a " * 11,
        "a " * 12,
        "é É \x0bÉ é\r\n" * 6,
        "a A " * 3 + "a a " * 3,
    ]
    texts += [
        " ".join(doc_words)
        for doc_words in (
            nested,
            fibonacci_word(12),
            words(7, 2) * 2,
            (words(7, 2) * 2)[1:],
        )
    ]
    texts += [" ".join(["x"] * 12 + ["y"] * 12), " ".join(rng.choices("ab", k=3000))]
    rows = [*enumerate(texts), (None, texts[8]), (8, texts[8]), (8, texts[9])]
    actual = collect_records(run_report(collapse_runs(create_docs_df(spark, rows))))
    assert sorted(actual, key=str) == sorted(
        (expected_report(doc_id, split_words(text)) for doc_id, text in rows), key=str
    )


def test_collapse_keeps_one_period_and_preserves_surrounding_whitespace(spark):
    clean_text = "  Nothing\tloops here,\n\nnothing at all. "
    docs = create_docs_df(
        spark,
        [(1, "Menu\n" + "home | news | shop\n" * 4 + "\nThe  story."), (2, clean_text)],
    )
    collapsed, unchanged = collect_records(collapse_runs(docs), "doc_id")
    assert collapsed["runs"] == [{"start": 1, "length": 20, "period": 5}]
    assert (collapsed["text"], collapsed["n_removed"]) == (
        "Menu\nhome | news | shop\n\nThe  story.",
        15,
    )
    assert (unchanged["runs"], unchanged["text"]) == ([], clean_text)


def test_very_long_texts_are_not_truncated(spark):
    pattern = words(70_001, 1)
    texts = [words(9, 2) + pattern * 3 + pattern[:5], ["same"] * 200_000 + ["end"]]
    actual = collect_records(
        collapse_runs(create_docs_df(spark, enumerate(map(" ".join, texts)))), "doc_id"
    )
    assert [tuple(run.values()) for row in actual for run in row["runs"]] == [
        (9, 210_008, 70_001),
        (0, 200_000, 1),
    ]
    assert [row["text"].split() for row in actual] == [
        words(9, 2) + pattern,
        ["same", "end"],
    ]


def test_empty_input_returns_no_rows_and_min_length_below_two_raises(spark):
    assert run_report(collapse_runs(create_docs_df(spark, []))).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(create_docs_df(spark, []), min_length=1)


def test_report_matches_brute_force_on_sample_documents(spark, small_data_dir):
    docs = (
        pq.read_table(f"{small_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected = [
        expected_report(row["doc_id"], split_words(row["text"])) for row in docs
    ]
    assert (
        collect_records(periodic_run_report(spark, small_data_dir), "doc_id")
        == expected
    )
