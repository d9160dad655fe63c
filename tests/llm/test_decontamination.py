"""Test greedy string tiling and the decontamination join against brute-force tiling of every pair."""

import random

import numpy as np
import pytest

from tests.builders import create_df, collect_records
from tests.llm.builders import create_docs_df, words
from tickframe.llm import benchmark_index, decontamination
from tickframe.llm.arrays import mix64
from tickframe.llm.decontamination import (
    TilingParams,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tickframe.llm.tiling import greedy_tiles


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i, j in (
            (i, j)
            for i in range(len(item))
            for j in range(len(doc))
            if item[i] == doc[j]
        ):
            length = 0
            while (
                i + length < len(item)
                and j + length < len(doc)
                and item[i + length] == doc[j + length]
            ):
                length += 1
            best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], doc[j : j + length] = ["item's mark"] * length, [
            "text's mark"
        ] * length


def brute_force_matches(texts, items, params):
    """For each text, return ``(item_id, coverage, tiles)`` for every contaminating item, highest coverage first."""
    matches = []
    for text in texts:
        doc_matches = []
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, text, params.min_match)
            n_covered = sum(length for _, _, length in tiles)
            if 100 * n_covered >= params.min_percent * len(item) and n_covered >= min(
                params.min_tokens, len(item)
            ):
                doc_matches.append((item_id, n_covered / len(item), tiles))
        matches.append(sorted(doc_matches, key=lambda match: -match[1]))
    return matches


def extract_match(row):
    return (
        row["item_id"],
        row["coverage"],
        [tuple(tile.values()) for tile in row["tiles"]],
    )


def benchmark(spark, items):
    return create_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in items),
        "item_id bigint, text string",
    )


def test_greedy_tiles_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(400):
        item, doc = (
            mix64(rng.integers(1, 4, rng.integers(size), np.uint64))
            for size in (25, 40)
        )
        min_match = int(rng.integers(1, 5))
        assert greedy_tiles(item, doc, min_match) == brute_force_tiles(
            item.tolist(), doc.tolist(), min_match
        )


def test_detects_reordered_passages_and_handles_edge_cases(spark):
    item, filler = words(40, 1), words(30_000, 2)
    shuffled = [
        word
        for start in (30, 10, 0, 20)
        for word in (*item[start : start + 10], filler[start])
    ]
    texts = {
        1: " ".join(filler + item),
        2: " ".join(shuffled),
        3: "“" + "—".join(item).upper() + "”",
        4: " ".join(item[:20]),
        5: " ".join(item[:19] * 3),
        6: " ".join(
            word for start in range(39, -1, -3) for word in item[start : start + 3]
        ),
        7: None,
        8: "",
        9: "前言春眠不觉晓处处闻啼鸟夜来风雨声后记 too short",
        None: " ".join(item),
    }
    docs = create_docs_df(spark, [*texts.items(), (4, texts[4])])
    items = [
        (7, " ".join(item)),
        (5, " ".join(item)),
        (5, " ".join(item)),
        (1, None),
        (2, "too short"),
    ]
    items = benchmark(spark, [*items, (None, "春眠不觉晓，处处闻啼鸟。夜来风雨声")])

    report = collect_records(contamination_report(docs, items))
    actual = {
        row["doc_id"]: (row["n_items"], row["item_id"], row["coverage"])
        for row in report
        if row["contaminated"]
    }
    assert len(report) == 11
    assert actual == {
        1: (2, 5, 1),
        2: (2, 5, 1),
        3: (2, 5, 1),
        4: (2, 5, 0.5),
        9: (1, None, 1),
        None: (2, 5, 1),
    }
    (reordered,) = (row["tiles"] for row in report if row["doc_id"] == 2)
    assert [tuple(tile.values()) for tile in reordered] == [
        (0, 22, 10),
        (10, 11, 10),
        (20, 33, 10),
        (30, 0, 10),
    ]

    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and sorted(
        row["doc_id"] for row in collect_records(clean_df)
    ) == [5, 6, 7, 8]


def test_common_phrases_and_saturated_bitmap_cause_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_BITS", 64)
    monkeypatch.setattr(decontamination, "_ITEMS_PER_ROW", 3)
    rng, instruction = random.Random(3), words(11, 99)
    items = [instruction + words(rng.randrange(25), seed, 12) for seed in range(24)]
    texts = []
    for _ in range(40):
        item = rng.choice(items)
        split_points = sorted(rng.randrange(len(item)) for _ in range(3))
        parts = [
            item[start:end]
            for start, end in zip([0, *split_points], [*split_points, None])
        ]
        texts.append(sum(rng.sample(parts, 3), []))

    expected = {}
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in enumerate(texts) for item in enumerate(items)
    ):
        n_covered = sum(length for _, _, length in brute_force_tiles(item, text, 4))
        if 2 * n_covered >= len(item) and n_covered >= 10:
            expected[doc_id, item_id] = n_covered / len(item)
    matches = benchmark_matches(
        create_docs_df(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert {
        (row["document"]["doc_id"], row["item_id"]): row["coverage"]
        for row in collect_records(matches)
    } == expected
    assert 40 < len(expected) < 400


def test_matches_and_report_for_templated_items_agree_with_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(benchmark_index, "_STOCK_PHRASE_ITEMS", 3)
    rng = random.Random(5)
    params = TilingParams(min_match=3, min_tokens=6)
    templates = [
        [words(length, 10 * template_id + length, 9) for length in (7, 4, 5)]
        for template_id in range(3)
    ]

    def fill_template(template):
        return [
            word
            for part in template
            for word in words(rng.randrange(7), rng.random(), 9) + part
        ]

    items = [fill_template(rng.choice(templates)) for _ in range(45)]
    items += items[:5]
    texts = [
        fill_template(rng.sample(rng.choice(templates), rng.randint(1, 3)))
        for _ in range(60)
    ]
    texts += [
        rng.choice(items)[rng.randrange(12) :] + fill_template(rng.choice(templates))
        for _ in range(30)
    ]
    expected = brute_force_matches(texts, items, params)
    assert [] in expected and max(map(len, expected)) > 15

    tables = create_docs_df(spark, enumerate(map(" ".join, texts))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    actual = [
        (row["document"]["doc_id"], *extract_match(row))
        for row in collect_records(benchmark_matches(*tables, params))
    ]
    assert sorted(actual) == sorted(
        (doc_id, *match) for doc_id, matches in enumerate(expected) for match in matches
    )
    report = collect_records(contamination_report(*tables, params), "doc_id")
    assert [row["n_items"] for row in report] == list(map(len, expected))
    assert [extract_match(row) for row in report if row["contaminated"]] == [
        matches[0] for matches in expected if matches
    ]


def test_item_is_not_matched_when_longer_tile_overlaps_template_tiles(spark):
    prefix, suffix = words(6, 1), words(6, 2)
    items = [prefix + words(1 + i // 10, 100 + i) + suffix for i in range(20)]
    text = [*prefix, "and", *suffix, "then", *items[0][3:10]]
    (expected,) = brute_force_matches([text], items, TilingParams())
    tables = create_docs_df(spark, [(1, " ".join(text))]), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    (row,) = collect_records(contamination_report(*tables))
    assert (row["n_items"], row["item_id"]) == (19, 1) and extract_match(
        row
    ) == expected[0]


def test_shared_instruction_is_tiled_once_per_document(spark, monkeypatch):
    instruction = words(20, 1)
    candidate_counts = []
    original_tiled = decontamination._tiled

    def spy_tiled(texts, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_tiled(texts, candidates, *args)

    monkeypatch.setattr(decontamination, "_tiled", spy_tiled)
    items = [instruction + words(15 + i % 10, 1000 + i) for i in range(300)]
    texts = [words(30, 5000 + i) + instruction for i in range(290)] + items[:10]
    tables = create_docs_df(spark, enumerate(map(" ".join, texts))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    actual = [
        (row["n_items"], row["item_id"])
        for row in collect_records(contamination_report(*tables), "doc_id")
    ]
    assert actual == [(180, 0)] * 290 + [(180 + (i > 5), i) for i in range(10)]
    assert candidate_counts == [300 + 10]


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_table_produces_no_matches(spark, n_docs, n_items):
    rows = [(1, "one two three four five")]
    report = contamination_report(
        create_docs_df(spark, rows * n_docs), benchmark(spark, rows * n_items)
    )
    assert [row["contaminated"] for row in collect_records(report)] == [False] * n_docs
