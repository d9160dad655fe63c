"""Test min-cost flow against exhaustive search, and that resharding is lossless and leaves most files unchanged."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.builders import append_parquet_file, collect_records
from tickframe.llm.flow import min_cost_flow
from tickframe.llm.resharding import load_layout, read_shards, reshard, table_layout
from tickframe.schemas import LONG, STRING, build_schema

SCHEMA = build_schema(
    doc_id=LONG, text=STRING, shard=STRING, row=STRING, file=STRING, _metadata=STRING
)


def brute_force_min_cost(sizes, capacities, costs):
    if not sizes:
        return 0
    flows = (
        flow
        for flow in itertools.product(*(range(capacity + 1) for capacity in capacities))
        if sum(flow) == sizes[0]
    )
    return min(
        costs[0] @ flow
        + brute_force_min_cost(sizes[1:], np.subtract(capacities, flow), costs[1:])
        for flow in flows
    )


@pytest.mark.parametrize("is_priced", [True, False])
def test_flow_cost_matches_brute_force_minimum(is_priced):
    rng = np.random.default_rng(1)
    for _ in range(300):
        sizes = rng.integers(0, 5, rng.integers(1, 5)).tolist()
        n_targets = rng.integers(1, 4)
        capacities = rng.multinomial(
            sum(sizes) + rng.integers(2), rng.dirichlet(np.ones(n_targets))
        )
        costs = rng.integers(1, 20, (len(sizes), n_targets)) * ~np.eye(
            len(sizes), n_targets, dtype=bool
        )
        costs, flow = costs if is_priced else np.sign(costs), np.zeros_like(costs)
        for source, target, n_bytes in min_cost_flow(
            sizes, capacities, costs if is_priced else None
        ):
            flow[source, target] += n_bytes
        assert (
            flow.sum(axis=1).tolist() == sizes
            and (flow.sum(axis=0) <= capacities).all()
            and flow.min() >= 0
        )
        assert (flow * costs).sum() == brute_force_min_cost(sizes, capacities, costs)


def test_flow_needs_about_one_transfer_per_shard_at_100_tb():
    sizes = np.random.default_rng(1).integers(0, 2 * 10**9, 100_000)
    capacities = np.full(120_000, sizes.sum() // 120_000 + 1)
    sources, targets, n_bytes = np.array(min_cost_flow(sizes, capacities)).T
    assert (
        np.array_equal(np.bincount(sources, n_bytes), sizes)
        and np.bincount(targets, n_bytes).max() <= capacities[0]
    )
    assert (
        n_bytes[sources != targets].sum() == np.maximum(sizes - capacities[0], 0).sum()
    )
    assert (sources != targets).sum() < len(sizes) + len(capacities)


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="can't hold"):
        min_cost_flow([5, 5], [4, 5])


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_files(
    spark, tmp_path
):
    rng, table_dir, initial_shards = random.Random(1), tmp_path / "old 100%", {}
    for shard, n_rows in enumerate([900, 100, 150, 50]):
        ids = range(len(initial_shards), len(initial_shards) + n_rows)
        append_parquet_file(
            table_dir,
            ({"doc_id": i, "text": "é" * rng.randrange(50)} for i in ids),
            SCHEMA,
        )
        initial_shards |= dict.fromkeys(ids, shard)
    old_layout = table_layout(spark, str(table_dir))
    original_contents = {file: file.read_bytes() for file in table_dir.iterdir()}

    def read_assignments(layout):
        rows = collect_records(read_shards(spark, layout), "shard", "slot")
        assert sorted(row["row"]["doc_id"] for row in rows) == list(initial_shards)
        assert [row["slot"] for row in rows] == [
            s for n in Counter(row["shard"] for row in rows).values() for s in range(n)
        ]
        return {
            row["row"]["doc_id"]: (
                row["shard"],
                row["slot"],
                2 * len(row["row"]["text"]) + 1,
            )
            for row in rows
        }

    capacities = old_layout.even_capacities(3)
    new_layout = reshard(spark, old_layout, capacities, str(tmp_path / "three"))
    before = read_assignments(old_layout)
    after = read_assignments(new_layout)
    assert np.abs(np.subtract(new_layout.shard_sizes(), capacities)).max() <= 99
    excess_bytes = sum(
        max(size - capacity, 0)
        for size, capacity in zip(old_layout.shard_sizes(), [*capacities, 0])
    )
    assert (
        abs(
            sum(
                size
                for i, (shard, _, size) in after.items()
                if shard != initial_shards[i]
            )
            - excess_bytes
        )
        <= 50
    )
    assert all(after[i] == before[i] for i in after if after[i][0] == initial_shards[i])
    assert set(old_layout.files) & set(new_layout.files) == set(old_layout.files[1:3])
    assert {
        file: file.read_bytes() for file in table_dir.iterdir()
    } == original_contents
    assert load_layout(spark, str(tmp_path / "three")) == new_layout

    sizes = new_layout.shard_sizes()
    final_layout = reshard(
        spark,
        new_layout,
        [sizes[0], sizes[1] - 1000, sizes[2], 1000],
        str(tmp_path / "four"),
    )
    assert len(set(new_layout.files) - set(final_layout.files)) == 1
    assert {
        shard
        for i, (shard, *_) in read_assignments(final_layout).items()
        if shard != after[i][0]
    } == {3}
    assert (
        reshard(spark, final_layout, final_layout.shard_sizes(), str(tmp_path / "same"))
        == final_layout
    )
    assert not Path(tmp_path, "same", "files").exists()


@pytest.mark.parametrize(
    "texts", [[], [None, "", "x" * 500_000, "same", "same", None]], ids=["empty", "odd"]
)
def test_reshard_preserves_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, texts
):
    rows = [
        {"doc_id": None, "text": text, **dict.fromkeys(SCHEMA.names[2:], "extra")}
        for text in texts
    ]
    old_layout = table_layout(
        spark, append_parquet_file(tmp_path / "old", rows, SCHEMA)
    )
    reshard(spark, old_layout, old_layout.even_capacities(16), str(tmp_path / "new"))
    resharded_df = read_shards(spark, load_layout(spark, str(tmp_path / "new")))
    assert [
        row["row"] for row in collect_records(resharded_df, "shard", "slot")
    ] == rows
