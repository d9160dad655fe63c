"""Tests that approximate queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.builders import (
    at,
    append_parquet_file,
    random_features,
    collect_records,
    generate_dirty_ticks,
)
from tickframe.queries.datasets import approx_feature_bin_edges, approx_split_cutoff
from tickframe.queries.monitoring import approx_roc_auc, pooled_model_metrics
from tickframe.queries.quotes import approx_daily_coverage
from tickframe.schemas import FEATURES_SCHEMA, LABEL, MODEL_INPUTS, TICKS_SCHEMA


def test_daily_coverage(spark, tmp_path):
    ticks = generate_dirty_ticks({f"asset{i}": 80 for i in range(150)})
    append_parquet_file(tmp_path / "quote_ticks.parquet", ticks, TICKS_SCHEMA)
    keys_by_day = defaultdict(list)
    for tick in ticks:
        if tick["ts"]:
            keys_by_day[tick["ts"].date()].append(
                (tick["asset"], tick["ts"].hour, tick["ts"])
            )

    rows = collect_records(approx_daily_coverage(spark, str(tmp_path)))
    assert {row["utc_date"]: row["n_ticks"] for row in rows} == {
        day: len(keys) for day, keys in keys_by_day.items()
    }
    for row in rows:
        for prefix_length, name in enumerate(
            ("approx_assets", "approx_asset_hours", "approx_quotes"), 1
        ):
            assert row[name] == pytest.approx(
                len({key[:prefix_length] for key in keys_by_day[row["utc_date"]]}),
                rel=0.05,
            )


def test_bin_edges(spark, tmp_path):
    rows = [{**row, "ma_6h": None} for row in random_features({"a": 9000})]
    for row, invalid_price in zip(rows, [math.nan, math.inf, -math.inf, None] * 50):
        row["price"] = invalid_price
    for batch in (rows[:3000], rows[3000:]):
        append_parquet_file(tmp_path / "feature_rows.parquet", batch, FEATURES_SCHEMA)
    values_by_input = {
        name: sorted(
            row[name]
            for row in rows
            if row[name] is not None and math.isfinite(row[name])
        )
        for name in MODEL_INPUTS
    }

    edges = collect_records(approx_feature_bin_edges(spark, str(tmp_path)))
    assert len(edges) == 255 * (len(MODEL_INPUTS) - 1)
    for edge in edges:
        values = values_by_input[edge["input_name"]]
        quantile = edge["edge_no"] / 256
        lower_rank = bisect_left(values, edge["edge"])
        upper_rank = bisect_right(values, edge["edge"])
        assert edge["n_values"] == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (quantile + 0.001) * len(values) + 1
            and upper_rank >= (quantile - 0.001) * len(values) - 1
        )


def test_split_cutoff_keeps_equal_timestamps_together(spark, tmp_path):
    rows = random_features({"a": 500, "b": 500, "c": 502})
    rows[-1][LABEL] = None
    append_parquet_file(tmp_path / "feature_rows.parquet", rows, FEATURES_SCHEMA)
    assert collect_records(approx_split_cutoff(spark, str(tmp_path))) == [
        {"n_rows": 1501, "cutoff_ts": at(400), "n_train": 1203, "n_test": 298}
    ]


def test_split_cutoff_with_empty_input(spark, tmp_path):
    append_parquet_file(tmp_path / "feature_rows.parquet", [], FEATURES_SCHEMA)
    assert tuple(approx_split_cutoff(spark, str(tmp_path)).first()) == (0, None, 0, 0)


def test_approx_roc_auc_is_close_to_exact_on_sample_log(spark, data_dir):
    exact = {
        row.model_version: row.roc_auc
        for row in pooled_model_metrics(spark, data_dir).collect()
    }
    estimated = {
        row.model_version: row.approx_auc
        for row in approx_roc_auc(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.0015)
