"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from tickframe.operators.splits import train_test_split
from tickframe.queries import (
    datasets,
    feature_table,
    features,
    monitoring,
    payloads,
    quotes,
    scoring,
)
from tickframe.queries.inputs import read_table


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"- {operator}\b", plan))


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)


def test_build_features_preaggregates_before_shuffle_and_uses_no_python_udf(
    spark, data_dir, capsys
):
    plan = get_query_plan(features.build_features(spark, data_dir), capsys)
    assert count("Exchange", plan) == 2
    assert "partial" in plan[plan.rindex("Exchange") :].lower()
    assert "Python" not in plan and "landed_at" not in plan


@pytest.mark.parametrize(
    "query",
    [features.price_returns, features.lagged_features, features.direction_labels],
)
def test_deduplication_and_all_windows_share_one_shuffle_and_sort(
    spark, data_dir, capsys, query
):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)
    assert "market_cap" not in plan


def test_payloads_are_parsed_once(spark, data_dir, capsys):
    assert (
        get_query_plan(payloads.align_payload_quotes(spark, data_dir), capsys).count(
            "from_json"
        )
        == 1
    )


def test_read_feature_day_prunes_partitions(spark, small_data_dir, capsys):
    plan = get_query_plan(feature_table.read_feature_day(spark, small_data_dir), capsys)
    assert re.search(r"PartitionFilters: \[[^]]*utc_date#\d+ >=", plan)


def test_train_test_split_pushes_filter_down_to_scan(spark, data_dir, capsys):
    plan = get_query_plan(
        train_test_split(datasets.training_set(spark, data_dir))[0], capsys
    )
    assert count("Exchange", plan) == 0 and "LessThan(ts," in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        datasets.chronological_split,
        monitoring.pooled_model_metrics,
        monitoring.prediction_series,
        monitoring.roc_threshold_sweep,
        quotes.late_quote_report,
    ],
)
def test_ordered_queries_avoid_single_partition_and_cross_join(
    spark, small_data_dir, capsys, query
):
    plan = get_query_plan(query(spark, small_data_dir), capsys)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_scoring_uses_single_scan_without_shuffle_or_checkpoint(
    spark, data_dir, capsys
):
    plan = get_query_plan(scoring.score_feature_rows(spark, data_dir), capsys)
    assert [
        plan.count(operator)
        for operator in ("FileScan", "ArrowEvalPython", "Exchange", "ExistingRDD")
    ] == [1, 1, 0, 0]
