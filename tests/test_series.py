"""Tests that the skew-safe operators match their plain Spark equivalents."""

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, ramp, collect_records, generate_dirty_ticks
from tests.comparing import assert_same_rows
from tickframe.operators.dedup import keep_last
from tickframe.operators.features import apply_indicator
from tickframe.operators.indicators import add_features, add_filled
from tickframe.operators.joins import join_lookup
from tickframe.operators.quotes import clean_ticks
from tickframe.operators.series import (
    RunningAggregate,
    SeriesSpec,
    map_series,
    add_row_index,
)
from tickframe.runtime import MAX_BROADCAST_ROWS, MAX_SERIES_ROWS
from tickframe.schemas import KEY_COLUMNS, TICKS_SCHEMA


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("series_rows", "broadcast_rows"), [(6, 100), (120, 100), (20, 1)]
)
def test_features_are_independent_of_series_partitioning(
    spark, configure, series_rows, broadcast_rows
):
    ticks_df = create_df(
        spark,
        generate_dirty_ticks({"busy": 600, "usual": 90, "new": 3}, odd_share=0.05),
        TICKS_SCHEMA,
    )
    configure(MAX_SERIES_ROWS, series_rows)
    configure(MAX_BROADCAST_ROWS, broadcast_rows)
    expected_df = add_features(keep_last(clean_ticks(ticks_df), KEY_COLUMNS, ["seq"]))
    assert_same_rows(apply_indicator(ticks_df, add_features), expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_forward_fill_crosses_blocks_but_not_assets(spark):
    null_volume_ticks = [
        {**tick, "total_volume": None} for tick in ramp(200, "a") + ramp(200, "b")
    ]
    null_volume_ticks[3]["total_volume"] = 7.0
    filled_rows = collect_records(
        apply_indicator(create_df(spark, null_volume_ticks, TICKS_SCHEMA), add_filled),
        "asset",
        "ts",
    )
    assert [row["filled_total_volume"] for row in filled_rows] == [None] * 3 + [
        7.0
    ] * 197 + [None] * 200


@pytest.mark.usefixtures("as_if_large")
def test_window_partitions_do_not_exceed_max_series_rows(spark):
    def add_window_size(df, series):
        return df.withColumn(
            "window_size",
            F.expr(f"count(*) OVER (PARTITION BY {', '.join(series.keys)})"),
        )

    result_df = map_series(
        create_df(spark, ramp(1000) + ramp(10, "short"), TICKS_SCHEMA),
        add_window_size,
        back=3,
        ahead=2,
    )
    assert result_df.count() == 1010
    assert result_df.agg(F.max("window_size")).first()[0] <= MAX_SERIES_ROWS.of(spark)


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_carry_across_blocks(spark):
    def add_running_aggregates(df, series):
        return df.withColumns(
            {
                "total": series.so_far(RunningAggregate.SUM, "x"),
                "peak": series.before(RunningAggregate.MAX, "y"),
            }
        )

    df = spark.range(500).selectExpr(
        "if(id < 20, 'few', 'many') AS k", "id", "id % 7 AS x", "hash(id) AS y"
    )
    series = SeriesSpec(("k",), ("id",))
    result_df = map_series(
        df,
        add_running_aggregates,
        series,
        carry={"x": RunningAggregate.SUM, "y": RunningAggregate.MAX},
    )
    assert_same_rows(result_df, add_running_aggregates(df, series))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_rows", [0, 1, 1000])
def test_row_index_is_contiguous(spark, n_rows):
    df = spark.range(n_rows).selectExpr("if(id % 3 = 0, 0, hash(id)) AS a", "id AS b")
    indexed_df, row_count = add_row_index(df, ["a", "b"], "place")
    assert row_count == n_rows
    assert [row["place"] for row in collect_records(indexed_df, "a", "b")] == list(
        range(n_rows)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [3, 1000])
def test_join_lookup_matches_plain_join_regardless_of_broadcast_threshold(
    spark, configure, how, broadcast_rows
):
    configure(MAX_BROADCAST_ROWS, broadcast_rows)
    df = spark.range(300).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 2 THEN id % 40 END AS k", "id"
    )
    lookup_df = spark.range(0, 30, 2).selectExpr("id AS k", "id * 10 AS extra")
    assert_same_rows(
        join_lookup(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how)
    )
