"""Tests for feature formulas and labels against hand-computed values and a row-by-row reference implementation."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    create_df,
    hours_since_start,
    ramp,
    collect_records,
    generate_dirty_ticks,
)
from tests.comparing import assert_same_rows
from tickframe.operators.features import (
    feature_rows,
    latest_feature_rows,
    trim_history,
    storable_rows,
    storable_rows_after_watermark,
)
from tickframe.operators.indicators import add_label
from tickframe.operators.quotes import hourly_quotes
from tickframe.schemas import LABEL, MODEL_INPUTS, QUOTE_VALUE_COLUMNS, TICKS_SCHEMA


def hourly(spark, ticks):
    return hourly_quotes(create_df(spark, ticks, TICKS_SCHEMA))


def ramp_with_overrides(n_hours, hour, **values):
    ticks = ramp(n_hours)
    ticks[hour] |= values
    return ticks


@pytest.mark.parametrize(
    ("n_hours", "kept"), [(0, []), (26, []), (27, [26]), (60, list(range(26, 60)))]
)
def test_first_26_rows_are_dropped_as_warmup(spark, n_hours, kept):
    assert hours_since_start(feature_rows(hourly(spark, ramp(n_hours)))) == kept


def test_first_feature_row_has_expected_values(spark):
    row = collect_records(feature_rows(hourly(spark, ramp(60))), "ts")[0]
    expected = {
        "hour_of_day": 2,
        "day_of_week": 5,
        "is_weekend": 1,
        "ret_1h": 0.008,
        "ret_6h": 0.05,
        "ma_6h": 123.5,
        "ma_24h": 114.5,
        "ma_diff_6_24": 9,
        "volume_change_24h": 2,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_unknown_label_is_null_unless_unknown_as_zero_is_set(spark):
    quotes_df = hourly(spark, ramp(30))
    assert [row[LABEL] for row in collect_records(add_label(quotes_df), "ts")] == [
        1
    ] * 6 + [None] * 24
    assert [
        row[LABEL]
        for row in collect_records(add_label(quotes_df, unknown_as_zero=True), "ts")
    ] == [1] * 6 + [0] * 24


def test_row_matures_after_exactly_24_hours_across_dst_change(spark):
    assert hours_since_start(storable_rows(hourly(spark, ramp(60)))) == list(
        range(26, 36)
    )


def test_constant_price_has_zero_return_volatility_and_label(spark):
    rows = collect_records(
        storable_rows(hourly(spark, [{**tick, "price": 0.1} for tick in ramp(60)]))
    )
    assert {(row["ret_24h"], row["volatility_24h"], row[LABEL]) for row in rows} == {
        (0, 0, 0)
    }


@pytest.mark.parametrize(
    ("values", "also_dropped"),
    [
        ({"price": None}, range(40, 67)),
        ({"price": math.nan}, range(40, 67)),
        ({"total_volume": math.inf}, [40]),
        ({"total_volume": 0.0}, [41, 42, 44, 46, 47, 64]),
    ],
)
def test_invalid_value_drops_only_dependent_rows(spark, values, also_dropped):
    retained_hours = hours_since_start(
        feature_rows(hourly(spark, ramp_with_overrides(100, 40, **values)))
    )
    assert retained_hours == [
        hour for hour in range(26, 100) if hour not in also_dropped
    ]


def test_hourly_quotes_take_all_columns_from_latest_tick(spark):
    tick = ramp(1)[0]
    ticks = [
        {**tick, "seq": 9, "ts": at(10.1)},
        {**tick, "seq": 1, "ts": at(10.9)},
        {**tick, "seq": 2, "ts": at(10.9), "price": None},
        {**tick, "seq": 3, "ts": at(11)},
        {**tick, "seq": 4, "ts": None},
    ]
    actual = [
        (row["hour_ts"], row["seq"], row["price"])
        for row in collect_records(hourly(spark, ticks), "ts")
    ]
    assert actual == [(at(10), 2, None), (at(11), 3, 100)]


def test_latest_feature_row_is_not_current_when_later_quote_is_incomplete(spark):
    ticks = (
        ramp_with_overrides(40, 39, market_cap=None)
        + ramp(40, "sound")
        + ramp(26, "young")
    )
    rows = collect_records(latest_feature_rows(hourly(spark, ticks)), "asset")
    assert [(row["ts"], row["is_current"]) for row in rows] == [
        (at(38), False),
        (at(39), True),
    ]


@pytest.mark.parametrize("mark", [0, 150, 400, 2000])
def test_trim_history_preserves_features_after_watermark(spark, mark):
    quotes_df = hourly(
        spark, generate_dirty_ticks({"a": 500, "b": 300}, odd_share=0.02)
    ).withColumn("mark_ts", F.lit(at(mark)))
    trimmed_df = trim_history(quotes_df, is_settled=F.col("ts") <= F.col("mark_ts"))
    assert_same_rows(
        storable_rows_after_watermark(trimmed_df),
        storable_rows_after_watermark(quotes_df),
    )
    assert mark < 400 or trimmed_df.count() < quotes_df.count()


def test_features_match_reference_implementation_on_dirty_ticks(spark):
    quotes_df = hourly(spark, generate_dirty_ticks({"rough": 700}))
    expected = expected_features(collect_records(quotes_df, "ts"))
    actual = collect_records(feature_rows(quotes_df), "ts")
    assert len(actual) > 300
    assert [row["ts"] for row in actual] == list(expected)
    for row in actual:
        assert {name: row[name] for name in (*MODEL_INPUTS, LABEL)} == pytest.approx(
            expected[row["ts"]], abs=1e-10
        )


def expected_features(quotes: list[dict]) -> dict:
    """Return complete feature rows keyed by timestamp, skipping rows that raise on a missing value or zero divisor."""

    def get_raw_value(name, i):
        return float(quotes[i][name] if i >= 0 else None)

    def get_forward_filled_value(name, i):
        return float(
            next(
                (
                    quote[name]
                    for quote in quotes[: max(i + 1, 0)][::-1]
                    if quote[name] is not None
                ),
                None,
            )
        )

    def compute_feature(name, i):
        base_name, _, lag = name.partition("_lag")
        if lag:
            return compute_feature(base_name, i - int(lag))
        if name in QUOTE_VALUE_COLUMNS:
            return get_raw_value(name, i)
        if name == "ma_diff_6_24":
            return compute_feature("ma_6h", i) - compute_feature("ma_24h", i)
        ts = quotes[i]["ts"]
        calendar_features = {
            "hour_of_day": ts.hour,
            "day_of_week": ts.weekday(),
            "is_weekend": int(ts.weekday() > 4),
        }
        if name in calendar_features:
            return calendar_features[name]
        indicator, _, periods = name[:-1].rpartition("_")
        window = range(i - int(periods) + 1, i + 1)
        if indicator == "ma":
            return statistics.fmean(get_raw_value("price", j) for j in window)
        if indicator == "volatility":
            return statistics.stdev(compute_feature("ret_1h", j) for j in window)
        source_column = {
            "ret": "price",
            "volume_change": "total_volume",
            "mcap_change": "market_cap",
        }[indicator]
        return (
            get_forward_filled_value(source_column, i)
            / get_forward_filled_value(source_column, i - int(periods))
            - 1
        )

    rows_by_ts = {}
    for i, quote in enumerate(quotes):
        try:
            inputs = {name: compute_feature(name, i) for name in MODEL_INPUTS}
        except (TypeError, ZeroDivisionError):
            continue
        future_price = quotes[i + 24]["price"] if i + 24 < len(quotes) else None
        rows_by_ts[quote["ts"]] = {
            **inputs,
            LABEL: None if future_price is None else int(future_price > quote["price"]),
        }
    return rows_by_ts
