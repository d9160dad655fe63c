"""Edge-case tests for queries, using small synthetic inputs and hand-computed results."""

import math
from datetime import timedelta

import pytest

from tests.builders import (
    at,
    append_parquet_file,
    ramp,
    random_features,
    collect_records,
)
from tickframe.ml.store import ModelStore
from tickframe.ml.trees import Ensemble, Node
from tickframe.queries import (
    datasets,
    feature_table,
    features,
    monitoring,
    quotes,
    scoring,
)
from tickframe.schemas import (
    FEATURES_SCHEMA,
    LABEL,
    PREDICTION_LOG_SCHEMA,
    TICKS_SCHEMA,
)

# Predicts up if and only if ``ret_1h`` is non-negative.
MOMENTUM_MODEL = Ensemble(
    ("ret_1h",), 0.0, [[Node(0, 0.0, 0, 0.0, 1, 2, 1.0), Node(1, -1.0), Node(1, 1.0)]]
)
(TEMPLATE,) = random_features({"a": 1})


def day(offset):
    return at(0).date() + timedelta(days=offset)


def make_tick(seq, hour, price=1.0, asset="a"):
    ts = None if hour is None else at(hour)
    return {
        "seq": seq,
        "asset": asset,
        "ts": ts,
        "price": price,
        "market_cap": 5.0,
        "total_volume": 7.0,
    }


def stored(hour, asset="a", **values):
    return TEMPLATE | {"asset": asset, "ts": at(hour)} | values


def make_scored_row(hour, probability, next_day_price, version=1, asset="a"):
    row = {
        "asset": asset,
        "ts": at(hour),
        "model_version": version,
        "y_proba_up": probability,
    }
    return row | {"price_d": 10.0, "price_d1": next_day_price, "scored_at": at(999)}


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns tuples sorted by the first ``n_keys`` columns."""

    def run_query(query, n_keys, ticks=(), feature_rows=(), log=()):
        append_parquet_file(tmp_path / "quote_ticks.parquet", ticks, TICKS_SCHEMA)
        append_parquet_file(
            tmp_path / "feature_rows.parquet", feature_rows, FEATURES_SCHEMA
        )
        log_with_ids = [row | {"prediction_id": i} for i, row in enumerate(log)]
        append_parquet_file(
            tmp_path / "prediction_log.parquet",
            log_with_ids[::-1] + log_with_ids[:1],
            PREDICTION_LOG_SCHEMA,
        )
        result_df = query(spark, str(tmp_path))
        rows = collect_records(result_df, *result_df.columns[:n_keys])
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in rows
        ]

    return run_query


def test_lag_of_exactly_one_day_is_too_late(answer):
    ticks = [
        make_tick(1, 30),
        make_tick(2, 6),
        make_tick(2, 6),
        make_tick(3, 6.001),
        make_tick(4, 30),
        make_tick(5, None),
        make_tick(6, 0, asset="b"),
    ]
    assert answer(quotes.late_quote_report, 1, ticks) == [
        ("a", 4, 1, 2, 1, 86_400),
        ("b", 1, 0, 0, 0, 0),
    ]


def test_outages_are_gaps_between_hours_with_ticks(answer):
    ticks = [
        make_tick(seq, hour, None)
        for seq, hour in enumerate([20.25, 21.9, 21.5, 25, 25.5, 27.75, None])
    ]
    assert answer(quotes.quote_outages, 2, [*ticks, make_tick(9, 23, asset="b")]) == [
        ("a", at(22), at(25), 3, at(21.9), at(25)),
        ("a", at(26), at(27), 1, at(25.5), at(27.75)),
    ]


def test_dedup_keeps_latest_version_even_with_missing_price(answer):
    ticks = [
        make_tick(3, 0, math.nan),
        make_tick(1, 0, 2.0),
        make_tick(1, 0, 2.0),
        make_tick(2, 1, -1.0),
        make_tick(4, None),
        make_tick(5, 0, 0.0, "A"),
    ]
    assert answer(quotes.dedup_quote_ticks, 2, ticks) == [
        ("A", at(0), 5, 0, 5, 7, 1),
        ("a", at(0), 3, None, 5, 7, 2),
        ("a", at(1), 2, -1, 5, 7, 1),
    ]


def test_hourly_bucket_start_is_inclusive(answer):
    ticks = [
        make_tick(9, 0.25, 1.0),
        make_tick(1, 0.75, 2.0),
        make_tick(2, 0.75, math.inf),
        make_tick(3, 1, 4.0),
        make_tick(4, 3.5, 5.0),
    ]
    assert answer(quotes.hourly_last_quotes, 2, ticks) == [
        ("a", at(0), at(0.75), None, 5, 7, 2),
        ("a", at(1), at(1), 4, 5, 7, 1),
        ("a", at(3), at(3.5), 5, 5, 7, 1),
    ]


def test_row_counts_per_feature_stage(answer):
    # Of 55 hourly quotes, 26 are warm-up rows. Those up to hour 40 are at least a day older than the latest, and 5 have a quote 24 rows ahead.
    ticks = [
        *ramp(54, "a"),
        make_tick(97, 64),
        make_tick(98, 64.5),
        make_tick(99, 3, asset="b"),
    ]
    assert answer(features.feature_stage_counts, 2, ticks) == [
        ("a", "engineered", 29, at(26), at(64.5)),
        ("a", "hourly", 55, at(0), at(64.5)),
        ("a", "labelled", 5, at(26), at(30)),
        ("a", "matured", 15, at(26), at(40)),
        ("a", "quotes", 56, at(0), at(64.5)),
        ("b", "engineered", 0, None, None),
        ("b", "hourly", 1, at(3), at(3)),
        ("b", "labelled", 0, None, None),
        ("b", "matured", 0, None, None),
        ("b", "quotes", 1, at(3), at(3)),
    ]


def test_row_based_and_time_based_labels_diverge_across_gaps(answer):
    # With hours 1 and 26 missing, hours 0, 2, 3 pair with 25, 27, 28 by row offset, and 0, 3, 4 with 24, 27, 28 by timestamp.
    ticks = [
        make_tick(hour, hour, 2.0 if hour == 25 else 1.0)
        for hour in range(29)
        if hour not in (1, 26)
    ]
    assert answer(features.label_truth_agreement, 1, ticks) == [
        ("a", 27, 2, 1, 1, 2, 1)
    ]


def test_label_balance_treats_ties_as_down_and_counts_null_prices_in_offset(answer):
    ticks = [
        make_tick(hour, hour, price)
        for hour, price in enumerate([1.0, 2.0, 2.0, None, 3.0, 0.5, 1.0, 9.0])
    ]
    assert answer(features.label_balance_by_horizon, 2, ticks) == [
        ("a", 1, 5, 3, 1, 0.6),
        ("a", 6, 2, 1, 1, 0.5),
        ("a", 12, 0, 0, 0, None),
        ("a", 24, 0, 0, 0, None),
    ]


def test_only_quotes_strictly_after_watermark_are_pending(answer):
    ticks = [
        make_tick(1, 5),
        make_tick(2, 6),
        make_tick(3, 6),
        make_tick(4, 7),
        make_tick(5, 1, asset="new"),
        make_tick(6, None, asset="timeless"),
    ]
    assert answer(
        feature_table.high_water_marks,
        1,
        ticks,
        [stored(4), stored(5, price=None), stored(2, "quiet")],
    ) == [
        ("a", at(5), 2, at(7), 2),
        ("new", None, 0, at(1), 1),
        ("quiet", at(2), 1, None, 0),
    ]


def test_missing_hours_for_partial_empty_and_full_days(answer):
    rows = [
        stored(hour) for hour in (*range(1, 16), 15.5, *range(18, 24), *range(48, 72))
    ]
    assert answer(feature_table.missing_hours, 2, feature_rows=rows) == [
        ("a", day(0), 22, 21, "0,16,17"),
        ("a", day(1), 0, 0, ",".join(map(str, range(24)))),
        ("a", day(2), 24, 24, ""),
    ]


def test_purge_removes_all_train_rows_when_asset_has_fewer_than_24(answer):
    rows = [stored(hour, **{LABEL: hour % 2}) for hour in range(37)] + [
        stored(hour, "b", **{LABEL: 1}) for hour in (0, 1, 29)
    ]
    assert answer(
        datasets.purged_split_summary,
        2,
        feature_rows=[*rows, stored(5, "c", **{LABEL: None})],
    ) == [
        ("a", "purged", 24, 12, at(6), at(29)),
        ("a", "test", 7, 3, at(30), at(36)),
        ("a", "train", 6, 3, at(0), at(5)),
        ("b", "purged", 2, 2, at(0), at(1)),
        ("b", "test", 1, 1, at(29), at(29)),
    ]


def test_drift_reports_standardized_shift_and_values_outside_train_range(answer):
    series = {
        "price": [1.0, 1.0, 1.0, 5.0, 6.0],
        "ret_1h": [1.0, 1.0, 1.0, 5.0, 1.0],
        "ma_6h": [3.0, 3.0, 3.0, 3.0, 2.0],
    }
    rows = [
        stored(hour, **{name: values[hour] for name, values in series.items()})
        for hour in range(5)
    ]
    actual = answer(datasets.train_test_drift, 1, feature_rows=rows)
    assert len(actual) == 33 and [row for row in actual if row[0] in series] == [
        ("ma_6h", 3, 0, 2, None, 1),
        ("price", 2, 2, 6, 2, 1),
        ("ret_1h", 2, 2, 1, -0.5, 0),
    ]


def test_holdout_classification_report(spark, tmp_path, answer):
    ModelStore(spark, str(tmp_path)).save(MOMENTUM_MODEL)
    outcomes = [(1.0, 0)] * 20 + [(-1.0, 0), (1.0, 0), (1.0, 1), (1.0, 1), (0.0, 1)]
    rows = [
        stored(hour, ret_1h=hourly_return, **{LABEL: label})
        for hour, (hourly_return, label) in enumerate(outcomes)
    ]
    assert answer(scoring.holdout_class_report, 2, feature_rows=rows) == [
        (1, "0", 1, 0.5, round(2 / 3, 9), 2),
        (1, "1", 0.75, 1, round(6 / 7, 9), 3),
        (1, "accuracy", None, None, 0.8, 5),
        (1, "macro avg", 0.875, 0.75, round(16 / 21, 9), 5),
        (1, "weighted avg", 0.85, 0.8, round(82 / 105, 9), 5),
    ]


def test_unreported_days_returns_each_skip_reason(spark, tmp_path, answer):
    store = ModelStore(spark, str(tmp_path))
    store.save(MOMENTUM_MODEL)
    rows = [
        stored(1, ma_6h=None),
        stored(25),
        stored(25.5, ret_1h=math.nan),
        stored(26),
    ]
    rows += [stored(49), stored(50, price=None), stored(75), stored(125, "b")]
    assert answer(scoring.unreported_days, 2, feature_rows=rows) == [
        ("a", day(1), "all_masked", 2, 2, 2),
        ("a", day(2), "no_paired_hour", 2, 1, 0),
        ("a", day(3), "no_data_d1", 1, 0, 0),
        ("a", day(4), "no_data_d", 0, 0, 0),
        ("a", day(5), "no_data_d", 0, 0, 0),
        ("b", day(5), "no_data_d1", 1, 0, 0),
    ]
    store.save(MOMENTUM_MODEL._replace(input_names=("tomorrow",)))
    with pytest.raises(ValueError, match="tomorrow"):
        scoring.unreported_days(spark, str(tmp_path))


def test_rolling_accuracy_window_spans_seven_calendar_days(answer):
    log = [
        make_scored_row(0, 0.9, 11),
        make_scored_row(1, 0.9, 11),
        make_scored_row(2, 0.9, 9),
        make_scored_row(6 * 24, 0.1, 11),
        make_scored_row(7 * 24, 0.5, 11),
    ]
    assert answer(monitoring.rolling_accuracy, 3, log=log) == [
        (1, "a", day(0), 3, round(2 / 3, 9), 3, round(2 / 3, 9)),
        (1, "a", day(6), 1, 0, 4, 0.5),
        (1, "a", day(7), 1, 1, 2, 0.5),
    ]


def test_unchanged_price_counts_as_down_and_tie_does_not_beat_baseline(answer):
    log = [
        make_scored_row(0, 0.5, 10),
        make_scored_row(1, 0.9, 11),
        make_scored_row(2, 0.1, 9),
        make_scored_row(3, 0.1, 10),
        make_scored_row(4, 0.9, 11),
    ]
    log += [
        make_scored_row(4, math.nan, 11),
        make_scored_row(0, 0.7, 11, asset="b"),
        make_scored_row(0, 0.7, 9, asset="c"),
    ]
    assert answer(monitoring.accuracy_against_baseline, 2, log=log) == [
        (1, "a", 4, 0.75, 0.75, 0.5, 0, False),
        (1, "b", 1, 1, 0, 1, 1, True),
        (1, "c", 1, 0, 1, 1, -1, False),
    ]


def test_probability_of_one_falls_in_last_calibration_bin(answer):
    log = [
        make_scored_row(0, 1.0, 9),
        make_scored_row(1, 0.9, 11),
        make_scored_row(2, 0.0, 9),
        make_scored_row(3, 0.1, 11),
        make_scored_row(4, 1.5, 11),
    ]
    assert answer(monitoring.calibration_bins, 2, log=log) == [
        (1, 0, 1, 0, 0, 0, 0),
        (1, 1, 1, 1, 0.1, 1, 0.81),
        (1, 9, 2, 1, 0.95, 0.5, 0.505),
    ]


def test_version_disagreement_matches_exact_timestamps_and_uses_per_version_labels(
    answer,
):
    log = [
        make_scored_row(hour, 0.9, next_day_price)
        for hour, next_day_price in enumerate([11, 11, 9, 9, 11])
    ]
    log += [
        make_scored_row(0, 0.6, 11, 2),
        make_scored_row(1, 0.6, 9, 2),
        make_scored_row(2, 0.4, 9, 2),
        make_scored_row(3, 0.6, 9, 2),
        make_scored_row(4.5, 0.6, 11, 2),
    ]
    log += [make_scored_row(4, 0.1, 11, 3), make_scored_row(0, 0.9, 11, 4, "b")]
    assert answer(monitoring.version_disagreement, 2, log=log) == [
        (1, 2, 4, 1, 1, 1, 1, 1),
        (1, 3, 1, 1, 0, 1, 0, 0),
    ]


def test_label_grid_uses_latest_valid_row_per_hour(answer):
    log = [
        make_scored_row(0.5, 0.1, 11),
        make_scored_row(0, 0.9, 9),
        make_scored_row(0.75, 0.9, None),
        make_scored_row(23, 0.5, 10),
    ]
    assert answer(monitoring.hourly_label_grid, 4, log=log) == [
        (1, "a", day(0), "Predicted", 0, *[None] * 22, 1),
        (1, "a", day(0), "True", 1, *[None] * 22, 0),
    ]


def test_predictions_are_indexed_by_timestamp_then_asset(answer):
    log = [
        make_scored_row(25, 0.1, 11),
        make_scored_row(3, 0.2, 9),
        make_scored_row(3, 0.3, 11, asset="Z"),
        make_scored_row(4, None, 9),
        make_scored_row(9, 0.4, 9, 2),
    ]
    assert answer(monitoring.prediction_series, 2, log=log) == [
        (1, 0, "Z", at(3), 3, 1, 0.3),
        (1, 1, "a", at(3), 3, 0, 0.2),
        (1, 2, "a", at(25), 1, 1, 0.1),
        (2, 0, "a", at(9), 9, 0, 0.4),
    ]


def test_latest_day_takes_precedence_over_highest_version(answer):
    log = [
        make_scored_row(0, 0.9, 11, 9),
        make_scored_row(24, 0.9, 11),
        make_scored_row(25, 0.9, 9, 2),
        make_scored_row(26, 0.2, 11, 2),
    ]
    log += [make_scored_row(48, 0.9, None, 2), make_scored_row(5, 0.1, 9, asset="b")]
    assert answer(monitoring.latest_day_results, 2, log=log) == [
        ("a", at(25), day(1), 1, 2, 0, 1, 0.9, 0, 1, 1, 0),
        ("a", at(26), day(1), 2, 2, 1, 0, 0.2, 0, 1, 1, 0),
        ("b", at(5), day(0), 5, 1, 0, 0, 0.1, 1, 0, 0, 0),
    ]


def test_backtest_compounds_returns_and_floors_drawdown_peak_at_one(answer):
    log = [
        make_scored_row(0, 0.5, 6),
        make_scored_row(1, 0.4, 15, asset="b"),
        make_scored_row(72, 0.9, 20),
        make_scored_row(73, 0.9, 0),
    ]
    log += [
        make_scored_row(96, 0.9, 5),
        make_scored_row(120, 0.1, 30),
        make_scored_row(0, 0.9, 11, 2),
    ]
    assert answer(monitoring.backtest_logged_signals, 2, log=log) == [
        (1, day(0), 2, 1, -0.2, 0.05, 0.8, 1.05, 0.2),
        (1, day(3), 1, 1, 1, 1, 1.6, 2.1, 0),
        (1, day(4), 1, 1, -0.5, -0.5, 0.8, 1.05, 0.5),
        (1, day(5), 1, 0, 0, 2, 0.8, 3.15, 0.5),
        (2, day(0), 1, 1, 0.1, 0.1, 1.1, 1.1, 0),
    ]
