"""Tests for daily evaluation and publishing: output files and overwrite behavior on rerun."""

import json
import math
from datetime import date

import pytest

from tests.builders import (
    at,
    create_df,
    hours_since_start,
    append_parquet_file,
    payload,
    random_features,
    collect_records,
)
from tickframe.ml.store import ModelStore
from tickframe.ml.trees import Ensemble, Node
from tickframe.plans.publishing import publish_metrics, publish_predictions
from tickframe.schemas import PREDICTION_LOG_SCHEMA

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (8, 9, 10))


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> str:
    """Create a model store where version 1 always predicts down, 2 always predicts up and 3 needs a nonexistent column."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    for input_name, leaf_value in (
        ("ret_1h", -1.0),
        ("ret_1h", 1.0),
        ("ret_next_24h", 0.0),
    ):
        store.save(Ensemble((input_name,), 0.0, [[Node(0, leaf_value)]]), "constant")
    return store.path


def rising_features(n_hours):
    return [
        {**row, "price": 1.0 + i}
        for i, row in enumerate(random_features({"a": n_hours}))
    ]


def make_log_rows(*entries):
    """Build prediction log rows from ``(hour, run_id, overrides)`` tuples."""
    defaults = {
        "asset": "a",
        "model_version": 1,
        "y_proba_up": 0.5,
        "price_d": 1.0,
        "price_d1": 2.0,
    }
    return [
        {
            **defaults,
            "prediction_id": 100 * run_id + i,
            "ts": at(hour),
            "scored_at": at(100 + run_id),
            **overrides,
        }
        for i, (hour, run_id, overrides) in enumerate(entries)
    ]


def test_published_predictions_round_trip_exactly(spark, tmp_path):
    # Synthetic asset names that exercise CSV writer edge cases.
    edge_case_assets = [
        " padded ",
        'comma, "quote" and \\',
        "two\nlines",
        "#hash",
        "null",
        "",
    ]
    values = {"y_proba_up": 0.1 + 0.2, "price_d": 5e-324, "price_d1": 1 / 3 * 1e300}
    rows = make_log_rows(
        *(
            (50.5 + 1 / 3600e6, 1, {"asset": asset, **values})
            for asset in edge_case_assets
        )
    )
    published_df = publish_predictions(
        spark,
        append_parquet_file(tmp_path / "log", rows, PREDICTION_LOG_SCHEMA),
        str(tmp_path / "out"),
    )
    columns = ["asset", "ts", *values]
    expected_df = create_df(spark, rows, PREDICTION_LOG_SCHEMA)
    assert collect_records(published_df.select(*columns), "asset") == collect_records(
        expected_df.select(*columns), "asset"
    )


def test_republishing_day_overwrites_entire_previous_run(spark, tmp_path):
    first_run_path = append_parquet_file(
        tmp_path / "first",
        make_log_rows((0, 1, {}), (1, 1, {}), (24, 1, {}), (48, 1, {})),
        PREDICTION_LOG_SCHEMA,
    )
    rerun_path = append_parquet_file(
        tmp_path / "rerun",
        make_log_rows((1, 1, {}), (2, 2, {}), (24, 2, {"price_d": None})),
        PREDICTION_LOG_SCHEMA,
    )
    for source_path in (first_run_path, rerun_path):
        predictions_df = publish_predictions(spark, source_path, str(tmp_path / "out"))
        metrics_df = publish_metrics(spark, source_path, str(tmp_path / "out"))
    assert hours_since_start(predictions_df) == [2, 48]
    assert [
        (row["utc_date"], row["n_rows"])
        for row in collect_records(metrics_df, "utc_date")
    ] == [(FIRST, 2), (THIRD, 1)]
