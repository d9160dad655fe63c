"""Tests for boosted tree scoring, model input validation and handling of corrupt nodes."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation

from tests.builders import (
    to_feature_matrix,
    create_df,
    random_features,
    collect_records,
)
from tickframe.ml.scoring import add_predictions, materialize_scored, filter_scored
from tickframe.ml.trees import Ensemble, Node, build_ensemble

STUMP = Ensemble(
    ("ret_1h", "price"),
    0.25,
    [[Node(0, 0.0, 1, 5.0, 1, 2, 1.0), Node(1, -1.25), Node(1, -0.25)]],
)


def generate_discrete_features(input_names):
    """Generate rows with 100 equally frequent values per input, which 256 bins can separate but 64 cannot."""
    rows = random_features({"a": 700, "b": 300})
    ranks = to_feature_matrix(rows, input_names).argsort(axis=1).argsort(axis=1)
    return [
        row | dict(zip(input_names, row_ranks // 10 / 4))
        for row, row_ranks in zip(rows, ranks.T)
    ]


def test_inputs_are_matched_by_name_and_threshold_ties_go_right(spark):
    prices = ["4.999", "5", "NaN", "not a number", None]
    rows = [
        {"asset": "a", "ts": i, "price": price, "ret_1h": 0}
        for i, price in enumerate(prices)
    ]
    schema = "price string, unused double, asset string, ts int, ret_1h long"
    scored = materialize_scored(add_predictions(create_df(spark, rows, schema), STUMP))
    observation = Observation()
    assert (
        filter_scored(
            add_predictions(create_df(spark, rows, schema), STUMP), observation
        ).count()
        == 2
    )
    assert scored.n_masked == observation.get["n_masked"] == 3
    assert [
        (row["y_proba_up"], row["y_pred"]) for row in collect_records(scored.rows, "ts")
    ] == [
        (pytest.approx(1 / (1 + math.e)), 0),
        (0.5, 1),
    ]


def test_scoring_rejects_missing_input_columns_or_names(spark):
    df = create_df(spark, [], "price double")
    with pytest.raises(ValueError, match="lacks these model inputs: ret_1h"):
        add_predictions(df, STUMP)
    with pytest.raises(ValueError, match="no input names"):
        add_predictions(df, STUMP._replace(input_names=()))


@pytest.mark.parametrize(
    ("place", "blanked", "margins"),
    [
        (0, "threshold", [0, 0]),
        (0, "feature_index", [0, 0]),
        (0, "left_id", [0.25, 0]),
        (2, "leaf_value", [-1, 0.25]),
    ],
)
def test_nodes_with_null_fields_route_right_or_contribute_zero(place, blanked, margins):
    nodes = STUMP.node_rows()
    nodes[place][blanked] = None
    corrupted_ensemble = build_ensemble(
        STUMP.input_names, STUMP.base_margin, nodes[::-1]
    )
    assert (
        corrupted_ensemble.margins(np.array([[0.0, 0.0], [1.0, 9.0]])).tolist()
        == margins
    )
