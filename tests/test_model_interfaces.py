"""Tests that a model's SQL expression and ``pyspark.ml`` stage are consistent with the library's scoring functions."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tests.builders import create_df, random_features, collect_records
from tickframe.ml.estimator import DirectionClassifier
from tickframe.ml.expressions import compiled_margin, margin_sql
from tickframe.ml.scoring import margin
from tickframe.ml.store import ModelStore
from tickframe.ml.trees import Ensemble, Node
from tickframe.queries.inputs import read_table
from tickframe.schemas import FEATURES_SCHEMA, LABEL


def test_compiled_margin_matches_exactly_without_python_udf(
    spark, small_data_dir, configure, capsys
):
    configure("spark.sql.codegen.fallback", False)
    configure("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    model = ModelStore(spark, small_data_dir).load().ensemble
    features_df = read_table(spark, small_data_dir, "feature_rows")
    compiled_df = features_df.select(
        "asset", "ts", compiled_margin(model).alias("margin")
    )
    assert collect_records(compiled_df) == collect_records(
        features_df.select("asset", "ts", margin(model).alias("margin"))
    )
    compiled_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_margin_sql_handles_edge_case_names_values_and_thresholds(spark):
    split_tree = [Node(0, 0.0, 0, 5.0, 1, 2, 1.0), Node(1, -1e-300), Node(1, 0.1)]
    always_right_tree = [Node(0, 0.0, 0, -math.inf, 1, 2), Node(1, 9.0), Node(1)]
    sql = margin_sql(
        Ensemble(
            ("odd `name`.x",), 0.0, [split_tree, always_right_tree, [Node(0, -0.0)]]
        )
    )
    values_clause = "VALUES ('4.999'), ('5'), ('NaN'), ('-inf'), ('text'), (NULL) AS given(`odd ``name``.x`)"
    assert [
        value for (value,) in spark.sql(f"SELECT {sql} FROM {values_clause}").collect()
    ] == [-1e-300, 0.1, *[None] * 4]


def test_classifier_supports_mllib_tuning(spark):
    classifier = DirectionClassifier(maxIter=3, maxDepth=2)
    param_grid = (
        ParamGridBuilder()
        .addGrid(classifier.inputCols, [["price"], ["ret_6h"]])
        .build()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="y_proba_up", labelCol=LABEL
    )
    grid_search = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=param_grid, evaluator=evaluator, seed=1
    )
    assert grid_search.fit(
        create_df(spark, random_features({"a": 400}), FEATURES_SCHEMA)
    ).bestModel.ensemble.input_names == ("ret_6h",)
