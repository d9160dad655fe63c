"""Experiments that fit and compare several models on data pooled across all assets."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.direction import log_loss
from tickframe.ml.boosting import BoostingParams
from tickframe.ml.scoring import add_predictions, loss_curve, margin, prediction_columns
from tickframe.ml.training import fit_model, fit_models
from tickframe.operators.indicators import HORIZON
from tickframe.operators.metrics import score_metrics
from tickframe.operators.splits import (
    TRAIN_FRACTION,
    TimeIndex,
    add_split,
    span_summary,
)
from tickframe.runtime import materialize, run_concurrently
from tickframe.schemas import LABEL


def fit_loss_curve(
    df: DataFrame, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Fit on the training split, and return the train and test log loss after each boosting round."""
    split_df = add_split(df)
    curve_df = loss_curve(
        split_df, fit_model(split_df.where("split_name = 'train'"), params)
    )
    tree_counts_df = df.sparkSession.range(params.n_trees).selectExpr(
        "int(id + 1) AS n_trees"
    )
    split_names = ("train", "test")
    row_counts = (
        F.expr(f"sum(if(split_name = '{name}', n_rows, 0)) AS n_{name}")
        for name in split_names
    )
    losses = (
        F.expr(f"max(if(split_name = '{name}', log_loss, NULL)) AS {name}_log_loss")
        for name in split_names
    )
    return (
        tree_counts_df.unionByName(curve_df, allowMissingColumns=True)
        .groupBy("n_trees")
        .agg(*row_counts, *losses)
    )


def walk_forward_validate(
    df: DataFrame, params: BoostingParams = BoostingParams(), n_folds: int = 4
) -> DataFrame:
    """Run expanding-window validation over ``n_folds + 1`` equal chronological blocks, testing on all but the first.

    Training ends one day before each test block, so that test prices don't leak into training labels. A fold whose
    training set is missing a class gets no model and null metrics. The other folds share the same training passes.
    """
    spark = df.sparkSession
    time_index = TimeIndex(df)
    folds = range(1, n_folds + 1)
    boundaries = [
        math.ceil(time_index.n_rows * Fraction(block, n_folds + 1))
        for block in range(n_folds + 2)
    ]

    def get_train_set(fold: int) -> DataFrame:
        start = boundaries[fold]
        stop = boundaries[fold + 1]
        fold_train_df = df.limit(0)
        if start < stop:
            fold_train_df = df.where(
                F.col("ts") <= time_index.key_at(start)[0] - timedelta(hours=HORIZON)
            )
        return fold_train_df.withColumn("fold", F.lit(fold))

    train_df = reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(get_train_set, fold) for fold in folds]),
    )
    fold_counts = (
        span_summary(train_df, "fold").select("fold", "n_rows", "n_up").collect()
    )
    n_train = {fold: n_rows for fold, n_rows, _ in fold_counts}
    trainable_folds = [fold for fold, n_rows, n_up in fold_counts if 0 < n_up < n_rows]
    models = fit_models(
        train_df.where(F.col("fold").isin(trainable_folds)),
        F.col("fold").cast("string"),
        params,
    )

    def evaluate_fold(fold: int) -> DataFrame:
        test_df = df.where(time_index.between(boundaries[fold], boundaries[fold + 1]))
        summary_df = span_summary(test_df).selectExpr(
            f"{fold} AS fold",
            f"{n_train.get(fold, 0)}L AS n_train",
            "n_rows AS n_test",
            "n_up AS n_test_up",
            "first_ts AS test_first_ts",
            "last_ts AS test_last_ts",
        )
        if fold not in trainable_folds:
            return summary_df.selectExpr(
                "*", "double(NULL) AS accuracy", "double(NULL) AS roc_auc"
            )
        scored_df = add_predictions(test_df, models[str(fold)])
        scored_df = scored_df.withColumns({"fold": F.lit(fold), "y_true": F.col(LABEL)})
        metrics_df = materialize(
            score_metrics(scored_df, ["fold"]).select("fold", "accuracy", "roc_auc")
        )
        return materialize(summary_df).join(metrics_df, "fold")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(evaluate_fold, fold) for fold in folds]),
    )


def tune_hyperparameters(
    df: DataFrame,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (50, 100, 300),
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Grid search depths and tree counts, validating on the end of the training split; the test split is held out.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once. ``is_best``
    marks the lowest log loss, with ties going to the smallest model.
    """
    spark, time_index = df.sparkSession, TimeIndex(df)
    n_train = math.floor(time_index.n_rows * TRAIN_FRACTION)
    n_fit = math.floor(n_train * TRAIN_FRACTION)
    fit_df = df.where(time_index.before(n_fit))
    validation_df = df.where(time_index.between(n_fit, n_train))
    depth_configs = [
        replace(params, depth=depth, n_trees=max(tree_counts)) for depth in depths
    ]
    models = run_concurrently(
        spark, [partial(fit_model, fit_df, config) for config in depth_configs]
    )

    param_cols = ["tree_depth", "n_trees"]
    grid = [
        (depth, n_trees, model)
        for depth, model in zip(depths, models)
        for n_trees in tree_counts
    ]
    margin_structs = [
        F.struct(F.lit(depth), F.lit(n), margin(model.first(n)))
        for depth, n, model in grid
    ]
    scored_df = validation_df.select(
        F.col(LABEL).alias("y_true"),
        F.inline(F.array(*margin_structs)).alias(*param_cols, "margin"),
    ).withColumns(prediction_columns(F.col("margin")))
    metrics_df = score_metrics(
        scored_df,
        param_cols,
        means={"log_loss": log_loss(F.col("margin"), F.col("y_true"))},
    )

    grid_df = spark.tvf.inline(
        F.array(*(F.struct(F.lit(depth), F.lit(n)) for depth, n, _ in grid))
    )
    results_df = materialize(
        grid_df.toDF(*param_cols).join(metrics_df, param_cols, "left")
    )
    best = results_df.orderBy(
        F.asc_nulls_last("log_loss"), "n_trees", "tree_depth"
    ).first()
    return results_df.selectExpr(
        *param_cols,
        f"{n_fit}L AS n_fit",
        f"{n_train - n_fit}L AS n_validate",
        "log_loss",
        "roc_auc",
        f"tree_depth = {best.tree_depth} AND n_trees = {best.n_trees} AS is_best",
    )
