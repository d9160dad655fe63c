"""Queries that apply and inspect the saved models in ``model_versions`` and ``model_nodes``.

The active model is the one with the highest version.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.hours import comma_list
from tickframe.functions.utc import collect_timestamp_aggregates, utc_date
from tickframe.ml import inspection
from tickframe.ml.expressions import compiled_margin
from tickframe.ml.scoring import (
    add_predictions,
    loss_curve,
    require_inputs,
    filter_scored,
)
from tickframe.ml.store import ModelStore
from tickframe.operators import coverage
from tickframe.operators.dedup import keep_last_per_hour
from tickframe.operators.labels import add_next_day
from tickframe.operators.metrics import CONFUSION_CELLS, class_report, confusion_counts
from tickframe.operators.splits import add_split, train_test_split
from tickframe.plans import inference, recurring
from tickframe.queries.inputs import read_table, table_path, training_set
from tickframe.runtime import scratch_path
from tickframe.schemas import KEY_COLUMNS, LABEL
from tickframe.sources.tables import get_latest_feature_date


def score_feature_rows(
    spark: SparkSession,
    data_dir: str,
    model_version: int | None = None,
    counter: Observation | str = "scoring",
) -> DataFrame:
    """Predict the probability of a price increase for every feature row that has all the model's inputs.

    Dropped rows are counted in the same pass, as the observed metric ``n_masked`` of ``counter``.
    """
    model = ModelStore(spark, data_dir).load(model_version)
    predictions_df = add_predictions(
        read_table(spark, data_dir, "feature_rows"), model.ensemble
    )
    return filter_scored(
        predictions_df.select(
            *KEY_COLUMNS, model.version_column(), "y_proba_up", "y_pred"
        ),
        counter,
    )


def score_without_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same scores as ``score_feature_rows`` with a compiled SQL expression, so executors need no Python."""
    model = ModelStore(spark, data_dir).load()
    predictions_df = add_predictions(
        read_table(spark, data_dir, "feature_rows"), model.ensemble, compiled_margin
    )
    return filter_scored(
        predictions_df.select(
            *KEY_COLUMNS, model.version_column(), "y_proba_up", "y_pred"
        )
    )


def forecast_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each asset's latest raw ticks whether its price will be higher in 24 hours."""
    return inference.forecast(
        spark, table_path(data_dir, "quote_ticks"), data_dir
    ).drop("model_name")


def ticks_to_daily_forecasts(
    spark: SparkSession, data_dir: str, hours_before: Sequence[int] = (48, 24)
) -> DataFrame:
    """Simulate successive production runs from empty tables and report what each stores and forecasts per asset.

    Earlier runs read the ticks that had landed ``hours_before`` the latest quote. The final run reads all ticks.
    """
    source_path = table_path(data_dir, "quote_ticks")
    output_dir = scratch_path(spark, "daily-runs")
    table_paths = [
        f"{output_dir}/{name}" for name in ("ticks", "features", "forecasts")
    ]
    (latest_ts,) = collect_timestamp_aggregates(
        spark.read.parquet(source_path), F.max("ts")
    )
    cutoffs = [
        *(latest_ts and latest_ts - timedelta(hours=hours) for hours in hours_before),
        None,
    ]
    run_dfs = [
        recurring.daily_run(spark, source_path, *table_paths, data_dir, cutoff).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, cutoff in enumerate(cutoffs, 1)
    ]
    return reduce(DataFrame.union, run_dfs)


def next_day_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored hour by whether the price was higher in the same hour of the next day."""
    hourly_df = keep_last_per_hour(
        read_table(spark, data_dir, "feature_rows").select(*KEY_COLUMNS, "price")
    )
    pairs_df = (
        add_next_day(hourly_df).where("has_next_day").withColumn("ts", F.col("hour_ts"))
    )
    return pairs_df.select(
        *KEY_COLUMNS,
        utc_date("ts").alias("utc_date"),
        "utc_hour",
        "price_d",
        "price_d1",
        "y_true",
    )


def daily_inference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for two days before the latest date and return its hourly predictions and outcomes."""
    source_path = table_path(data_dir, "feature_rows")
    predictions_df = inference.evaluate_day(
        spark, source_path, data_dir, scratch_path(spark, "reports")
    ).predictions
    return predictions_df.select(
        *KEY_COLUMNS,
        "utc_hour",
        "y_true",
        "y_pred",
        "y_proba_up",
        "price_d",
        "price_d1",
    )


def evaluate_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all daily reports in one job and return the metrics and missing hours per asset and day."""
    source_path = table_path(data_dir, "feature_rows")
    metrics_df = inference.evaluate_days(
        spark, source_path, data_dir, scratch_path(spark, "reports")
    ).metrics
    return metrics_df.select(
        "asset",
        F.col("utc_date").alias("target_utc_date"),
        "model_name",
        "model_version",
        "n_rows",
        "accuracy",
        "roc_auc",
        *CONFUSION_CELLS,
        *(
            comma_list(F.col(name)).alias(name)
            for name in ("missing_hours_d", "missing_hours_d1")
        ),
    )


def unreported_days(
    spark: SparkSession, data_dir: str, model_version: int | None = None
) -> DataFrame:
    """List each asset and day for which the daily evaluation produces no report, with the reason."""
    feature_names = ModelStore(spark, data_dir).describe(model_version).feature_names
    features_df = read_table(spark, data_dir, "feature_rows")
    require_inputs(feature_names, features_df.columns)
    return coverage.unreported_days(
        features_df,
        feature_names,
        get_latest_feature_date(spark, table_path(data_dir, "feature_rows")),
    )


def check_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inputs missing from the feature table and the scorable row count for each model version."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return inspection.scorable_counts(
        ModelStore(spark, data_dir).versions(), features_df
    ).select(
        "model_version",
        "n_inputs",
        "missing_names",
        "n_unused",
        "status",
        "n_scorable",
        "n_masked",
    )


def unscorable_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that scoring drops for missing inputs per asset and day, and list those inputs."""
    feature_names = ModelStore(spark, data_dir).describe().feature_names
    return inspection.masked_by_day(
        read_table(spark, data_dir, "feature_rows"), feature_names
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every usable model version on the same test set, including its agreement with the latest."""
    _, test_df = train_test_split(training_set(spark, data_dir))
    comparison_df = inspection.compare_models(
        test_df, inspection.usable_models(ModelStore(spark, data_dir))
    )
    return comparison_df.select(
        "model_version", "n_rows", "accuracy", "roc_auc", "log_loss", "agreement"
    )


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's precision, recall and F1 on the full test set to reveal bias toward one class."""
    model = ModelStore(spark, data_dir).load()
    _, test_df = train_test_split(training_set(spark, data_dir))
    scored_df = add_predictions(test_df, model.ensemble).select(
        model.version_column(), test_df[LABEL].alias("y_true"), "y_pred"
    )
    return class_report(
        confusion_counts(scored_df, ["model_version"]), ["model_version"]
    )


def saved_model_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's train and test log loss after each tree."""
    return loss_curve(
        add_split(training_set(spark, data_dir)),
        ModelStore(spark, data_dir).load().ensemble,
    )


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's top 20 features by mean split gain, flagging a dominant one as possible leakage."""
    store = ModelStore(spark, data_dir)
    return inspection.feature_importance(store.versions(), store.nodes()).drop(
        "model_name"
    )
