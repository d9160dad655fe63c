"""Queries on ``prediction_log`` and the report archive.

Unless stated otherwise, queries use the latest prediction per model version, asset and timestamp,
and drop it if its probability or either price is missing.
"""

from pyspark.sql import DataFrame, SparkSession

from tickframe.ml.calibration import fit_calibration
from tickframe.operators import metrics, monitoring
from tickframe.operators.backtest import daily_backtest
from tickframe.operators.metrics import CONFUSION_CELLS
from tickframe.operators.monitoring import DAY_KEY
from tickframe.plans.publishing import publish_metrics, publish_predictions
from tickframe.queries.inputs import read_table, table_path
from tickframe.runtime import scratch_path
from tickframe.schemas import KEY_COLUMNS
from tickframe.sources.archive import (
    build_metrics_history,
    parse_archived_metrics,
    parse_archived_predictions,
)

_VERSION_KEY = ["model_version"]


def pooled_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's exact accuracy, ROC AUC and confusion matrix over all assets and days."""
    return metrics.score_metrics(_read_predictions(spark, data_dir), _VERSION_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's ROC AUC to within 0.005, using quantile sketches to avoid a sort."""
    return metrics.approximate_roc_auc(_read_predictions(spark, data_dir), _VERSION_KEY)


def roc_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's exact ROC curve and its accuracy at every decision threshold."""
    return metrics.threshold_sweep(_read_predictions(spark, data_dir), _VERSION_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall and F1, with support, by model version, asset and day."""
    return metrics.class_report(
        metrics.confusion_counts(_read_predictions(spark, data_dir), DAY_KEY), DAY_KEY
    )


def confusion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix by UTC hour to show when errors occur."""
    group_cols = ["model_version", "utc_hour"]
    return metrics.confusion_cells(
        metrics.confusion_counts(_read_predictions(spark, data_dir), group_cols),
        group_cols,
    )


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day accuracy per model version and asset to detect degradation."""
    return monitoring.rolling_accuracy(_read_predictions(spark, data_dir))


def accuracy_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's accuracy per asset with an always-down baseline."""
    return monitoring.compare_to_baseline(_read_predictions(spark, data_dir))


def backtest_logged_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily returns of buying on each model version's up signals against an always-buy baseline."""
    return daily_backtest(_read_predictions(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's predicted probability with the observed positive rate in ten bins."""
    return monitoring.compute_calibration_bins(_read_predictions(spark, data_dir))


def fit_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration to correct the bias in each model version's probabilities."""
    return fit_calibration(_read_predictions(spark, data_dir), _VERSION_KEY)


def version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise, using only the hours that both have scored."""
    return monitoring.compare_versions_pairwise(_read_predictions(spark, data_dir))


def hourly_label_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the true and predicted labels of each model version, asset and day to one column per hour."""
    return metrics.hourly_label_grid(_read_predictions(spark, data_dir), DAY_KEY)


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's probabilities and true labels, indexed in time order for plotting."""
    indexed_df = monitoring.add_sample_index(_read_predictions(spark, data_dir))
    return indexed_df.select(
        "model_version",
        "sample_index",
        *KEY_COLUMNS,
        "utc_hour",
        "y_true",
        "y_proba_up"
    )


def latest_day_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly predictions and the confusion matrix of each asset's latest evaluated day, for a results page."""
    latest_df = monitoring.latest_day_predictions(_read_predictions(spark, data_dir))
    return latest_df.select(
        *KEY_COLUMNS,
        "utc_date",
        "utc_hour",
        "model_version",
        "y_true",
        "y_pred",
        "y_proba_up",
        *CONFUSION_CELLS
    )


def write_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions from each day's latest run to daily CSV files and read them back."""
    return publish_predictions(
        spark, table_path(data_dir, "prediction_log"), scratch_path(spark, "reports")
    )


def write_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics per model version, asset and day to daily JSON files and read them back."""
    metrics_df = publish_metrics(
        spark, table_path(data_dir, "prediction_log"), scratch_path(spark, "reports")
    )
    return metrics_df.select(
        *DAY_KEY, "n_rows", *CONFUSION_CELLS, "accuracy", "roc_auc"
    )


def load_prediction_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived prediction files of both layouts into one table, flagging rows stored under the wrong date."""
    return parse_archived_predictions(read_table(spark, data_dir, "report_files"))


def load_metrics_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived metrics files of both layouts into one history table."""
    return parse_archived_metrics(read_table(spark, data_dir, "report_files")).drop(
        "folder_date"
    )


def archived_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily metrics history from the archive, recomputing missing metrics from predictions."""
    return build_metrics_history(read_table(spark, data_dir, "report_files"))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.current_predictions(read_table(spark, data_dir, "prediction_log"))
