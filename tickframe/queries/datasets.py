"""Training set queries: chronological splits, leakage checks and feature profiling.

The training set consists of the ``feature_rows`` with finite inputs and a label. Ordered by time,
the first 80% form the train split and the rest form the test split.
"""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import splits, statistics
from tickframe.queries.inputs import read_table, training_set
from tickframe.runtime import materialize
from tickframe.schemas import KEY_COLUMNS, LABEL, MODEL_INPUTS


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row its exact chronological index and the resulting train or test split."""
    return splits.add_numbered_split(
        _materialize_training_columns(spark, data_dir, *KEY_COLUMNS)
    )


def purged_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, positives and time range per asset and split, purging train rows whose labels leak test data."""
    split = splits.purge(
        splits.add_split(
            _materialize_training_columns(spark, data_dir, *KEY_COLUMNS, LABEL)
        )
    )
    return splits.span_summary(split, "asset", "split_name")


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff for an 80/20 split that keeps rows with equal timestamps together."""
    return splits.approximate_cutoff(
        _materialize_training_columns(spark, data_dir, "ts")
    )


def label_correlation_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with the label in the train split, per asset because pooling can hide leakage."""
    return statistics.label_correlations(_train_rows(spark, data_dir), by=["asset"])


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest and five lowest feature-label correlations; values near 1 or -1 indicate leakage."""
    return statistics.correlation_extremes(
        statistics.label_correlations(_train_rows(spark, data_dir))
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label to identify redundant features."""
    return statistics.correlation_matrix(
        _train_rows(spark, data_dir), [*MODEL_INPUTS, LABEL]
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from train to test and count test values outside the training range."""
    return statistics.drift(*splits.train_test_split(training_set(spark, data_dir)))


def approx_feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution with the approximate edges of 256 quantile bins."""
    return statistics.approximate_bin_edges(read_table(spark, data_dir, "feature_rows"))


def _materialize_training_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given training set columns to avoid rereading all 33 inputs on each pass."""
    return materialize(training_set(spark, data_dir).select(*columns))


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.train_test_split(training_set(spark, data_dir))[0]
