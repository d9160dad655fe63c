"""Jobs that publish the prediction log as daily report files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.metrics import score_metrics
from tickframe.operators.monitoring import (
    DAY_KEY,
    current_predictions,
    latest_run_predictions,
)
from tickframe.sources.reports import DailyReports, flat_metrics, metrics_records
from tickframe.sources.tables import DatePartitionedTable


def publish_predictions(
    spark: SparkSession, source: str, report_path: str
) -> DataFrame:
    """Overwrite each logged day's CSV partition with its latest run and return all published rows."""
    log_df = spark.read.parquet(source)
    return _publish(
        DailyReports(spark, report_path).predictions,
        latest_run_predictions(log_df),
        log_df,
    )


def publish_metrics(
    spark: SparkSession,
    source: str,
    report_path: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Overwrite each logged day's partition with one JSON record per version and asset; return all records."""
    log_df = spark.read.parquet(source)
    metrics = score_metrics(current_predictions(log_df), DAY_KEY)
    table = DailyReports(spark, report_path).metrics
    return flat_metrics(_publish(table, metrics_records(metrics, generated_at), log_df))


def _publish(
    table: DatePartitionedTable, report_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Overwrite the partition of every date in the log, including dates with no rows to publish."""
    table.replace_days(report_df, covered=table.days_of(log_df) if table.days() else ())
    return table.read()
