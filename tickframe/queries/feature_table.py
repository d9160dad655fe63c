"""Queries that backfill, update, repair and read the feature table.

``feature_rows`` is the stored table. Queries that would modify it run against a copy.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.utc import midnight
from tickframe.operators.columns import nullify_non_finite
from tickframe.operators.coverage import describe_hours, hours_by_day, with_empty_days
from tickframe.operators.marks import compute_backlog
from tickframe.operators.splits import register_training_view
from tickframe.plans import ingest, maintenance
from tickframe.plans.inference import latest_settled_day
from tickframe.queries.inputs import read_table, table_path
from tickframe.runtime import scratch_path
from tickframe.schemas import KEY_COLUMNS
from tickframe.sources.tables import feature_table


def backfill_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new feature table with the matured, labelled rows from the 90-day payloads."""
    return ingest.backfill(
        spark, table_path(data_dir, "market_payloads"), scratch_path(spark, "features")
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled refresh from each asset's latest five-day payload and return the new rows."""
    return ingest.refresh(
        spark,
        table_path(data_dir, "market_payloads"),
        _copy_feature_table(spark, data_dir),
    )


def refresh_asset_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled refresh and return its per-asset log: row counts, skip reason and any resulting gap."""
    source = table_path(data_dir, "market_payloads")
    return ingest.logged_refresh(
        spark,
        source,
        _copy_feature_table(spark, data_dir),
        scratch_path(spark, "refresh-log"),
    )


def replay_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new feature table by replaying each landed payload as a separate refresh; return the run log."""
    return ingest.replay_runs(
        spark, table_path(data_dir, "market_payloads"), scratch_path(spark, "features")
    )


def upsert_feature_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``feature_batches`` by key and return the merged table, with the batch ID of each upserted row."""
    copy_path = _copy_feature_table(spark, data_dir)
    source = table_path(data_dir, "feature_batches")
    upserted = maintenance.upsert_batches(
        spark, source, copy_path, scratch_path(spark, "rejects")
    )
    merged = nullify_non_finite(feature_table(spark, copy_path).read())
    return merged.join(
        upserted.select(*KEY_COLUMNS, "batch_id"), list(KEY_COLUMNS), "left"
    )


def append_new_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the ``feature_batches`` rows that are after their asset's running watermark."""
    source = table_path(data_dir, "feature_batches")
    return maintenance.append_batches(
        spark, source, _copy_feature_table(spark, data_dir)
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's watermark (latest stored feature timestamp) and the number of pending quotes after it."""
    return compute_backlog(
        read_table(spark, data_dir, "feature_rows"),
        read_table(spark, data_dir, "quote_ticks"),
    )


def catch_up_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the table up to date from raw ticks after an outage of any length and return the new rows."""
    return maintenance.catch_up(
        spark, table_path(data_dir, "quote_ticks"), _copy_feature_table(spark, data_dir)
    )


def fill_feature_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use payloads to backfill the gaps left by missed refreshes and return the new rows."""
    source = table_path(data_dir, "market_payloads")
    return maintenance.fill_holes(spark, source, _copy_feature_table(spark, data_dir))


def repair_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored labels that are inconsistent with later stored prices and return the corrections."""
    return maintenance.repair_labels(spark, _copy_feature_table(spark, data_dir))


def read_feature_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the UTC date partition two days before the latest, pruning all other partitions."""
    day = latest_settled_day(spark, table_path(data_dir, "feature_rows"))
    table = feature_table(spark, _copy_feature_table(spark, data_dir))
    return nullify_non_finite(
        table.read(
            start=day and midnight(day), end=day and midnight(day + timedelta(days=1))
        )
    )


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the training set as a view of complete rows, with the inputs in order followed by the label."""
    return register_training_view(read_table(spark, data_dir, "feature_rows"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours missing from the stored table for each day in each asset's date range."""
    daily_coverage = with_empty_days(
        hours_by_day(read_table(spark, data_dir, "feature_rows"))
    )
    return describe_hours(daily_coverage).drop("hour_mask")


def _copy_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Copy ``feature_rows`` into a new scratch feature table and return its path."""
    path = scratch_path(spark, "features")
    maintenance.import_features(spark, table_path(data_dir, "feature_rows"), path)
    return path
