"""Queries on ``market_payloads``, the raw JSON responses containing each asset's recent history."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans.ingest import quarantine_payloads
from tickframe.queries.inputs import table_path
from tickframe.runtime import scratch_path
from tickframe.sources.payloads import (
    distinct_payloads,
    payload_points,
    payload_quotes,
    read_payloads,
    revised_values,
)


def parse_payload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload's three series into one typed row per point. Invalid values don't affect other points."""
    points_df = payload_points(distinct_payloads(_load_payloads(spark, data_dir)))
    return points_df.select(
        "payload_id", "metric", "point_index", "asset", "ts", "amount"
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and point counts of every fetch, and copy failed fetches to a quarantine directory."""
    return quarantine_payloads(
        spark,
        table_path(data_dir, "market_payloads"),
        scratch_path(spark, "quarantine"),
    )


def align_payload_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping fetches into one quote history per asset, taking each value from its latest fetch."""
    return payload_quotes(_load_payloads(spark, data_dir))


def payload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that the provider revised between fetches, which an append-only table would miss."""
    return revised_values(
        payload_points(distinct_payloads(_load_payloads(spark, data_dir)))
    )


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, table_path(data_dir, "market_payloads"))
