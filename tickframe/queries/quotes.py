"""Queries that clean raw quotes and report on the health of the feed."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.quotes import (
    daily_coverage,
    hourly_activity,
    lateness_stats,
    deduplicate_ticks,
    find_outages,
)
from tickframe.queries.inputs import read_table
from tickframe.schemas import QUOTE_VALUE_COLUMNS
from tickframe.sources.exports import parse_quotes


def normalize_quote_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text exports with mixed time zones and number formats into typed UTC quotes."""
    return parse_quotes(read_table(spark, data_dir, "quote_exports"))


def dedup_quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last delivered version of each quote so duplicates and corrections can't shift row offsets."""
    return deduplicate_ticks(read_table(spark, data_dir, "quote_ticks"))


def hourly_last_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last quote and the quote count for each asset and hour."""
    hourly_df = hourly_activity(read_table(spark, data_dir, "quote_ticks"))
    return hourly_df.selectExpr(
        "asset", "hour_ts", "ts AS last_ts", *QUOTE_VALUE_COLUMNS, "n_quotes"
    )


def quote_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours without a quote, which extend the horizon of row-based returns and labels."""
    return find_outages(read_table(spark, data_dir, "quote_ticks"))


def late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's out-of-order ticks and those that arrived too late for an append-only table."""
    return lateness_stats(read_table(spark, data_dir, "quote_ticks"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets, asset-hours and quotes per day. A drop indicates a feed-wide outage."""
    return daily_coverage(read_table(spark, data_dir, "quote_ticks"))
