"""Streaming jobs that update quote tables and the tables derived from them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.utc import utc_date
from tickframe.operators.coverage import describe_hours, hours_by_day
from tickframe.operators.dedup import keep_last
from tickframe.operators.labels import add_next_day
from tickframe.operators.quotes import hourly_quotes
from tickframe.runtime import repartition_small_scan
from tickframe.schemas import (
    DATE,
    DOUBLE,
    HOURLY_QUOTES_SCHEMA,
    INT,
    KEY_COLUMNS,
    PAYLOADS_SCHEMA,
    QUOTE_VALUE_COLUMNS,
    STRING,
    TICKS_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from tickframe.sources.payloads import REPORTED_QUOTES, latest_reports, payload_points
from tickframe.sources.tables import DatePartitionedTable, KeyedTable
from tickframe.streaming.files import Pace, run_stream

GAP_REPORT_SCHEMA = build_schema(
    asset=STRING, utc_date=DATE, n_present=INT, missing_hours=STRING, hour_mask=INT
)
GROUND_TRUTH_SCHEMA = build_schema(
    asset=STRING, hour_ts=TIMESTAMP, price_d=DOUBLE, price_d1=DOUBLE, y_true=INT
)

_DAY = timedelta(days=1)


def get_reported_quote_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quote table. Each value records its source fetch, so that an older fetch can't overwrite it."""
    return KeyedTable(spark, path, REPORTED_QUOTES, KEY_COLUMNS)


def get_hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest quote per asset and clock hour."""
    return KeyedTable(
        spark, path, HOURLY_QUOTES_SCHEMA, ("asset", "hour_ts"), time="hour_ts"
    )


def get_gap_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of present and missing hours per asset and date."""
    return KeyedTable(spark, path, GAP_REPORT_SCHEMA, ("asset", "utc_date"))


def get_ground_truth_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of labels giving the price direction from each hour to the same hour of the next day."""
    return DatePartitionedTable(spark, path, GROUND_TRUTH_SCHEMA, time="hour_ts")


def merge_ticks(hourly_table: KeyedTable, ticks: DataFrame) -> set[date]:
    """Merge ticks into an hourly table, and return the affected dates."""

    def keep_latest_quotes(existing: DataFrame, new: DataFrame) -> DataFrame:
        return keep_last(
            existing.unionByName(new).repartitionByRange("hour_ts", "asset"),
            hourly_table.keys,
            ("ts", "seq"),
        )

    return hourly_table.merge(hourly_quotes(ticks), keep_latest_quotes, gathers=True)


def stream_quotes(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> None:
    """Upsert quotes as overlapping payloads arrive, taking each value from the latest fetch that reported it."""
    table = get_reported_quote_table(spark, table_path)

    def merge_quotes(existing: DataFrame, new: DataFrame) -> DataFrame:
        return (
            existing.unionByName(new)
            .groupBy(*KEY_COLUMNS)
            .agg(*(F.max(name).alias(name) for name in QUOTE_VALUE_COLUMNS))
        )

    def process_batch(payloads: DataFrame) -> None:
        table.merge(
            latest_reports(
                payload_points(repartition_small_scan(payloads, "payload_id"))
            ),
            merge_quotes,
        )

    run_stream(spark, source, PAYLOADS_SCHEMA, checkpoint, process_batch, pace)


def stream_hourly(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> None:
    """Upsert the latest quote per asset and clock hour as ticks arrive, with no cutoff for late data."""
    table = get_hourly_table(spark, table_path)
    run_stream(
        spark,
        source,
        TICKS_SCHEMA,
        checkpoint,
        lambda ticks: merge_ticks(table, ticks),
        pace,
    )


def stream_gaps(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> None:
    """Maintain a report of missing clock hours per asset and date; late-arriving ticks close their gaps."""
    table = get_gap_table(spark, table_path)

    def merge_hour_masks(existing: DataFrame, new: DataFrame) -> DataFrame:
        grouped = existing.unionByName(new).groupBy(*table.keys)
        return describe_hours(grouped.agg(F.bit_or("hour_mask").alias("hour_mask")))

    def process_batch(ticks: DataFrame) -> None:
        table.merge(describe_hours(hours_by_day(ticks)), merge_hour_masks)

    run_stream(spark, source, TICKS_SCHEMA, checkpoint, process_batch, pace)


def stream_truth(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> None:
    """Label each hour's price direction once its next-day price is available, and update labels as ticks arrive.

    A tick can only affect labels for its own date and the previous one, so only those partitions are recomputed.
    """
    hourly_table = get_hourly_table(spark, f"{checkpoint}/hourly")
    truth_table = get_ground_truth_table(spark, table_path)

    def process_batch(ticks: DataFrame) -> None:
        updated_days = merge_ticks(hourly_table, ticks)
        affected_days = updated_days | {day - _DAY for day in updated_days}
        price_pairs = add_next_day(
            hourly_table.read_days(affected_days | {day + _DAY for day in updated_days})
        )
        labeled = price_pairs.where(
            F.isnotnull("y_true") & utc_date("hour_ts").isin(sorted(affected_days))
        )
        truth_table.replace_days(labeled, covered=affected_days)

    run_stream(spark, source, TICKS_SCHEMA, checkpoint, process_batch, pace)
