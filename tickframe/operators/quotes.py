"""Tick cleaning, deduplication into quotes, and data quality reports for the feed.

A tick is one raw record: ``seq`` (arrival sequence number), ``asset``, ``ts`` and the three quote values.
Ticks can be duplicated, late or corrected; a quote is the last tick received for an asset and timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import finite_columns
from tickframe.functions.utc import (
    HOUR_MICROS,
    HOUR_SECONDS,
    add_hours,
    hour_start,
    utc_date,
)
from tickframe.operators.dedup import keep_last_per_hour
from tickframe.operators.series import RunningAggregate, SeriesSpec, map_series
from tickframe.schemas import KEY_COLUMNS, QUOTE_VALUE_COLUMNS

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null timestamp and replace NaN and infinite values with null."""
    valid_ticks = ticks.where("ts IS NOT NULL").select(
        *KEY_COLUMNS, "seq", *QUOTE_VALUE_COLUMNS
    )
    return valid_ticks.withColumns(finite_columns(QUOTE_VALUE_COLUMNS))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per asset and timestamp, with the number of distinct versions received."""
    return (
        clean_ticks(ticks)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in QUOTE_VALUE_COLUMNS),
            F.count_distinct("seq").alias("n_versions"),
        )
    )


def hourly_quotes(ticks: DataFrame) -> DataFrame:
    """Return the last quote per asset and clock hour, keeping its original ``ts`` alongside ``hour_ts``."""
    return keep_last_per_hour(clean_ticks(ticks), order=("ts", "seq"))


def hourly_activity(ticks: DataFrame) -> DataFrame:
    """Return ``hourly_quotes`` plus each hour's ``n_quotes`` and ``first_ts``, at the cost of a shuffle."""
    return (
        clean_ticks(ticks)
        .groupBy("asset", hour_start("ts").alias("hour_ts"))
        .agg(
            F.max(F.struct("ts", "seq", *QUOTE_VALUE_COLUMNS)).alias("last"),
            F.min("ts").alias("first_ts"),
            F.count_distinct("ts").alias("n_quotes"),
        )
        .select("asset", "hour_ts", "last.*", "first_ts", "n_quotes")
    )


def find_outages(ticks: DataFrame) -> DataFrame:
    """Find gaps of consecutive clock hours with no ticks between each asset's first and last tick."""
    active_hours = (
        clean_ticks(ticks)
        .groupBy("asset", hour_start("ts").alias("hour_ts"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("ts_before"))
    )
    by_hour = SeriesSpec(order=("hour_ts",))
    gaps = active_hours.withColumns(
        {
            "gap_start": add_hours("hour_ts", 1),
            "gap_end": by_hour.ahead("hour_ts"),
            "ts_after": by_hour.ahead("first_ts"),
        }
    )
    n_hours = f"(unix_seconds(gap_end) - unix_seconds(gap_start)) DIV {HOUR_SECONDS} AS n_hours"
    return gaps.where("gap_end > gap_start").selectExpr(
        "asset", "gap_start", "gap_end", n_hours, "ts_before", "ts_after"
    )


def lateness_stats(ticks: DataFrame, late_threshold_hours: int = 24) -> DataFrame:
    """Count corrections and late ticks per asset, measuring lateness against the maximum event time seen so far."""

    def add_lateness(arrivals: DataFrame, series: SeriesSpec) -> DataFrame:
        lateness = F.unix_micros(
            series.before(RunningAggregate.MAX, "ts")
        ) - F.unix_micros("ts")
        return arrivals.withColumn("lag_micros", F.greatest(lateness, F.lit(0)))

    arrivals = clean_ticks(ticks).select("asset", "seq", "ts")
    delays = map_series(
        arrivals,
        add_lateness,
        SeriesSpec(order=("seq",)),
        carry={"ts": RunningAggregate.MAX},
        version="seq",
    )
    lateness = F.col("lag_micros")
    return delays.groupBy("asset").agg(
        F.count("*").alias("n_ticks"),
        (F.count("*") - F.count_distinct("ts")).alias("n_corrections"),
        F.count_if(lateness > 0).alias("n_late"),
        F.count_if(lateness >= late_threshold_hours * HOUR_MICROS).alias("n_too_late"),
        F.expr("max(lag_micros) DIV 1000000").alias("max_lag_seconds"),
    )


def daily_coverage(ticks: DataFrame) -> DataFrame:
    """Return the exact tick count and approximate distinct assets, asset-hours and quotes per UTC date."""
    key_hashes = {
        "approx_assets": F.xxhash64("asset"),
        "approx_asset_hours": F.xxhash64("asset", hour_start("ts")),
        "approx_quotes": F.xxhash64(*KEY_COLUMNS),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, _SKETCH_BITS)).alias(name)
        for name, key_hash in key_hashes.items()
    )
    by_day = clean_ticks(ticks).groupBy(utc_date("ts").alias("utc_date"))
    return by_day.agg(F.count("*").alias("n_ticks"), *estimates)
