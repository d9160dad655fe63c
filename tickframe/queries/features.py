"""Queries that derive features and labels from ``quote_ticks``.

``build_features`` and its related reports use hourly quotes. Individual indicators use every quote
at the feed's native frequency, and split assets with many quotes across tasks to mitigate skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.utc import utc_date
from tickframe.operators import indicators
from tickframe.operators.features import feature_rows, apply_indicator, stage_counts
from tickframe.operators.labels import balance_by_horizon, truth_agreement
from tickframe.operators.quotes import clean_ticks, hourly_quotes
from tickframe.queries.inputs import read_table
from tickframe.schemas import (
    CALENDAR_INPUTS,
    KEY_COLUMNS,
    LABEL,
    MODEL_INPUTS,
    QUOTE_VALUE_COLUMNS,
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 33 model inputs and the direction label per asset and hour, dropping rows with missing inputs."""
    return feature_rows(hourly_quotes(_read_ticks(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC date, hour, day of week and weekend flag for each quote."""
    quote_keys = (
        clean_ticks(_read_ticks(spark, data_dir)).select(*KEY_COLUMNS).distinct()
    )
    return indicators.add_calendar(quote_keys).select(
        *KEY_COLUMNS, utc_date("ts").alias("utc_date"), *CALENDAR_INPUTS
    )


def forward_fill_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing quote values per asset and count the filled values in each row."""
    n_filled = " + ".join(
        f"int({name} IS NULL AND filled_{name} IS NOT NULL)"
        for name in QUOTE_VALUE_COLUMNS
    )
    return apply_indicator(
        _read_ticks(spark, data_dir), indicators.add_filled
    ).selectExpr(
        *KEY_COLUMNS,
        *(f"filled_{name} AS {name}" for name in QUOTE_VALUE_COLUMNS),
        f"{n_filled} AS n_filled",
    )


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple price returns over 1, 6, 12 and 24 quotes."""
    returns = apply_indicator(_read_ticks(spark, data_dir), indicators.add_returns)
    return returns.select(
        *KEY_COLUMNS, "price", "ret_1h", "ret_6h", "ret_12h", "ret_24h"
    )


def market_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative changes in trading volume over 1, 6 and 24 quotes, and in market cap over 24."""
    changes = apply_indicator(
        _read_ticks(spark, data_dir), indicators.add_market_changes
    )
    return changes.select(
        *KEY_COLUMNS,
        "volume_change_1h",
        "volume_change_6h",
        "volume_change_24h",
        "mcap_change_24h",
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of one-step returns over 6, 12 and 24 quotes."""
    volatility = apply_indicator(
        _read_ticks(spark, data_dir), indicators.add_volatility
    )
    return volatility.select(
        *KEY_COLUMNS, "ret_1h", "volatility_6h", "volatility_12h", "volatility_24h"
    )


def moving_average_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price moving averages over 6, 12 and 24 quotes, and the fast-minus-slow spread."""
    moving_averages = apply_indicator(
        _read_ticks(spark, data_dir), indicators.add_moving_averages
    )
    return moving_averages.select(
        *KEY_COLUMNS, "ma_6h", "ma_12h", "ma_24h", "ma_diff_6_24"
    )


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve lag features for each quote, keeping the warm-up rows where they are null."""
    features = apply_indicator(_read_ticks(spark, data_dir), indicators.add_features)
    return features.select(
        *KEY_COLUMNS, *(name for name in MODEL_INPUTS if "_lag" in name)
    )


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether the price is higher 24 quotes later. Unknown labels are null, or 0 in ``label_or_zero``."""
    labels = apply_indicator(_read_ticks(spark, data_dir), indicators.add_label)
    return labels.select(
        *KEY_COLUMNS,
        "label_ts",
        LABEL,
        F.coalesce(LABEL, F.lit(0)).alias("label_or_zero"),
    )


def feature_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and time range per asset after each stage, from raw quotes to storable features."""
    return stage_counts(_read_ticks(spark, data_dir))


def label_truth_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-asset mismatches between the label (24 rows ahead) and the ground truth (24 hours ahead)."""
    return truth_agreement(hourly_quotes(_read_ticks(spark, data_dir)))


def label_balance_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's positive label rate at horizons of 1, 6, 12 and 24 hourly quotes."""
    return balance_by_horizon(hourly_quotes(_read_ticks(spark, data_dir)))


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_ticks")
