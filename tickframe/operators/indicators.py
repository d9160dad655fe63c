"""Technical indicators and labels for the feature table.

Each function adds columns to quotes that are unique per series and timestamp, and takes the
``SeriesSpec`` that defines the window. The ``h`` suffix in column names counts rows, which equal
hours only if the series is hourly and has no gaps. Transformations chained over the same window
spec share one shuffle and one sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.direction import price_increase_label
from tickframe.functions.utc import utc_date, utc_hour
from tickframe.operators.series import BY_ASSET, RunningAggregate, SeriesSpec
from tickframe.schemas import QUOTE_VALUE_COLUMNS

HORIZON = 24
RETURN_STEPS = (1, 6, 12, 24)
VOLUME_STEPS = (1, 6, 24)
MARKET_CAP_STEPS = (24,)
ROLLING_SIZES = (6, 12, 24)

# Lag offsets, in rows, for each indicator that has lag features.
LAGS = {
    "ret_1h": (1, 3, 6),
    "ret_6h": (1, 3),
    "volume_change_1h": (1, 3, 6),
    "volatility_6h": (1, 3),
    "ma_diff_6_24": (1, 3),
}

# Maximum lookback: the slow moving average needs 23 preceding rows, and its spread is lagged by 3 more.
WARM_UP = max(ROLLING_SIZES) - 1 + max(LAGS["ma_diff_6_24"])

# Row offsets at which each forward-filled quote value is used as the denominator of a feature.
DIVISOR_STEPS = {
    "price": tuple(range(1, max(ROLLING_SIZES) + 1)),
    "market_cap": MARKET_CAP_STEPS,
    "total_volume": (*VOLUME_STEPS, *(1 + lag for lag in LAGS["volume_change_1h"])),
}


def add_calendar(rows: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` (Monday is 0) and ``is_weekend``, all in UTC."""
    weekday = F.weekday(utc_date("ts"))
    return rows.withColumns(
        {
            "hour_of_day": utc_hour("ts"),
            "day_of_week": weekday,
            "is_weekend": (weekday >= 5).cast("int"),
        }
    )


def add_filled(quotes: DataFrame, series: SeriesSpec = BY_ASSET) -> DataFrame:
    """Add a forward-filled ``filled_*`` column for each quote value, unless already present."""
    if "filled_price" in quotes.columns:
        return quotes
    return quotes.withColumns(
        {
            f"filled_{name}": series.so_far(RunningAggregate.LAST_KNOWN, name)
            for name in QUOTE_VALUE_COLUMNS
        }
    )


def add_returns(
    quotes: DataFrame,
    series: SeriesSpec = BY_ASSET,
    steps: Sequence[int] = RETURN_STEPS,
) -> DataFrame:
    """Add ``ret_Kh``, the simple return of the forward-filled price over K rows."""
    return add_filled(quotes, series).withColumns(
        {f"ret_{k}h": series.change("filled_price", k) for k in steps}
    )


def add_market_changes(quotes: DataFrame, series: SeriesSpec = BY_ASSET) -> DataFrame:
    """Add ``volume_change_Kh`` and ``mcap_change_Kh``, the relative changes in the forward-filled values."""
    volume_changes = {
        f"volume_change_{k}h": series.change("filled_total_volume", k)
        for k in VOLUME_STEPS
    }
    market_cap_changes = {
        f"mcap_change_{k}h": series.change("filled_market_cap", k)
        for k in MARKET_CAP_STEPS
    }
    return add_filled(quotes, series).withColumns(volume_changes | market_cap_changes)


def add_volatility(
    quotes: DataFrame,
    series: SeriesSpec = BY_ASSET,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Add ``volatility_Kh``, the sample standard deviation of the last K one-step returns."""
    if "ret_1h" not in quotes.columns:
        quotes = add_returns(quotes, series, steps=[1])
    return quotes.withColumns(
        {f"volatility_{k}h": series.trailing("stddev_samp", "ret_1h", k) for k in sizes}
    )


def add_moving_averages(
    quotes: DataFrame,
    series: SeriesSpec = BY_ASSET,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Add ``ma_Kh``, the K-row moving average of unfilled prices, and the fastest-minus-slowest spread."""
    fast, slow = min(sizes), max(sizes)
    with_averages = quotes.withColumns(
        {f"ma_{k}h": series.trailing("avg", "price", k) for k in sizes}
    )
    return with_averages.withColumn(
        f"ma_diff_{fast}_{slow}", F.expr(f"ma_{fast}h - ma_{slow}h")
    )


def add_lags(
    rows: DataFrame,
    series: SeriesSpec = BY_ASSET,
    lags: Mapping[str, Sequence[int]] = LAGS,
) -> DataFrame:
    """Add ``X_lagK``, the value of column X lagged by K rows."""
    return rows.withColumns(
        {
            f"{name}_lag{k}": series.back(name, k)
            for name, steps in lags.items()
            for k in steps
        }
    )


def add_label(
    quotes: DataFrame,
    series: SeriesSpec = BY_ASSET,
    horizon: int = HORIZON,
    unknown_as_zero: bool = False,
) -> DataFrame:
    """Add ``label_up_Kh``, whether the price is higher K rows later, and that row's timestamp as ``label_ts``.

    Unknown outcomes are null by default, because labelling them 0 would train the model on price
    drops that never happened. The future price is omitted to prevent target leakage.
    """
    label = price_increase_label(F.col("price"), series.ahead("price", horizon))
    if unknown_as_zero:
        label = F.coalesce(label, F.lit(0))
    return quotes.withColumns(
        {"label_ts": series.ahead("ts", horizon), f"label_up_{horizon}h": label}
    )


def add_inputs(quotes: DataFrame, series: SeriesSpec = BY_ASSET) -> DataFrame:
    """Add all model inputs. After forward filling, they need a lookback of only ``WARM_UP`` rows."""
    for transform in (
        add_returns,
        add_market_changes,
        add_moving_averages,
        add_volatility,
        add_lags,
    ):
        quotes = transform(quotes, series)
    return add_calendar(quotes)


def add_features(quotes: DataFrame, series: SeriesSpec = BY_ASSET) -> DataFrame:
    """Add all model inputs and the label. No rows are dropped, so warm-up rows have null inputs."""
    return add_inputs(add_label(quotes, series), series)
