"""Backtest a trading strategy based on model predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_backtest(predictions: DataFrame) -> DataFrame:
    """Backtest a one-day long position on each up prediction against an always-long baseline, per version and UTC date.

    Each day's capital is equally weighted across predictions with positive prices. Allocations for down
    predictions stay in cash, and there are no fees. Equity starts at 1 and compounds over days with data, and
    ``drawdown`` is the decline from peak equity. The window functions process one row per version and day.
    """
    return_expr = "price_d1 / price_d - 1"
    daily_returns = (
        predictions.where("price_d > 0 AND price_d1 > 0")
        .groupBy("model_version", "utc_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("y_pred").alias("n_bought"),
            F.expr(f"avg(if(y_pred = 1, {return_expr}, 0)) AS strategy_return"),
            F.expr(f"avg({return_expr}) AS baseline_return"),
        )
    )
    window = Window.partitionBy("model_version").orderBy("utc_date")
    equity = {
        f"{name}_equity": F.product(1 + F.col(f"{name}_return")).over(window)
        for name in ("strategy", "baseline")
    }
    peak = F.greatest(F.max("strategy_equity").over(window), F.lit(1.0))
    return daily_returns.withColumns(equity).withColumn(
        "drawdown", 1 - F.col("strategy_equity") / peak
    )
