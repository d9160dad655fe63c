"""Deduplicate rows, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.utc import hour_start


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the last ``count`` rows per key, ranked by ``order``, with all their columns.

    Spark also applies the rank limit map-side, so a skewed key shuffles only
    ``count`` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") <= count).drop("_rank")


def keep_last_per_hour(df: DataFrame, order: Sequence[str] = ("ts",)) -> DataFrame:
    """Return the last row per asset and UTC hour, adding the start of the hour as ``hour_ts``.

    Regardless of input frequency, each asset keeps at most 8,784 rows per year. This bound makes it
    safe to partition a window over hourly rows by asset alone.
    """
    return keep_last(
        df.withColumn("hour_ts", hour_start("ts")), ("asset", "hour_ts"), order
    )
