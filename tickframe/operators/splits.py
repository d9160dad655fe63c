"""Training set preparation and chronological train/test splits.

Rows are ordered by ``ts`` and then ``asset``. A random split would leak future data by letting a model
train on rows later than its test rows.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickframe.functions.numbers import quoted
from tickframe.functions.utc import HOUR_SECONDS, as_utc, hour_start
from tickframe.operators.columns import drop_incomplete
from tickframe.operators.dedup import keep_last
from tickframe.operators.indicators import HORIZON
from tickframe.operators.joins import join_lookup
from tickframe.operators.series import (
    RunningAggregate,
    SeriesSpec,
    map_series,
    add_row_index,
)
from tickframe.runtime import MAX_SERIES_ROWS, materialize
from tickframe.schemas import KEY_COLUMNS, LABEL, MODEL_INPUTS

TIME_ORDER = ("ts", "asset")
TRAIN_FRACTION = Fraction(4, 5)
TRAINING_VIEW = "direction_training"


def filter_valid_rows(
    features: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    label_col: str = LABEL,
) -> DataFrame:
    """Keep rows with finite inputs and a label of 0 or 1, selecting the key, input and label columns in order."""
    labelled = features.where(f"{quoted(label_col)} IN (0, 1)")
    return drop_incomplete(labelled, input_cols).selectExpr(
        *map(quoted, (*KEY_COLUMNS, *input_cols, label_col))
    )


def labelled_view(
    features: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    label_col: str = LABEL,
) -> DataFrame:
    """Return the valid rows, with the label column tagged in its metadata."""
    return filter_valid_rows(features, input_cols, label_col).withMetadata(
        label_col, {"role": "label"}
    )


def register_training_view(features: DataFrame, name: str = TRAINING_VIEW) -> DataFrame:
    """Register the ``labelled_view`` of all model inputs as a temporary view and return it."""
    view = labelled_view(features)
    view.createOrReplaceTempView(name)
    return view


def input_names(view: DataFrame) -> list[str]:
    """Return a training view's model inputs (its numeric columns except the label) in schema order."""
    numeric_fields = (
        field for field in view.schema if isinstance(field.dataType, NumericType)
    )
    return [
        field.name for field in numeric_fields if field.metadata.get("role") != "label"
    ]


class TimeIndex:
    """Looks up rows by their index in chronological order without a global sort.

    Hourly row counts identify the hour that contains an index, and only that hour is searched. A split
    becomes a plain filter on ``ts``, which is pushed down to the scan.
    """

    def __init__(self, rows: DataFrame):
        self._keys = rows.select(*TIME_ORDER)
        self._hours = sorted(
            self._keys.groupBy(F.unix_seconds(hour_start("ts"))).count().collect()
        )
        self._starts = list(accumulate((count for _, count in self._hours), initial=0))
        self._found: dict[int, tuple[datetime, str]] = {}
        self.n_rows = self._starts[-1]

    def key_at(self, index: int) -> tuple[datetime, str]:
        """Return the ``(ts, asset)`` key of the row at a 0-based index."""
        if index not in self._found:
            self._found[index] = self._search(index)
        return self._found[index]

    def before(self, index: int) -> Column:
        """Return a predicate that matches the first ``index`` rows."""
        if index <= 0 or index >= self.n_rows:
            return F.lit(index > 0)
        ts, asset = self.key_at(index)
        return (F.col("ts") < ts) | ((F.col("ts") == ts) & (F.col("asset") < asset))

    def between(self, start: int, stop: int) -> Column:
        """Return a predicate that matches rows with an index in ``[start, stop)``."""
        return ~self.before(start) & self.before(stop)

    def _search(self, index: int) -> tuple[datetime, str]:
        bucket = bisect_right(self._starts, index) - 1
        (start_seconds, count), offset = (
            self._hours[bucket],
            index - self._starts[bucket],
        )
        hour_keys = self._keys.where(
            f"ts >= timestamp_seconds({start_seconds}) AND ts < timestamp_seconds({start_seconds + HOUR_SECONDS})"
        )
        if count <= MAX_SERIES_ROWS.of(hour_keys.sparkSession):
            matched = hour_keys.orderBy(*TIME_ORDER).offset(offset).limit(1)
        else:
            matched = add_row_index(hour_keys, TIME_ORDER, "place")[0].where(
                F.col("place") == offset
            )
        (key,) = matched.toArrow().to_pylist()
        return as_utc(key["ts"]), key["asset"]


def train_test_split(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split rows chronologically into the first ``train_fraction`` (rounded down) and the remaining test rows."""
    time_index = TimeIndex(rows)
    is_train = time_index.before(math.floor(time_index.n_rows * train_fraction))
    return rows.where(is_train), rows.where(~is_train)


def add_split(rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION) -> DataFrame:
    """Add a ``split_name`` column with the same assignment as ``train_test_split``."""
    time_index = TimeIndex(rows)
    is_train = time_index.before(math.floor(time_index.n_rows * train_fraction))
    return rows.withColumn("split_name", F.when(is_train, "train").otherwise("test"))


def add_numbered_split(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split_name`` as in ``add_split``, plus a ``row_index``, which requires a global sort."""
    indexed, n_rows = add_row_index(rows, TIME_ORDER, "row_index")
    is_train = F.col("row_index") < math.floor(n_rows * train_fraction)
    return indexed.withColumn("split_name", F.when(is_train, "train").otherwise("test"))


def purge(rows: DataFrame, gap: int = HORIZON) -> DataFrame:
    """Mark each asset's last ``gap`` training rows as ``purged``, because their labels leak test period data."""
    is_train = F.col("split_name") == "train"
    last_train_rows = keep_last(
        rows.where(is_train).select(*KEY_COLUMNS), ["asset"], ["ts"], gap
    )
    cutoffs = last_train_rows.groupBy("asset").agg(F.min("ts").alias("purge_from"))
    split_name = F.when(
        is_train & (F.col("ts") >= F.col("purge_from")), "purged"
    ).otherwise(F.col("split_name"))
    return (
        join_lookup(rows, cutoffs, ["asset"], "left")
        .withColumn("split_name", split_name)
        .drop("purge_from")
    )


def span_summary(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``n_up``, ``first_ts`` and ``last_ts`` per group of labelled rows."""
    return rows.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).alias("n_up"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def per_asset_split_summary(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Split each asset independently and return its ``n_train``, ``n_test`` and ``test_first_ts``."""

    def add_series_index(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return df.withColumn("place", series.so_far(RunningAggregate.SUM, "one") - 1)

    keys = materialize(rows.select(*KEY_COLUMNS))
    indexed = map_series(
        keys.withColumn("one", F.lit(1)),
        add_series_index,
        carry={"one": RunningAggregate.SUM},
    )
    n_train = F.expr(
        f"count(*) * {train_fraction.numerator} DIV {train_fraction.denominator}"
    )
    split_sizes = keys.groupBy("asset").agg(
        n_train.alias("n_train"), (F.count("*") - n_train).alias("n_test")
    )
    first_test_rows = join_lookup(indexed, split_sizes, ["asset"]).where(
        "place = n_train"
    )
    return first_test_rows.selectExpr(
        "asset", "n_train", "n_test", "ts AS test_first_ts"
    )


def approximate_cutoff(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION, accuracy: int = 10_000
) -> DataFrame:
    """Return the approximate ``train_fraction`` quantile of ``ts``, with the exact row count on each side."""
    (cutoff_micros,) = rows.select(
        F.percentile_approx(F.unix_micros("ts"), float(train_fraction), accuracy)
    ).first()
    cutoff = F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
    return rows.agg(
        F.count("*").alias("n_rows"),
        cutoff.alias("cutoff_ts"),
        F.count_if(F.col("ts") <= cutoff).alias("n_train"),
        F.count_if(F.col("ts") > cutoff).alias("n_test"),
    )
