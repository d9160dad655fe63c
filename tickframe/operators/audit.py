"""Reconcile stored feature rows against the expected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import all_finite
from tickframe.functions.utc import HOUR_SECONDS
from tickframe.operators.joins import KeyBloomFilter
from tickframe.schemas import (
    CALENDAR_INPUTS,
    KEY_COLUMNS,
    LABEL,
    MODEL_INPUTS,
    QUOTE_VALUE_COLUMNS,
)

# Absolute tolerance for derived values. For moving averages, it is relative to the 24-step mean price.
TOLERANCE = 1e-6

_COMPARED_COLUMNS = (*MODEL_INPUTS, LABEL)
# Width of a per-asset checksum bucket. One bad quote corrupts a day of rows, so mismatches cluster in time.
_BUCKET_SECONDS = 6 * HOUR_SECONDS


def diff_features(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per key that is ``missing`` (expected only), ``orphaned`` (stored only) or ``stale``.

    A stale row lists its ``changed_columns`` in table order; a stored null or NaN counts as changed.
    The ``expected`` struct holds the correct values.

    Both sides are scanned twice: for checksums, then for rows in mismatched buckets. Only those rows are shuffled.
    """
    mismatch_filter = KeyBloomFilter(
        _find_mismatched_buckets(stored, expected),
        [F.expr("string(asset)"), _bucket_start()],
    )
    join_sides = (
        mismatch_filter.candidates(df).select(
            *KEY_COLUMNS, F.struct(*_COMPARED_COLUMNS).alias(side)
        )
        for side, df in (("stored", stored), ("expected", expected))
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(_differs(name), name) for name in _COMPARED_COLUMNS)
    )
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("expected"), "orphaned")
        .otherwise("stale")
    )
    return (
        next(join_sides)
        .join(next(join_sides), list(KEY_COLUMNS), "full")
        .withColumn("finding", finding)
        .withColumn(
            "changed_columns", F.when(F.col("finding") == "stale", changed_columns)
        )
        .where("changed_columns IS DISTINCT FROM ''")
        .selectExpr(
            *KEY_COLUMNS,
            "finding",
            "changed_columns",
            f"int(stored.{LABEL}) AS stored_label",
            f"expected.{LABEL} AS expected_label",
            "expected",
        )
    )


def _bucket_start() -> Column:
    return F.expr(
        f"timestamp_seconds(unix_seconds(timestamp(ts)) DIV {_BUCKET_SECONDS} * {_BUCKET_SECONDS})"
    )


def _find_mismatched_buckets(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the asset and start time of each bucket with differing sums of 64-bit row hashes or a missing value."""

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        cast_exprs = (
            f"try_cast({name} AS double) AS {name}" for name in _COMPARED_COLUMNS
        )
        return df.selectExpr(
            "string(asset) AS asset", "timestamp(ts) AS ts", *cast_exprs
        ).select(
            *KEY_COLUMNS,
            (
                F.xxhash64(*KEY_COLUMNS, *_COMPARED_COLUMNS).cast("decimal(19)") * sign
            ).alias("checksum"),
            (F.isnotnull("asset") & F.isnotnull("ts") & all_finite(_COMPARED_COLUMNS))
            .eqNullSafe(True)
            .alias("is_whole"),
        )

    is_equal = (F.sum("checksum") == 0) & F.every("is_whole")
    by_bucket = (
        hash_rows(stored, 1)
        .union(hash_rows(expected, -1))
        .groupBy("asset", _bucket_start().alias("ts"))
    )
    return (
        by_bucket.agg(is_equal.alias("is_equal"))
        .where("NOT is_equal")
        .select(*KEY_COLUMNS)
    )


def _differs(name: str) -> Column:
    if name in (*QUOTE_VALUE_COLUMNS, *CALENDAR_INPUTS, LABEL):
        return F.expr(f"stored.{name} IS DISTINCT FROM expected.{name}")
    scale = "abs(expected.ma_24h)" if name.startswith("ma_") else "1"
    return F.expr(
        f"(abs(stored.{name} - expected.{name}) <= {TOLERANCE}D * {scale}) IS NOT TRUE"
    )
