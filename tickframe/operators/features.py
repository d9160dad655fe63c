"""Compute feature rows from quotes and select those eligible for storage."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import all_finite
from tickframe.functions.utc import add_hours, hour_start, utc_date
from tickframe.operators.columns import drop_incomplete
from tickframe.operators.dedup import keep_last
from tickframe.operators.indicators import HORIZON, WARM_UP, add_features, add_inputs
from tickframe.operators.joins import join_lookup
from tickframe.operators.marks import is_after_watermark
from tickframe.operators.quotes import clean_ticks, hourly_activity, hourly_quotes
from tickframe.operators.series import (
    BY_ASSET,
    RunningAggregate,
    SeriesSpec,
    map_series,
    split_by_length,
)
from tickframe.runtime import MAX_SERIES_ROWS, materialize
from tickframe.schemas import FEATURE_COLUMNS, LABEL, MODEL_INPUTS, QUOTE_VALUE_COLUMNS

MATURITY_HOURS = 24

_FORWARD_FILLS = dict.fromkeys(QUOTE_VALUE_COLUMNS, RunningAggregate.LAST_KNOWN)
# Lookback windows to try, in order, before falling back to an asset's full history.
_LOOKBACK_HOURS = (3 * 24, 30 * 24)
# Storable rows are computed in periods of this many days. Warm-up rows add about 25% for an hourly asset.
_PERIOD_DAYS = 4
# Quotes per task: the minimum justifies the task overhead, and the maximum bounds the sort before writing.
_MIN_TASK_QUOTES = 20_000
_MAX_TASK_QUOTES = 500_000

# The quote columns needed to compute features, at a fifth of the width of a feature row.
SEED_COLUMNS = (
    "asset",
    "ts",
    *QUOTE_VALUE_COLUMNS,
    *(f"filled_{name}" for name in QUOTE_VALUE_COLUMNS),
    LABEL,
)

# Time bounds of an asset's feature rows: each is the timestamp of the first or last tick matching its condition.
# A feature row requires all three quote values and divides by earlier values, hence the null and zero checks.
TIME_BOUND_CONDITIONS = {"first_ts": "true", "last_ts": "true"} | {
    f"{bound}_{name}": f"{name} {condition}"
    for name in QUOTE_VALUE_COLUMNS
    for bound, condition in (
        ("first_nonzero", "!= 0"),
        ("last_nonzero", "!= 0"),
        ("last_known", "IS NOT NULL"),
    )
}


def apply_indicator(
    ticks: DataFrame, indicator: Callable[[DataFrame, SeriesSpec], DataFrame]
) -> DataFrame:
    """Apply an indicator to deduplicated ticks of any frequency, without resampling."""
    return map_series(
        clean_ticks(ticks),
        indicator,
        back=WARM_UP,
        ahead=HORIZON,
        carry=_FORWARD_FILLS,
        version="seq",
    )


def feature_rows(quotes: DataFrame) -> DataFrame:
    """Compute feature rows and drop those with missing inputs. The label may still be null.

    Each asset is a single window partition, so its quotes must be bounded: hourly, or from one payload.
    """
    return drop_incomplete(add_features(quotes), MODEL_INPUTS).select(*FEATURE_COLUMNS)


def is_matured(latest_ts: Column | str) -> Column:
    """Return a predicate for rows at least a day older than the latest feature row in their series."""
    return F.col("ts") <= add_hours(latest_ts, -MATURITY_HOURS)


def storable_rows(quotes: DataFrame, *, gathered: bool = False) -> DataFrame:
    """Return the matured, labelled ``feature_rows``, partitioned by day if ``gathered`` is true."""
    flagged = add_stage_flags(add_features(quotes))
    return (
        build_features_by_day(flagged, F.col("labelled"))
        if gathered
        else flagged.where("labelled").select(*FEATURE_COLUMNS)
    )


def storable_rows_after_watermark(quotes: DataFrame) -> DataFrame:
    """Return the ``storable_rows`` after each asset's watermark (``mark_ts`` in ``quotes``), partitioned by day."""
    return build_features_by_day(
        add_stage_flags(add_features(quotes)),
        F.col("labelled") & is_after_watermark("mark_ts"),
    )


def build_features_by_day(
    seed_df: DataFrame, predicate: Column, series: SeriesSpec = BY_ASSET
) -> DataFrame:
    """Compute features for quotes matching ``predicate``, partitioned by day so they can be written without a shuffle.

    ``seed_df`` holds complete series with ``SEED_COLUMNS``. These narrow rows are shuffled instead of the wide feature
    rows: each is replicated to every period whose selected rows depend on it, and inputs are computed per period.
    """
    period = F.floor(F.unix_date(utc_date("ts")) / _PERIOD_DAYS)
    seed_df = seed_df.select(
        *dict.fromkeys((*series.keys, *SEED_COLUMNS)),
        F.when(predicate, period).alias("_own"),
    )
    lookahead = (
        Window.partitionBy(*series.keys).orderBy(*series.order).rowsBetween(0, WARM_UP)
    )
    replicated = seed_df.withColumn(
        "_period", F.collect_set("_own").over(lookahead)
    ).withColumn("_period", F.explode("_period"))
    # Each day is bucketed by the low bits of the asset hash, so bit-reversed order keeps each bucket contiguous.
    bit_reversed_hash = F.expr(
        "int(conv(reverse(lpad(bin(xxhash64(asset) & 65535), 16, '0')), 2, 10))"
    )
    replicated = materialize(replicated.withColumn("_part", bit_reversed_hash))
    n_quotes = replicated.count()
    n_cores = seed_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, n_quotes // _MIN_TASK_QUOTES),
        math.ceil(n_quotes / _MAX_TASK_QUOTES),
        1,
    )
    period_spec = SeriesSpec(("_period", "_part", *series.keys), series.order)
    features = add_inputs(
        replicated.repartitionByRange(n_tasks, *period_spec.keys), period_spec
    )
    return features.where("_own = _period").select(*FEATURE_COLUMNS)


def storable_rows_skew_safe(quotes: DataFrame) -> DataFrame:
    """Compute ``storable_rows`` for quotes of any frequency. Only series too long for one task need a second pass."""
    short_df, long_df = split_by_length(
        materialize(quotes), ["asset"], MAX_SERIES_ROWS.of(quotes.sparkSession)
    )
    branches = ((storable_rows, short_df), (_storable_rows_in_blocks, long_df))
    return reduce(
        DataFrame.unionByName,
        (transform(df) for transform, df in branches if df is not None),
    )


def _storable_rows_in_blocks(quotes: DataFrame) -> DataFrame:
    features = map_series(
        quotes, add_features, back=WARM_UP, ahead=HORIZON, carry=_FORWARD_FILLS
    )
    complete = materialize(
        drop_incomplete(features, MODEL_INPUTS).select(*FEATURE_COLUMNS)
    )
    latest_per_asset = complete.groupBy("asset").agg(F.max("ts").alias("latest_ts"))
    joined = join_lookup(complete, latest_per_asset, ["asset"])
    return joined.where(is_matured("latest_ts") & F.isnotnull(LABEL)).drop("latest_ts")


def add_stage_flags(rows: DataFrame, keys: Sequence[str] = ("asset",)) -> DataFrame:
    """Flag the pipeline stages that each ``add_features`` row passes: ``engineered``, ``matured``, ``labelled``."""
    latest_ts = F.expr("max(if(engineered, ts, NULL))").over(Window.partitionBy(*keys))
    return (
        rows.withColumn("engineered", all_finite(MODEL_INPUTS))
        .withColumn("matured", F.col("engineered") & is_matured(latest_ts))
        .withColumn("labelled", F.col("matured") & F.isnotnull(LABEL))
    )


def trim_history(hourly: DataFrame, is_settled: Column) -> DataFrame:
    """Drop old quotes that aren't needed to compute features after an asset's finalized (``is_settled``) rows.

    A run of 27 consecutive quotes with in-range values guarantees a complete feature row, and later rows depend on
    nothing before it. History is kept from the last such run ending in a finalized row, or in full if there is none.
    """
    return (
        _with_history_start(hourly, is_settled)
        .where("_place >= _start")
        .drop("_place", "_start")
    )


def recent_hourly_quotes(ticks: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Return the ``trim_history`` quotes for ``ticks``, with ``mark_ts``, at a cost independent of older history.

    Quotes up to an asset's ``mark_ts`` watermark in ``marks`` are finalized; without ``marks``, all quotes are. Ticks
    are filtered at scan time to the last few days before the watermark. The lookback is extended only for assets
    with no complete run in that range, up to their full history.
    """
    # Using the overall min and max timestamps for every bound avoids reading the quote value columns in this scan.
    bound_exprs = (
        (F.min if bound.startswith("first") else F.max)("ts").alias(bound)
        for bound in TIME_BOUND_CONDITIONS
    )
    time_bounds = clean_ticks(ticks).groupBy("asset").agg(*bound_exprs)
    if marks is None:
        pending = time_bounds.withColumn("mark_ts", F.col("last_ts"))
    else:
        pending = time_bounds.join(marks.select("asset", "mark_ts"), "asset", "left")
        pending = pending.where("mark_ts IS NULL OR last_ts > mark_ts")
    return read_history_with_lookback(
        materialize(pending), lambda bounds: ticks, _LOOKBACK_HOURS
    )


def read_history_with_lookback(
    pending: DataFrame,
    read_ticks: Callable[[DataFrame], DataFrame],
    lookback_hours: Sequence[int],
    cached_quotes: DataFrame | None = None,
) -> DataFrame:
    """Read the ``trim_history`` quotes for ``pending`` assets, given their ``TIME_BOUND_CONDITIONS`` and ``mark_ts``.

    Each asset's time range is widened until it has sufficient history. The range also excludes leading and trailing
    periods in which a quote value was always zero or missing. ``read_ticks`` receives the assets that need more history,
    with their ``since`` and ``until`` bounds, and must return at least the ticks in that range. ``cached_quotes`` holds
    hourly quotes with all these columns and is checked before any ticks are read.
    """
    valid_from = F.greatest(*(f"first_nonzero_{name}" for name in QUOTE_VALUE_COLUMNS))
    valid_to = F.least(*(f"last_nonzero_{name}" for name in QUOTE_VALUE_COLUMNS))

    def filter_sufficient_history(hourly: DataFrame) -> DataFrame:
        end_conditions = (
            f"ts > last_nonzero_{name} AND ({name} = 0 OR ts > last_known_{name})"
            for name in QUOTE_VALUE_COLUMNS
        )
        padding = {
            "_n_early": (F.col("ts") < valid_from) & all_finite(QUOTE_VALUE_COLUMNS),
            "_n_late": F.expr(" OR ".join(end_conditions)),
        }
        history = (
            _with_history_start(hourly, ~is_after_watermark("mark_ts"))
            .withColumns(
                {
                    name: F.count_if(condition).over(Window.partitionBy("asset"))
                    for name, condition in padding.items()
                }
            )
            .where(f"_start > 0 OR since <= first_ts OR _n_early >= {WARM_UP}")
            .where(
                f"_place >= _start AND (until > last_ts OR _n_late >= {WARM_UP + HORIZON})"
            )
        )
        return materialize(
            history.drop(
                "_place", "_start", "since", "until", *padding, *TIME_BOUND_CONDITIONS
            )
        )

    histories = (
        [] if cached_quotes is None else [filter_sufficient_history(cached_quotes)]
    )
    for hours in (*lookback_hours, None):
        pending = (
            pending.join(histories[-1], "asset", "left_anti") if histories else pending
        )
        since = F.col("first_ts")
        until = add_hours("last_ts", 1)
        if hours:
            since = hour_start(
                add_hours(F.least(F.coalesce("mark_ts", valid_from), valid_to), -hours)
            )
            until = hour_start(add_hours(valid_to, hours))
        bounds = pending.select(
            "asset",
            "mark_ts",
            *TIME_BOUND_CONDITIONS,
            since.alias("since"),
            until.alias("until"),
        )
        (earliest_micros,) = bounds.select(F.unix_micros(F.min("since"))).first()
        if earliest_micros is None and histories:
            break
        ticks = read_ticks(bounds).where(
            F.col("ts") >= F.timestamp_micros(F.lit(earliest_micros).cast("bigint"))
        )
        ticks = join_lookup(
            ticks, bounds.select("asset", "since", "until"), ["asset"]
        ).where("ts >= since AND ts < until")
        histories.append(
            filter_sufficient_history(hourly_quotes(ticks).join(bounds, "asset"))
        )
    return reduce(DataFrame.unionByName, histories)


def _with_history_start(hourly: DataFrame, is_settled: Column) -> DataFrame:
    """Add the 1-based row number ``_place`` and the ``_start`` row of the asset's last complete run (negative if none)."""
    is_in_range = " AND ".join(
        f"abs({name}) BETWEEN 1e-50D AND 1e50D" for name in QUOTE_VALUE_COLUMNS
    )
    run_end = F.when(
        is_settled & (F.col("_place") - F.col("_last_odd") > WARM_UP), F.col("_place")
    ).otherwise(0)
    return (
        hourly.withColumn("_place", BY_ASSET.place())
        .withColumn("_last_odd", F.expr(f"if({is_in_range}, 0, _place)"))
        .withColumn("_last_odd", BY_ASSET.so_far(RunningAggregate.MAX, "_last_odd"))
        .withColumn(
            "_start", F.max(run_end).over(Window.partitionBy("asset")) - WARM_UP
        )
        .drop("_last_odd")
    )


def latest_feature_rows(hourly: DataFrame) -> DataFrame:
    """Return each asset's latest complete feature row. ``is_current`` is false if a newer quote had a missing input."""
    recent_quotes = trim_history(hourly, is_settled=F.lit(True))
    features = add_features(
        recent_quotes.withColumn("is_current", F.isnull(BY_ASSET.ahead("ts")))
    )
    complete = drop_incomplete(features, MODEL_INPUTS).select(
        *FEATURE_COLUMNS, "is_current"
    )
    return keep_last(complete, ["asset"], ["ts"])


def stage_counts(ticks: DataFrame) -> DataFrame:
    """Return each asset's row count and time range after each pipeline stage."""
    # SQL expressions per stage: a filter on hourly rows, and the row count and first timestamp each row represents.
    stages = {
        "quotes": ("true", "n_quotes", "first_ts"),
        "hourly": ("true", "1", "ts"),
        "engineered": ("engineered", "1", "ts"),
        "matured": ("matured", "1", "ts"),
        "labelled": ("labelled", "1", "ts"),
    }
    stage_aggs = (
        F.expr(
            f"struct('{name}' AS stage_name, sum(if({condition}, {weight}, 0)) AS n_rows, "
            f"min(if({condition}, {first_ts}, NULL)) AS first_ts, max(if({condition}, ts, NULL)) AS last_ts)"
        )
        for name, (condition, weight, first_ts) in stages.items()
    )
    flagged = add_stage_flags(add_features(hourly_activity(ticks)))
    return (
        flagged.groupBy("asset")
        .agg(F.array(*stage_aggs).alias("spans"))
        .select("asset", F.inline("spans"))
    )
