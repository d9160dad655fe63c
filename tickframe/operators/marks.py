"""Per-asset high-water marks: an append-only table accepts only rows newer than the asset's watermark."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.utc import add_hours
from tickframe.operators.joins import join_lookup
from tickframe.operators.series import RunningAggregate, SeriesSpec, map_series
from tickframe.runtime import materialize


def high_water_marks(stored: DataFrame) -> DataFrame:
    """Return each asset's latest stored timestamp (``mark_ts``) and row count (``n_stored``)."""
    return stored.groupBy("asset").agg(
        F.max("ts").alias("mark_ts"), F.count("*").alias("n_stored")
    )


def advance_watermarks(watermarks: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return a table's updated watermarks after rows are inserted."""
    by_asset = watermarks.unionByName(high_water_marks(inserted)).groupBy("asset")
    return by_asset.agg(
        F.max("mark_ts").alias("mark_ts"), F.sum("n_stored").alias("n_stored")
    )


def recompute_watermarks(
    watermarks: DataFrame,
    deleted: DataFrame,
    inserted: DataFrame,
    read_retained_rows: Callable[[DataFrame, Column, Column], DataFrame],
    table_start: datetime,
) -> DataFrame:
    """Return a table's updated watermarks after ``deleted`` rows are replaced by ``inserted`` rows.

    If an asset's latest row was deleted and no inserted row is at least as recent, its retained rows are searched
    backwards from the old watermark, quadrupling the lookback on each iteration. ``read_retained_rows`` takes those
    assets and the start and end timestamps, and must return at least their retained rows in that range.
    """
    updated = materialize(
        watermarks.withColumnsRenamed({"mark_ts": "old_ts", "n_stored": "n_old"})
        .join(
            high_water_marks(deleted).toDF("asset", "gone_ts", "n_gone"),
            "asset",
            "left",
        )
        .join(
            high_water_marks(inserted).toDF("asset", "new_ts", "n_new"), "asset", "full"
        )
        .selectExpr(
            "asset",
            "if(gone_ts = old_ts, new_ts, greatest(old_ts, new_ts)) AS mark_ts",
            "zeroifnull(n_old) - zeroifnull(n_gone) + zeroifnull(n_new) AS n_stored",
            "if(gone_ts = old_ts AND n_gone < n_old, old_ts, NULL) AS known_from",
        )
        .where("n_stored > 0")
    )
    for iteration in count():
        unresolved = updated.where(
            F.col("known_from") > F.greatest("mark_ts", F.lit(table_start))
        )
        if unresolved.isEmpty():
            return updated.drop("known_from").where("mark_ts IS NOT NULL")
        search_start = add_hours("known_from", -24 * 4**iteration)
        retained = read_retained_rows(
            unresolved, F.greatest(search_start, "mark_ts"), F.col("known_from")
        )
        updated = materialize(
            updated.join(
                retained.groupBy("asset").agg(F.max("ts").alias("kept_ts")),
                "asset",
                "left",
            )
            .withColumns(
                {
                    "mark_ts": F.greatest("mark_ts", "kept_ts"),
                    "known_from": search_start,
                }
            )
            .drop("kept_ts")
        )


def is_after_watermark(watermark_col: str) -> Column:
    """Return a predicate that is true if ``ts`` is strictly after the watermark or the watermark is null."""
    return F.isnull(watermark_col) | (F.col("ts") > F.col(watermark_col))


def filter_new_rows(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the rows newer than their asset's watermark."""
    with_watermarks = join_lookup(
        rows, watermarks.select("asset", "mark_ts"), ["asset"], "left"
    )
    return with_watermarks.where(is_after_watermark("mark_ts")).drop("mark_ts")


def compute_backlog(stored: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each asset's watermark, latest quote timestamp and count of distinct timestamps after the watermark."""
    watermarks = high_water_marks(stored)
    tick_times = join_lookup(
        ticks.where("ts IS NOT NULL").select("asset", "ts"),
        watermarks,
        ["asset"],
        "left",
    )
    pending = tick_times.groupBy("asset").agg(
        F.max("ts").alias("latest_quote_ts"),
        F.count_distinct(F.when(is_after_watermark("mark_ts"), F.col("ts"))).alias(
            "n_pending"
        ),
    )
    return watermarks.join(pending, "asset", "full").fillna(
        0, ["n_stored", "n_pending"]
    )


def add_running_watermarks(runs: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the asset's watermark before (``mark_before``) and after (``mark_after``) each append.

    ``runs`` has one row per asset and append, with the latest incoming timestamp as ``offered_ts``.
    An append either advances the watermark to that timestamp or leaves it unchanged, so watermarks
    can be computed as a running maximum without applying the appends sequentially.
    """

    def add_watermarks(rows: DataFrame, series: SeriesSpec) -> DataFrame:
        return rows.withColumns(
            {
                "mark_before": series.before(RunningAggregate.MAX, "offered_ts"),
                "mark_after": series.so_far(RunningAggregate.MAX, "offered_ts"),
            }
        )

    return map_series(
        runs,
        add_watermarks,
        SeriesSpec(order=tuple(order_cols)),
        carry={"offered_ts": RunningAggregate.MAX},
    )
