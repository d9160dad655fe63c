"""Raw tick history, stored so that recurring jobs can read it incrementally.

Ticks are partitioned by quote date. A summary, updated on every write, holds one row per asset with its time span and
its last week of hourly quotes. That row almost always has all the inputs for the next feature rows and the forecast,
even for long-inactive assets. Tick files are read only for the remaining assets, and the scan is pruned to the date
partitions and asset parts that contain their ticks.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickframe.functions.utc import (
    add_hours,
    hour_start,
    collect_timestamp_aggregates,
    utc_date,
    utc_hour,
)
from tickframe.operators.columns import conform_to_schema, nullify_non_finite
from tickframe.operators.dedup import keep_last
from tickframe.operators.features import (
    TIME_BOUND_CONDITIONS,
    read_history_with_lookback,
    recent_hourly_quotes,
)
from tickframe.operators.joins import join_lookup
from tickframe.operators.quotes import hourly_quotes
from tickframe.runtime import materialize
from tickframe.schemas import (
    HOURLY_QUOTES_SCHEMA,
    KEY_COLUMNS,
    LANDED_TICKS_SCHEMA,
    LONG,
    STRING,
    TICKS_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from tickframe.sources.tables import DatePartitionedTable, KeyedTable, create_empty_df

RECENT_HOURS = 7 * 24
# Hours to read around an asset's watermark when its recent quotes are insufficient. Each attempt widens the range 4x.
_LOOKBACK_HOURS = tuple(10 * 24 * 4**attempt for attempt in range(4))

_QUOTE_SCHEMA = StructType([field for field in TICKS_SCHEMA if field.name != "asset"])
SPANS_SCHEMA = build_schema(
    asset=STRING,
    **dict.fromkeys(TIME_BOUND_CONDITIONS, TIMESTAMP),
    last_seq=LONG,
    last_landed_at=TIMESTAMP,
    recent=ArrayType(_QUOTE_SCHEMA),
)
SPAN_STARTS_SCHEMA = build_schema(
    asset=STRING,
    **{name: TIMESTAMP for name in TIME_BOUND_CONDITIONS if name.startswith("first")},
)


class TickHistory(KeyedTable):
    """Deduplicated table of all ingested ticks with a timestamp. Corrections are stored alongside the originals."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LANDED_TICKS_SCHEMA, (*KEY_COLUMNS, "seq"))

    def spans(self) -> DataFrame:
        """Return one ``SPANS_SCHEMA`` row per asset. The result must be consumed before the next write."""
        stored = self._summary("spans", SPANS_SCHEMA)
        return (
            extend_spans(create_empty_df(self.spark, SPANS_SCHEMA), self.read())
            if stored is None
            else stored
        )

    def has_spans(self) -> bool:
        """Return whether the path has a spans summary, which distinguishes a tick history from other tick data."""
        return (
            self.folder.is_folder() and self._summary("spans", SPANS_SCHEMA) is not None
        )

    def last_landing(self) -> datetime | None:
        """Return the latest ``landed_at`` timestamp of the stored ticks."""
        return collect_timestamp_aggregates(self.spans(), F.max("last_landed_at"))[0]

    def add_missing(self, ticks: DataFrame) -> None:
        """Insert ticks that aren't already stored. This scans the date partitions that the input covers."""
        self.insert_missing(self._storable(ticks))

    def add_arrivals(self, feed: DataFrame) -> DataFrame:
        """Append and return ticks from a growing feed whose ``seq`` or ``landed_at`` exceeds the stored maximum.

        The filter is pushed down to the feed's scan, and no stored ticks are read.
        """
        watermarks = (
            self.for_writing()
            .spans()
            .select(F.max("last_seq"), F.unix_micros(F.max("last_landed_at")))
        )
        last_seq, last_landed = (
            F.lit(value).cast("bigint") for value in watermarks.first()
        )
        is_newer = (F.col("seq") > last_seq) | (
            F.col("landed_at") > F.timestamp_micros(last_landed)
        )
        return self.append(self._storable(feed.where(last_seq.isNull() | is_newer)))

    def recent_quotes(self, watermarks: DataFrame | None = None) -> DataFrame:
        """Return the equivalent of ``recent_hourly_quotes`` over all stored ticks, for assets eligible for features."""
        spans = self.spans().dropna(subset=list(TIME_BOUND_CONDITIONS))
        if watermarks is None:
            spans = materialize(spans.withColumn("mark_ts", F.col("last_ts")))
        else:
            spans = materialize(
                spans.join(watermarks.select("asset", "mark_ts"), "asset", "left")
            )

        def read_ticks_in_range(bounds: DataFrame) -> DataFrame:
            return self.read_spans(
                bounds, F.greatest("since", "first_ts"), F.least("until", "last_ts")
            )

        cached_range = {
            "since": hour_start(F.array_min("recent.ts")),
            "until": add_hours("last_ts", 1),
        }
        cached_quotes = spans.withColumns(cached_range).select(
            "asset",
            "mark_ts",
            *TIME_BOUND_CONDITIONS,
            *cached_range,
            F.inline("recent"),
        )
        cached_quotes = cached_quotes.withColumn("hour_ts", hour_start("ts"))
        return read_history_with_lookback(
            spans, read_ticks_in_range, _LOOKBACK_HOURS, cached_quotes
        )

    def _storable(self, ticks: DataFrame) -> DataFrame:
        return conform_to_schema(
            ticks.where("ts IS NOT NULL"), self.schema
        ).dropDuplicates(["seq"])

    def _summaries_after(
        self, staging: DatePartitionedTable, replaced: set[str]
    ) -> dict[str, DataFrame]:
        if replaced:
            return {
                "spans": extend_spans(
                    create_empty_df(self.spark, SPANS_SCHEMA),
                    self._rows_after(staging, replaced),
                )
            }
        return {"spans": extend_spans(self.spans(), staging.read())}


class HourlyHistory(KeyedTable):
    """Table of the latest quote per asset and hour, with lower time bounds for each asset's feature rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, HOURLY_QUOTES_SCHEMA, ("asset", "hour_ts"), time="hour_ts"
        )

    def beginnings(self) -> DataFrame:
        """Return one ``SPAN_STARTS_SCHEMA`` row per asset. Superseded quotes still count, so these are lower bounds."""
        stored = self._summary("beginnings", SPAN_STARTS_SCHEMA)
        return (
            _merge_span_starts(
                create_empty_df(self.spark, SPAN_STARTS_SCHEMA), self.read()
            )
            if stored is None
            else stored
        )

    def _summaries_after(
        self, staging: DatePartitionedTable, replaced: set[str]
    ) -> dict[str, DataFrame]:
        return {"beginnings": _merge_span_starts(self.beginnings(), staging.read())}


def extend_spans(spans: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge new ticks into the per-asset spans. The result is independent of the order in which ticks are added."""
    bound_exprs = map(_build_edge_expr, TIME_BOUND_CONDITIONS)
    tick_bounds = nullify_non_finite(ticks).selectExpr(
        "asset", *bound_exprs, "seq AS last_seq", "landed_at AS last_landed_at"
    )
    agg_exprs = [
        (F.min if name.startswith("first") else F.max)(name).alias(name)
        for name in tick_bounds.columns[1:]
    ]
    bounds = (
        spans.select(*tick_bounds.columns)
        .union(tick_bounds)
        .groupBy("asset")
        .agg(*agg_exprs)
    )

    quotes = hourly_quotes(
        spans.select("asset", F.inline("recent")).unionByName(
            _filter_recent_days(ticks)
        )
    )
    latest = keep_last(quotes, ["asset"], ["ts"], RECENT_HOURS)
    recent = latest.groupBy("asset").agg(
        F.sort_array(F.collect_list(F.struct(*_QUOTE_SCHEMA.names))).alias("recent")
    )
    return bounds.join(recent, "asset")


def recent_quotes(
    spark: SparkSession, source: str, watermarks: DataFrame | None = None
) -> DataFrame:
    """Return ``recent_hourly_quotes`` for a tick history, falling back to a full scan for other Parquet tick data."""
    history = TickHistory(spark, source)
    if history.has_spans():
        return history.recent_quotes(watermarks)
    return recent_hourly_quotes(spark.read.parquet(source), watermarks)


def _filter_recent_days(ticks: DataFrame) -> DataFrame:
    """Filter to the days covering each asset's last ``RECENT_HOURS`` hourly quotes, without shuffling older ticks."""
    hours = ticks.select(
        "asset", "ts", utc_date("ts").alias("day"), utc_hour("ts").alias("hour")
    )
    days = hours.groupBy("asset", "day").agg(
        F.min("ts").alias("since"),
        F.expr("bit_count(bit_or(shiftleft(1, hour))) AS n_hours"),
    )
    later_days_window = (
        Window.partitionBy("asset")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.withColumn("n_later", F.sum("n_hours").over(later_days_window)).where(
        f"zeroifnull(n_later) < {RECENT_HOURS}"
    )
    cutoffs = days.groupBy("asset").agg(F.min("since").alias("since"))
    return (
        join_lookup(ticks, cutoffs, ["asset"])
        .where("ts >= since")
        .select(*TICKS_SCHEMA.names)
    )


def _merge_span_starts(span_starts: DataFrame, quotes: DataFrame) -> DataFrame:
    bound_cols = SPAN_STARTS_SCHEMA.names[1:]
    combined = span_starts.union(
        quotes.selectExpr("asset", *map(_build_edge_expr, bound_cols))
    )
    return combined.groupBy("asset").agg(
        *(F.min(name).alias(name) for name in bound_cols)
    )


def _build_edge_expr(edge: str) -> str:
    """Build the SQL expression for the time bound column ``edge``: ``ts`` if its condition holds, otherwise null."""
    return f"if({TIME_BOUND_CONDITIONS[edge]}, ts, NULL) AS {edge}"
