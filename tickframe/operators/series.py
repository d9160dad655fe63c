"""Window computations that stay exact and parallel when the data is skewed toward one series.

A Spark window processes each partition key in a single task. ``map_series`` keeps that single-shuffle
plan for short series and splits long ones into overlapping blocks. ``add_row_index`` assigns a global
row index without an unpartitioned window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import quoted
from tickframe.operators.dedup import keep_last
from tickframe.operators.joins import broadcast_if_small
from tickframe.runtime import MAX_SERIES_ROWS, materialize

# The block size grows as needed to stay within this block count, which bounds the size of the
# window over a series' block summaries.
_MAX_BLOCKS = 1_000_000

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


class RunningAggregate(Enum):
    """A running aggregate whose state over all preceding rows is a single value."""

    LAST_KNOWN = "last({}, true)"
    MAX = "max({})"
    SUM = "sum({})"


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys and sort order of a series, with helpers that build window expressions.

    Offsets and window sizes count rows, not time, so they span more time when a series has gaps.
    """

    keys: tuple[str, ...] = ("asset",)
    order: tuple[str, ...] = ("ts",)

    def place(self) -> Column:
        """Return the 1-based row number within the window partition."""
        return F.expr(f"row_number() {self._over()}")

    def back(self, column: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier (``lag``)."""
        return F.expr(f"lag({quoted(column)}, {offset}) {self._over()}")

    def ahead(self, column: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows later (``lead``)."""
        return F.expr(f"lead({quoted(column)}, {offset}) {self._over()}")

    def change(self, column: str, offset: int) -> Column:
        """Return the relative change from ``offset`` rows earlier, or null if the earlier value is zero."""
        quoted_col = quoted(column)
        return F.expr(
            f"try_divide({quoted_col}, lag({quoted_col}, {offset}) {self._over()}) - 1"
        )

    def trailing(self, aggregate: str, column: str, size: int) -> Column:
        """Return a rolling SQL aggregate over the last ``size`` rows, or null with fewer non-null values."""
        quoted_col = quoted(column)
        over = self._over(f"ROWS {size - 1} PRECEDING")
        return F.expr(
            f"if(count({quoted_col}) {over} = {size}, {aggregate}({quoted_col}) {over}, NULL)"
        )

    def so_far(self, agg: RunningAggregate, column: str) -> Column:
        """Return the running aggregate up to and including the current row."""
        return F.expr(
            f"{agg.value.format(quoted(column))} {self._over('ROWS UNBOUNDED PRECEDING')}"
        )

    def before(self, agg: RunningAggregate, column: str) -> Column:
        """Return the running aggregate over all preceding rows, or null for the first row."""
        over = self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
        return F.expr(f"{agg.value.format(quoted(column))} {over}")

    def _over(self, frame: str = "") -> str:
        partition_by = ", ".join(map(quoted, self.keys))
        order_by = ", ".join(map(quoted, self.order))
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


BY_ASSET = SeriesSpec()


def map_series(
    rows: DataFrame,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    series: SeriesSpec = BY_ASSET,
    *,
    back: int = 0,
    ahead: int = 0,
    carry: Mapping[str, RunningAggregate] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Compute ``transform(rows, series)``, distributing each long series across multiple tasks.

    ``transform`` adds columns and may read up to ``back`` preceding and ``ahead`` following rows, plus
    all preceding rows through the running aggregates in ``carry``. Rows must be unique on the key and
    order columns, unless ``version`` names a column to deduplicate by, keeping the highest value.

    The keys are scanned eagerly once to find the long series, so materialize expensive input first.
    """
    max_rows = MAX_SERIES_ROWS.of(rows.sparkSession)
    short_series, long_series = split_by_length(rows, series.keys, max_rows)
    results = []
    if short_series is not None:
        results.append(
            transform(
                (
                    _deduplicate_series(short_series, series, version)
                    if version
                    else short_series
                ),
                series,
            )
        )
    if long_series is not None:
        row_key = (*series.keys, *series.order)
        deduplicated = (
            keep_last(long_series, row_key, [version]) if version else long_series
        )
        indexed, n_rows = add_row_index(deduplicated, row_key, "_place")
        block_size = max(math.ceil(max_rows / 2), math.ceil(n_rows / _MAX_BLOCKS))
        blocks = _build_overlapping_blocks(
            indexed, series.keys, block_size, back, ahead, carry or {}
        )
        transformed = transform(
            blocks, SeriesSpec((*series.keys, "_block"), ("_place",))
        )
        results.append(
            transformed.where(f"_place DIV {block_size} = _block").drop(
                "_place", "_block"
            )
        )
    return results[0] if len(results) == 1 else results[0].unionByName(results[1])


def add_row_index(
    rows: DataFrame, order_cols: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based index ordered by ``order_cols``, and return the DataFrame and its row count.

    Rows are numbered within sorted range partitions and offset by the sizes of the preceding partitions.
    Spark resamples the range boundaries for each job, so a checkpoint keeps the partitioning stable.
    """
    partitioned = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    partitioned = materialize(
        partitioned.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0] + [sizes.get(i, 0) for i in range(max(sizes, default=0))], dtype=np.int64
    )
    row_index = F.get(F.lit(offsets), partition_id) + F.col(index_col) % (
        1 << _ROW_BITS
    )
    return partitioned.withColumn(index_col, row_index), sum(sizes.values())


def split_by_length(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split rows into short and long series. If there are too many long keys to broadcast, treat all as long."""
    join_keys = list(keys)
    long_keys = broadcast_if_small(
        rows.groupBy(*join_keys)
        .count()
        .where(F.col("count") > max_rows)
        .select(*join_keys)
    )
    if long_keys is None:
        return None, rows
    if long_keys.isEmpty():
        return rows, None
    return rows.join(long_keys, join_keys, "left_anti"), rows.join(
        long_keys, join_keys, "left_semi"
    )


def _deduplicate_series(rows: DataFrame, series: SeriesSpec, version: str) -> DataFrame:
    """Keep the latest version of each row, reusing the shuffle and sort that the series' windows require."""
    by_version = SeriesSpec(series.keys, (*series.order, version))
    flagged = rows.withColumn("_step", F.struct(*series.order))
    flagged = flagged.withColumn(
        "_superseded", by_version.ahead("_step").eqNullSafe(F.col("_step"))
    )
    return flagged.where("NOT _superseded").drop("_step", "_superseded")


def _build_overlapping_blocks(
    indexed: DataFrame,
    keys: Sequence[str],
    size: int,
    back: int,
    ahead: int,
    carry: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Replicate rows into each block that needs them, prepending a row of ``carry`` aggregates over earlier rows."""
    first_block = f"greatest(_place - {ahead}, 0) DIV {size}"
    last_block = f"(_place + {back}) DIV {size}"
    blocks = indexed.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _block"
    )
    if not carry:
        return blocks

    summaries = indexed.groupBy(*keys, F.expr(f"{last_block} + 1 AS _block")).agg(
        F.max("_place").alias("_place"),
        *(_summary(agg, name).alias(name) for name, agg in carry.items()),
    )
    by_block = SeriesSpec(tuple(keys), ("_block",))
    carry_rows = summaries.withColumns(
        {name: by_block.so_far(agg, name) for name, agg in carry.items()}
    )
    return blocks.unionByName(carry_rows, allowMissingColumns=True)


def _summary(agg: RunningAggregate, column: str) -> Column:
    """Return the ``groupBy`` equivalent of a running aggregate, independent of input row order."""
    if agg is RunningAggregate.LAST_KNOWN:
        return F.max_by(column, F.when(F.isnotnull(column), F.col("_place")))
    return F.expr(agg.value.format(quoted(column)))
