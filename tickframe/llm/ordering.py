"""Process rows in a global sort order without shuffling them into a single partition."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.arrays import ROW_BYTES, sizes_to_offsets
from tickframe.llm.scratch import Scratch
from tickframe.runtime import share

# Above this many runs, consecutive runs share a partition. Run boundaries are unaffected.
MAX_PARTITIONS = 1 << 16
_SORT_KEY = np.dtype([("position", np.int64), ("salt", np.int64)])
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_preceding_aggregate(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """Add ``preceding``, the ``aggregate`` of ``value_col`` over all earlier rows. ``order_cols`` must have no ties.

    Each range partition is scanned independently, then ``merge`` combines the result with the aggregate of earlier
    ranges. Only the per-range aggregates, one per shuffle partition, are processed in a single task.
    """
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    partitioned = scratch.keep(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
    prior_range_aggs = (
        partitioned.groupBy("range")
        .agg(aggregate(value_col).alias("total"))
        .select(
            "range",
            aggregate("total")
            .over(Window.orderBy("range").rowsBetween(*_PRECEDING_FRAME))
            .alias("carried"),
        )
    )
    within_range_agg = aggregate(value_col).over(
        Window.partitionBy("range").orderBy(*order_cols).rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        partitioned.repartitionById(n_ranges, "range")
        .withColumn("within", within_range_agg)
        .join(F.broadcast(prior_range_aggs), "range")
        .withColumn(
            "preceding",
            F.coalesce(merge(F.col("carried"), F.col("within")), "carried", "within"),
        )
        .drop("range", "carried", "within")
    )


def range_partition_by_id(df: DataFrame, payload_col: str, run_bytes: int) -> DataFrame:
    """Sort by ``doc_id``, nulls first, so each ``partition`` holds whole runs of about ``run_bytes`` of ``payload_col``.

    Run boundaries come from exact running totals, so unlike sampled ranges they are deterministic. Rows that share
    an id are ordered by payload hash and may fall in different runs. Use ``group_by_run`` to split a partition into runs.
    """
    position = F.coalesce("doc_id", F.lit(-(2**63))).alias("position")
    salt = F.xxhash64(payload_col).alias("salt")
    key_sizes = df.groupBy(position, salt).agg(
        F.sum(F.octet_length(payload_col) + ROW_BYTES).alias("size")
    )
    run_step, upper_bounds, start_offsets = _partition_bounds(key_sizes, run_bytes)
    broadcast_bounds = share(df.sparkSession, (upper_bounds, start_offsets))

    @F.arrow_udf("partition int, partition_start bigint")
    def assign_partition(positions: pa.Array, salts: pa.Array) -> pa.Array:
        upper_bounds, start_offsets = broadcast_bounds.value
        partition_ids = np.searchsorted(
            upper_bounds, _sort_keys({"position": positions, "salt": salts})
        )
        assignments = {
            "partition": partition_ids.astype(np.int32),
            "partition_start": start_offsets[partition_ids],
        }
        return pa.record_batch(assignments).to_struct_array()

    return (
        df.select(position, salt, "doc_id", payload_col)
        .select(assign_partition("position", "salt").alias("place"), "*")
        .repartitionById(len(start_offsets), F.col("place.partition"))
        .sortWithinPartitions("position", "salt", "doc_id", payload_col)
        .select(
            "place.*",
            F.lit(run_step).cast("bigint").alias("run_step"),
            *_SORT_KEY.names,
            "doc_id",
            payload_col,
        )
    )


def group_by_run(
    batches: Iterable[pa.RecordBatch], payload_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group the batches of a ``range_partition_by_id`` partition by run. Run ids are global across the table."""

    def iter_run_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        n_bytes, last_key, last_start = 0, None, 0
        for batch in filter(len, batches):
            keys = _sort_keys(batch)
            sizes = pc.binary_length(batch[payload_col]).to_numpy() + ROW_BYTES
            is_new_key = np.append(
                last_key is None or keys[0] != last_key, keys[1:] != keys[:-1]
            )
            start_offsets = (
                batch["partition_start"][0].as_py()
                + n_bytes
                + sizes_to_offsets(sizes)[:-1]
            )
            # Keep duplicate rows together by assigning them to the run where the first one starts.
            start_offsets = np.maximum.accumulate(
                np.where(is_new_key, start_offsets, last_start)
            )
            n_bytes = n_bytes + sizes.sum()
            last_key = keys[-1]
            last_start = start_offsets[-1]
            run_ids, first_indices = np.unique(
                start_offsets // batch["run_step"][0].as_py(), return_index=True
            )
            for run_id, (start, end) in zip(
                run_ids.tolist(), pairwise([*first_indices, len(batch)])
            ):
                yield run_id, batch[start:end]

    return (
        (run_id, map(itemgetter(1), group))
        for run_id, group in groupby(iter_run_slices(), itemgetter(0))
    )


def _sort_keys(columns: pa.RecordBatch | pa.Table | dict) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [columns[name].to_numpy() for name in _SORT_KEY.names], _SORT_KEY
        )
    )


def _partition_bounds(
    key_sizes: DataFrame, run_bytes: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the exact run size, the last key of each non-final partition, and each partition's starting byte offset."""
    with Scratch(key_sizes.sparkSession, "runs") as scratch:
        key_sizes = scratch.keep(key_sizes)
        total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 0
        if total_bytes <= run_bytes:
            return run_bytes, np.empty(0, _SORT_KEY), np.zeros(1, np.int64)
        n_runs = math.ceil(total_bytes / run_bytes)
        run_step = total_bytes // n_runs + 1
        partition_bytes = run_step * math.ceil(n_runs / MAX_PARTITIONS)
        boundary_rows = (
            with_preceding_aggregate(
                key_sizes, _SORT_KEY.names, "size", F.sum, F.try_add, scratch
            )
            .withColumn("end", F.expr("ifnull(preceding, 0) + size"))
            .where(
                f"`end` div {partition_bytes} > (`end` - size) div {partition_bytes}"
            )
            .toArrow()
            .sort_by("end")
        )
    return (
        run_step,
        _sort_keys(boundary_rows),
        np.append(0, boundary_rows["end"].to_numpy()),
    )
