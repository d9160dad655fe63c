"""Spark session utilities: size thresholds, shared scratch space, checkpoints and broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size at which an operator switches execution strategy. Thresholds never affect results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Series above this row count are split into blocks instead of being windowed in a single task.
MAX_SERIES_ROWS = SizeThreshold("spark.tickframe.maxSeriesRows", 50_000)
# Lookup tables above this row count are shuffled instead of broadcast.
MAX_BROADCAST_ROWS = SizeThreshold("spark.tickframe.maxBroadcastRows", 200_000)
# Per-asset models with more training rows than this use distributed training instead of a single task.
MAX_TASK_TRAINING_ROWS = SizeThreshold("spark.tickframe.maxTaskTrainingRows", 100_000)
# A keyed table's date partition is split into more asset parts (hash buckets) when its parts exceed this size.
MAX_DAY_PART_BYTES = SizeThreshold("spark.tickframe.maxDayPartBytes", 128 << 20)


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. Any other session also works."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Unlike the INT96 default, this encoding has statistics, so timestamp filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Listing a few months of date partitions is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
        # One micro-batch of the feature stream compiles more classes than the default cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Prevent long-running streams from accumulating checkpoints from every micro-batch.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that would be private to
    each machine, so the setting is required there.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickframe-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before CPU-heavy work. Large scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def coalesce_large_scan(df: DataFrame) -> DataFrame:
    """Coalesce a large scan into fewer tasks, for aggregations that emit a large partial result per task."""
    spark = df.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(n_shuffle_partitions, spark.sparkContext.defaultParallelism))


class _CloudpickleWrapper:
    """Unpickles to the wrapped value. Needed because broadcasts use plain pickle, which stores code by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size. Each Python worker receives it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
