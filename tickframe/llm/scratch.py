"""Intermediate tables in shared storage. They truncate lineage, survive executor loss and give accurate size stats."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickframe.runtime import scratch_path
from tickframe.sources.folders import Folder

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new directory for intermediate tables, deleted on exit when used as a context manager.

    Materializing an aggregate before joining it back also enables AQE's skew join optimization,
    which applies only when both sides come directly from a shuffle.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = Folder(spark, scratch_path(spark, purpose))
        self._n_tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads it back.

        Shuffle files are cleaned up immediately. Left to garbage collection, they could accumulate across steps.
        """
        self._n_tables += 1
        path = (self._folder / str(self._n_tables)).path
        previous_setting = self._spark.conf.get(_RELEASE_SHUFFLES)
        self._spark.conf.set(_RELEASE_SHUFFLES, True)
        try:
            rows.write.parquet(path, compression="zstd")
        finally:
            self._spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_and_count(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and count them in the same pass, counting only those matching ``condition`` if given."""
        metrics = Observation()
        df = self.keep(
            rows.observe(
                metrics,
                (F.count("*") if condition is None else F.count_if(condition)).alias(
                    "n"
                ),
            )
        )
        return df, metrics.get["n"]


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` without cleanup, for tables that back a DataFrame returned to the caller."""
    return Scratch(rows.sparkSession, purpose).keep(rows)
