"""Helpers for reading input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.splits import filter_valid_rows


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``feature_rows`` that have finite inputs and a label."""
    return filter_valid_rows(read_table(spark, data_dir, "feature_rows"))
