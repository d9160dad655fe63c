"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.queries import (
    datasets,
    feature_table,
    features,
    monitoring,
    payloads,
    quotes,
    scoring,
    streams,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        payloads,
        quotes,
        features,
        feature_table,
        datasets,
        training,
        scoring,
        monitoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, result_path: str | None = None
) -> None:
    """Run a built-in query and write the result to ``result_path``, or show its first rows if no path is given."""
    result = QUERIES[name](spark, data_dir)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)
