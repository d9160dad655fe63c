"""Job that imports archived daily reports into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.runtime import materialize
from tickframe.sources.archive import (
    parse_archived_metrics,
    parse_archived_predictions,
    read_report_files,
)
from tickframe.sources.tables import append_new_rows


def import_reports(
    spark: SparkSession, archive_path: str, output_path: str, asset: str | None = None
) -> DataFrame:
    """Import archived report files into the ``files``, ``predictions`` and ``metrics`` tables.

    The archive layout is ``reports/ASSET/DATE/NAME``, or ``DATE/NAME`` when ``asset`` is given.
    Previously imported files are not updated. Returns one row per file with its parsed record
    count and its ``status``: ``empty``, ``unusable`` or ``ok``.
    """
    files = materialize(read_report_files(spark, archive_path, asset))
    predictions = materialize(parse_archived_predictions(files))
    metrics = materialize(parse_archived_metrics(files))
    for table_name, df in (
        ("predictions", predictions),
        ("metrics", metrics),
        ("files", files),
    ):
        append_new_rows(df, f"{output_path}/{table_name}", "file_path")

    records = predictions.select("file_path").union(
        metrics.where("is_readable").select("file_path")
    )
    status = (
        F.when(F.col("file_text") == "", "empty")
        .when(F.isnull("count"), "unusable")
        .otherwise("ok")
    )
    return files.join(records.groupBy("file_path").count(), "file_path", "left").select(
        *files.columns,
        F.coalesce("count", F.lit(0)).alias("n_records"),
        status.alias("status"),
    )
