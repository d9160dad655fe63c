"""Jobs that update, repair and compact an existing feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.audit import diff_features
from tickframe.operators.columns import conform_to_schema, nullify_non_finite
from tickframe.operators.coverage import hole_fillers
from tickframe.operators.dedup import keep_last
from tickframe.operators.features import (
    storable_rows,
    storable_rows_after_watermark,
    storable_rows_skew_safe,
)
from tickframe.operators.joins import join_lookup
from tickframe.operators.labels import contradicted_labels
from tickframe.operators.marks import (
    add_running_watermarks,
    is_after_watermark,
    filter_new_rows,
)
from tickframe.operators.quotes import hourly_quotes
from tickframe.runtime import materialize
from tickframe.schemas import FEATURES_SCHEMA, KEY_COLUMNS, LABEL, LONG, build_schema
from tickframe.sources.history import recent_quotes
from tickframe.sources.payloads import payload_quotes, read_payloads
from tickframe.sources.tables import (
    KeyedTable,
    feature_table,
    read_features,
    append_new_rows,
)

TARGET_FILE_BYTES = 32 << 20

_BATCH_ROW_SCHEMA = build_schema(
    **{field.name: field.dataType for field in FEATURES_SCHEMA},
    batch_id=LONG,
    row_id=LONG,
)
_VALID_ROW_CONDITION = (
    f"(ts IS NOT NULL AND is_weekend IN (0, 1) AND {LABEL} IN (0, 1)) IS TRUE"
)


def import_features(spark: SparkSession, source: str, table_path: str) -> None:
    """Upsert feature rows from any Parquet dataset into a feature table without changing their values."""
    feature_table(spark, table_path).upsert(read_features(spark, source))


def upsert_batches(
    spark: SparkSession, source: str, table_path: str, rejects_path: str
) -> DataFrame:
    """Upsert the latest batch row for each key into the feature table and return the upserted rows.

    Rows with a null timestamp, or a weekend flag or label other than 0 or 1, are quarantined in ``rejects_path``.
    """
    batches = spark.read.parquet(source)
    append_new_rows(
        batches.where(f"NOT {_VALID_ROW_CONDITION}").dropDuplicates(["row_id"]),
        rejects_path,
        "row_id",
    )
    latest_rows = keep_last(
        _conform_batches(batches), KEY_COLUMNS, ("batch_id", "row_id")
    ).drop("row_id")
    feature_table(spark, table_path).upsert(latest_rows)
    return latest_rows


def append_batches(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Apply feature batches in order, appending only rows after each asset's watermark; return the new rows."""
    table = feature_table(spark, table_path).for_writing()
    batches = _conform_batches(spark.read.parquet(source))
    new_rows = filter_new_rows(batches, table.marks())
    batch_max_ts = new_rows.groupBy("asset", "batch_id").agg(
        F.max("ts").alias("offered_ts")
    )
    watermarks = add_running_watermarks(batch_max_ts, ["batch_id"]).select(
        "asset", "batch_id", "mark_before"
    )
    accepted_rows = join_lookup(new_rows, watermarks, ["asset", "batch_id"]).where(
        is_after_watermark("mark_before")
    )
    return table.append(
        keep_last(accepted_rows, KEY_COLUMNS, ["row_id"]).select(
            *FEATURES_SCHEMA.names, "batch_id"
        )
    )


def catch_up(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Compute all matured rows after the watermarks from raw ticks, then append and return them.

    A refresh covers only a few days, so it would leave a permanent gap after a longer outage; this job handles
    watermarks of any age. It reads only the required range of a tick history, but fully scans other Parquet sources.
    """
    table = feature_table(spark, table_path).for_writing()
    return table.append(
        storable_rows_after_watermark(recent_quotes(spark, source, table.marks())),
        gathered=True,
    )


def fill_holes(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Backfill missing hours within each asset's stored time range from payloads and return the new rows."""
    table = feature_table(spark, table_path).for_writing()
    candidates = storable_rows_skew_safe(payload_quotes(read_payloads(spark, source)))
    return table.append(hole_fillers(table.read(), candidates))


def repair_labels(spark: SparkSession, table_path: str) -> DataFrame:
    """Correct stored labels that are inconsistent with later stored prices and return the corrections."""
    table = feature_table(spark, table_path).for_writing()
    corrections = materialize(contradicted_labels(table.read()))

    def apply_corrections(stored: DataFrame) -> DataFrame:
        joined = stored.join(
            corrections.select(*KEY_COLUMNS, "new_label"), list(KEY_COLUMNS), "left"
        )
        return joined.withColumn(LABEL, F.coalesce("new_label", LABEL))

    table.rewrite(corrections, apply_corrections)
    return corrections


def audit_features(
    spark: SparkSession,
    source: str,
    table_path: str,
    findings_path: str,
    repair: bool = False,
) -> DataFrame:
    """Compare stored feature rows with rows recomputed from raw ticks, then write and return the findings.

    Any Parquet dataset can be audited. ``repair`` requires a feature table: it inserts missing rows,
    replaces stale rows and deletes orphaned rows.
    """
    table = feature_table(spark, table_path)
    stored = table.for_writing().read() if repair else read_features(spark, table_path)
    findings = materialize(
        diff_features(stored, storable_rows(hourly_quotes(spark.read.parquet(source))))
    )
    findings.drop("expected").write.parquet(findings_path)
    if repair and not findings.isEmpty():
        table.replace_keys(
            findings,
            findings.where("finding != 'orphaned'").select(*KEY_COLUMNS, "expected.*"),
        )
    return findings.drop("expected")


def compact_features(
    spark: SparkSession,
    table_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    first_day: date | None = None,
) -> DataFrame:
    """Compact a feature table's small files and return each date partition's file counts before and after.

    A compacted partition has at most one file, plus two per ``target_bytes`` of data. Partitions already within
    this limit are skipped, so a rerun is a no-op. The rows and the existing file schema are preserved.
    """
    if feature_table(spark, table_path).for_writing().days():
        table = KeyedTable(
            spark, table_path, read_features(spark, table_path).schema, KEY_COLUMNS
        )
    else:
        table = feature_table(spark, table_path)
    stats = [
        (day, *before, after.n_files)
        for day, (before, after) in table.compact(target_bytes, first_day).items()
    ]
    return spark.createDataFrame(
        stats,
        "utc_date date, files_before bigint, bytes_before bigint, files_after bigint",
    )


def _conform_batches(batches: DataFrame) -> DataFrame:
    """Drop invalid rows, conform the rest to the batch schema and replace non-finite values with null."""
    return nullify_non_finite(
        conform_to_schema(batches.where(_VALID_ROW_CONDITION), _BATCH_ROW_SCHEMA)
    )
