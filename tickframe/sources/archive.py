"""Read and parse archived daily reports, loaded as one row per file with its full text.

Both file types have a legacy and a current format, and some files are truncated.
"""

from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tickframe.functions.numbers import finite_or_null
from tickframe.functions.parsing import (
    ISO_TIME,
    PLAIN_TIME,
    matches,
    parse_date,
    parse_number,
    parse_timestamp,
)
from tickframe.functions.utc import utc_date, utc_hour
from tickframe.operators.columns import with_columns_evaluated_once
from tickframe.operators.dedup import keep_last
from tickframe.operators.metrics import CONFUSION_CELLS, score_metrics
from tickframe.runtime import repartition_small_scan
from tickframe.schemas import build_schema
from tickframe.sources.folders import Folder
from tickframe.sources.json_text import with_json_object

# Keys in a metrics file. Values are read as variants to preserve their JSON types.
_METRICS_KEYS = (
    "model_name",
    "model_version",
    "target_utc_date",
    "utc_date",
    "rows",
    "accuracy",
    "roc_auc",
    "confusion_matrix",
    "missing_hours_day_D",
    "missing_hours_day_D_plus_1",
    "generated_at_utc",
)
_METRICS_SCHEMA = build_schema(**dict.fromkeys(_METRICS_KEYS, VariantType()))


def read_report_files(
    spark: SparkSession, path: str, asset: str | None = None
) -> DataFrame:
    """Read report files from ``reports/ASSET/DATE/`` under ``path``, or from ``DATE/`` if ``asset`` is given.

    Other files are ignored. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    root = Folder(spark, path)
    (root_uri, root_path), prefix = root.full_names(), (
        "" if asset is None else f"reports/{asset}/"
    )
    # Asset names may start with "_" or ".", and Spark skips such directories unless they are passed explicitly.
    # Path globbing is disabled because Hadoop globs fail on colons.
    assets = (root / "reports").names(hidden=True) if asset is None else []
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "{predictions.csv,metrics.json}",
        "__globPaths__": False,
    }
    files = spark.read.load(
        [f"{root.path}/reports/{name}" for name in assets] or root.path,
        "binaryFile",
        **options,
    )
    contents = files.select(
        F.concat(F.lit(prefix), F.substr("path", F.lit(len(root_uri) + 2))).alias(
            "file_path"
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )
    # The scan skips empty files, so take the paths from Spark's file listing instead.
    file_paths = [
        prefix + unquote(urlsplit(uri).path)[len(root_path) + 1 :]
        for uri in files.inputFiles()
    ]
    parts = F.split("file_path", "/")
    return (
        spark.createDataFrame(
            pa.table({"file_path": pa.array(file_paths, pa.string())})
        )
        .where((F.size(parts) == 4) & F.col("file_path").startswith("reports/"))
        .withColumns(
            {
                "asset": F.get(parts, 1),
                "folder_date": parse_date(F.get(parts, 2)),
                "file_name": F.get(parts, 3),
            }
        )
        .where("folder_date IS NOT NULL")
        .join(contents, "file_path", "left")
        .fillna({"file_text": ""})
    )


def parse_archived_predictions(files: DataFrame) -> DataFrame:
    """One typed row per sound line of every ``predictions.csv``, its columns found by its header.

    ``is_misdated`` marks a row whose time isn't on the date of the folder it was filed in.
    """

    def get_field(name: str) -> Column:
        return F.expr(f"get(fields, int(array_position(header, '{name}')) - 1)")

    def parse_flag(name: str) -> Column:
        return F.when(get_field(name) == "1", 1).when(get_field(name) == "0", 0)

    lines = (
        repartition_small_scan(
            files.where("file_name = 'predictions.csv'"), "file_path"
        )
        .withColumn("header", F.split(F.get(F.split("file_text", r"\r?\n", 2), 0), ","))
        .select(
            "*", F.posexplode(F.split("file_text", r"\r?\n")).alias("place", "line")
        )
        .withColumn("fields", F.split("line", ","))
        .where("place > 0 AND size(fields) = size(header)")
    )
    values = {name: parse_flag(name) for name in ("y_true", "y_pred")}
    values |= {
        name: parse_number(get_field(name))
        for name in ("y_proba_up", "price_d", "price_d1")
    }
    parsed = with_columns_evaluated_once(
        lines, {"ts": parse_timestamp(get_field("timestamp"), PLAIN_TIME), **values}
    )
    valid = parsed.dropna(subset=["ts", "y_true", "y_pred"]).where(
        "y_proba_up BETWEEN 0 AND 1"
    )
    return valid.select(
        "file_path",
        (F.col("place") + 1).alias("line_no"),
        "asset",
        "folder_date",
        "ts",
        utc_hour("ts").alias("utc_hour"),
        *values,
        (utc_date("ts") != F.col("folder_date")).alias("is_misdated"),
    )


def parse_archived_metrics(files: DataFrame) -> DataFrame:
    """One typed row per ``metrics.json``. A key that is absent or wrongly typed gives null."""
    parsed = with_json_object(
        files.where("file_name = 'metrics.json'"),
        "body",
        F.col("file_text"),
        _METRICS_SCHEMA,
    )
    # Only 2x2 confusion matrices are read, because the class of a 1x1 matrix is ambiguous.
    matrix = _get_typed_value(
        "confusion_matrix", "ARRAY<ARRAY<BIGINT>>", "array<array<bigint>>"
    )
    is_2x2 = matches(
        F.to_json("body.confusion_matrix"), r"\[\[-?\d+,-?\d+\],\[-?\d+,-?\d+\]\]"
    )
    return parsed.select(
        "file_path",
        "asset",
        "folder_date",
        F.isnotnull("body").alias("is_readable"),
        _text("model_name").alias("model_name"),
        _get_integer_value("model_version").alias("model_version"),
        F.coalesce(
            *(parse_date(_text(key)) for key in ("target_utc_date", "utc_date"))
        ).alias("target_utc_date"),
        _get_integer_value("rows").alias("n_rows"),
        _number("accuracy").alias("accuracy"),
        _number("roc_auc").alias("roc_auc"),
        *(
            F.when(is_2x2, F.get(F.get(matrix, i), j)).alias(name)
            for name, (i, j) in CONFUSION_CELLS.items()
        ),
        _parse_hour_list("missing_hours_day_D").alias("missing_hours_d"),
        _parse_hour_list("missing_hours_day_D_plus_1").alias("missing_hours_d1"),
        parse_timestamp(_text("generated_at_utc"), ISO_TIME).alias("generated_at_utc"),
    )


def build_metrics_history(files: DataFrame) -> DataFrame:
    """Return metrics per archived asset and date, recomputing them from predictions when none were recorded.

    Rows are grouped by folder date, so misdated rows count toward the same date as in the original
    report. Duplicate timestamps within a file are deduplicated, keeping the last line.
    """
    keys = ["asset", "folder_date"]
    metric_cols = ["n_rows", *CONFUSION_CELLS, "accuracy", "roc_auc"]
    recorded = (
        parse_archived_metrics(files)
        .where("accuracy IS NOT NULL")
        .select("file_path", *keys, *metric_cols)
    )
    predictions = keep_last(
        parse_archived_predictions(files), ["file_path", "ts"], ["line_no"]
    )
    recomputed = score_metrics(predictions, ["file_path", *keys], small_groups=True)
    combined = recorded.withColumn("is_recorded", F.lit(True)).unionByName(
        recomputed.withColumn("is_recorded", F.lit(False))
    )
    return keep_last(combined, keys, ["is_recorded", "file_path"]).select(
        *keys, "is_recorded", *metric_cols
    )


def _get_typed_value(key: str, type_pattern: str, sql_type: str) -> Column:
    """Return the value of ``key`` cast to ``sql_type``, or null if its variant type doesn't match ``type_pattern``."""
    value = F.col(f"body.{key}")
    return F.when(
        matches(F.schema_of_variant(value), type_pattern), value.try_cast(sql_type)
    )


def _text(key: str) -> Column:
    return _get_typed_value(key, "STRING", "string")


def _get_integer_value(key: str) -> Column:
    return _get_typed_value(key, "BIGINT", "bigint")


def _number(key: str) -> Column:
    return finite_or_null(_get_typed_value(key, "BIGINT|DOUBLE|DECIMAL.*", "double"))


def _parse_hour_list(key: str) -> Column:
    hours = _get_typed_value(key, "ARRAY<(BIGINT|VOID)>", "array<string>")
    return F.when(
        F.forall(hours, lambda hour: hour.isNotNull()), F.array_join(hours, ",")
    )
