"""Streaming jobs that score feature rows and update model metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.ml.scoring import add_predictions, require_inputs
from tickframe.ml.store import ModelStore
from tickframe.operators.dedup import keep_last
from tickframe.operators.metrics import CONFUSION_CELLS, confusion_counts
from tickframe.operators.monitoring import (
    PREDICTION_KEY,
    deduplicate_predictions,
    with_outcomes,
)
from tickframe.schemas import (
    DATE,
    DOUBLE,
    FEATURE_BATCHES_SCHEMA,
    INT,
    KEY_COLUMNS,
    LONG,
    PREDICTION_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickframe.sources.tables import DatePartitionedTable, KeyedTable
from tickframe.streaming.files import Pace, run_stream

SCORES_SCHEMA = build_schema(
    asset=STRING,
    ts=TIMESTAMP,
    batch_id=LONG,
    row_id=LONG,
    model_name=STRING,
    model_version=LONG,
    y_proba_up=DOUBLE,
    y_pred=INT,
)
DAILY_COUNTS_SCHEMA = build_schema(
    model_version=LONG,
    utc_date=DATE,
    n_rows=LONG,
    **dict.fromkeys(CONFUSION_CELLS, LONG),
    accuracy=DOUBLE,
)

_WRITE_ORDER_COLUMNS = ("batch_id", "row_id")


def get_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of scores for the latest feature row per key.

    A row with a missing input is kept with a null score, so that an older, late-arriving row can't
    replace it.
    """
    return KeyedTable(spark, path, SCORES_SCHEMA, KEY_COLUMNS)


def get_daily_count_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of confusion matrix counts and accuracy per model version and UTC date."""
    return DatePartitionedTable(spark, path, DAILY_COUNTS_SCHEMA)


def stream_scores(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    model_path: str,
    model_version: int | None = None,
    pace: Pace = Pace(),
    model_name: str | None = None,
) -> None:
    """Score feature batches as they arrive, upserting the latest prediction per asset and timestamp."""
    model = ModelStore(spark, model_path).load(model_version, model_name)
    require_inputs(model.ensemble.input_names, FEATURE_BATCHES_SCHEMA.names)
    table = get_score_table(spark, table_path)

    def merge_scores(existing: DataFrame, new: DataFrame) -> DataFrame:
        return keep_last(
            existing.unionByName(new),
            KEY_COLUMNS,
            (*_WRITE_ORDER_COLUMNS, "model_version", "model_name"),
        )

    def process_batch(features: DataFrame) -> None:
        latest = keep_last(
            features.where("ts IS NOT NULL"), KEY_COLUMNS, _WRITE_ORDER_COLUMNS
        )
        scored = add_predictions(latest, model.ensemble).select(
            "*", *model.key_columns()
        )
        table.merge(scored, merge_scores)

    run_stream(spark, source, FEATURE_BATCHES_SCHEMA, checkpoint, process_batch, pace)


def stream_metrics(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> None:
    """Update daily confusion matrix counts as predictions are logged.

    A rerun supersedes earlier predictions, so counts are not additive. The deduplicated predictions are
    stored under the checkpoint directory, and counts are recomputed for the dates each micro-batch affects.
    """
    state_table = KeyedTable(
        spark, f"{checkpoint}/predictions", PREDICTION_LOG_SCHEMA, PREDICTION_KEY
    )
    table = get_daily_count_table(spark, table_path)

    def process_batch(predictions: DataFrame) -> None:
        days = state_table.merge(
            deduplicate_predictions(predictions),
            lambda existing, new: deduplicate_predictions(existing.unionByName(new)),
        )
        counts = confusion_counts(
            with_outcomes(state_table.read_days(days)), ["model_version", "utc_date"]
        )
        table.replace_days(counts, covered=days)

    run_stream(spark, source, PREDICTION_LOG_SCHEMA, checkpoint, process_batch, pace)
