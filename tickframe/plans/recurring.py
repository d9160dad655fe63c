"""The recurring production pipeline, from tick ingestion to published forecasts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.utc import as_utc
from tickframe.ml.scoring import require_inputs
from tickframe.ml.store import ModelStore, matches_model
from tickframe.operators.features import (
    latest_feature_rows,
    storable_rows_after_watermark,
)
from tickframe.plans.inference import forecast_rows
from tickframe.runtime import materialize
from tickframe.schemas import (
    FORECASTS_SCHEMA,
    MODEL_INPUTS,
    MODEL_KEY,
    TIMESTAMP,
    build_schema,
)
from tickframe.sources.history import TickHistory
from tickframe.sources.tables import KeyedTable, feature_table

log = logging.getLogger(__name__)

RUN_FORECASTS_SCHEMA = build_schema(
    as_of=TIMESTAMP, **{field.name: field.dataType for field in FORECASTS_SCHEMA}
)


def forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of all runs' forecasts, date-partitioned on ``as_of``, each run's feed cutoff time."""
    return KeyedTable(
        spark, path, RUN_FORECASTS_SCHEMA, (*MODEL_KEY, "as_of", "asset"), time="as_of"
    )


def import_ticks(spark: SparkSession, source: str, history_path: str) -> None:
    """Import ticks of any age into a tick history, skipping those already stored."""
    TickHistory(spark, history_path).add_missing(spark.read.parquet(source))


def daily_run(
    spark: SparkSession,
    source: str,
    history_path: str,
    table_path: str,
    forecast_path: str,
    model_path: str,
    cutoff: datetime | None = None,
    model_version: int | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Ingest newly landed ticks, append matured feature rows and publish a forecast for each asset.

    Processes ticks that landed at or before ``cutoff`` (default: all). Late ticks and corrections of any age affect
    new output, but never stored feature rows or earlier forecasts. Each of the three steps is a single idempotent
    write, so rerunning resumes an interrupted run and is a no-op after a completed one.

    Returns one row per asset in the tick history with this call's insert counts, the watermark and the forecast.
    """
    model = ModelStore(spark, model_path).load(model_version, model_name)
    require_inputs(model.ensemble.input_names, MODEL_INPUTS)
    history = TickHistory(spark, history_path)
    table = feature_table(spark, table_path).for_writing()
    forecasts = forecast_table(spark, forecast_path).for_writing()
    feed = spark.read.parquet(source)

    new_ticks = history.add_arrivals(
        feed.where(F.col("landed_at") <= as_utc(cutoff)) if cutoff else feed
    )
    quotes = history.recent_quotes(table.marks())
    new_rows = table.append(storable_rows_after_watermark(quotes), gathered=True)

    last_landed_at = history.last_landing()
    as_of = as_utc(cutoff) if cutoff else last_landed_at

    def read_published_forecasts() -> DataFrame:
        df = forecasts.read_days([as_of.date()] if as_of else [])
        return df.where((df.as_of == as_of) & matches_model(model.name, model.version))

    if last_landed_at and read_published_forecasts().isEmpty():
        if last_landed_at > as_of:
            log.warning(
                "No forecast is made as of %s: the history holds ticks that landed after that",
                as_of,
            )
        else:
            forecasts.append(
                forecast_rows(latest_feature_rows(quotes), model).withColumn(
                    "as_of", F.lit(as_of)
                )
            )

    report = history.spans().select("asset")
    for asset_summary in (
        new_ticks.groupBy("asset").agg(F.count("*").alias("n_new_ticks")),
        new_rows.groupBy("asset").agg(F.count("*").alias("n_inserted")),
        table.marks().select("asset", "mark_ts"),
        read_published_forecasts().selectExpr(
            "asset", "ts AS forecast_ts", "y_proba_up"
        ),
    ):
        report = report.join(asset_summary, "asset", "left")
    return materialize(report.fillna(0, ["n_new_ticks", "n_inserted"]))
