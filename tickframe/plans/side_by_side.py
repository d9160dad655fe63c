"""Champion/challenger job that runs the active model alongside candidate models."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.ml.inspection import feature_importance, input_status
from tickframe.ml.scoring import require_inputs
from tickframe.ml.store import ModelStore, SavedModel, matches_model
from tickframe.operators.features import latest_feature_rows
from tickframe.plans.inference import evaluate_model, forecast_rows, latest_settled_day
from tickframe.runtime import materialize, run_concurrently
from tickframe.schemas import MODEL_INPUTS, MODEL_KEY
from tickframe.sources.history import recent_quotes
from tickframe.sources.reports import ModelReports


def publish_models(
    spark: SparkSession,
    source: str,
    table_path: str,
    model_path: str,
    report_path: str,
    models: Sequence[tuple[str, int]] | None = None,
    name_in_use: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish forecasts, one day's reports and feature importances for several models, keyed by name and version.

    ``models`` holds (name, version) pairs and defaults to all models compatible with the feature table. A rerun
    overwrites only the selected models' outputs, and an unknown or incompatible model fails the job before any write.
    Forecast features are computed once and shared by all models.

    Returns one row per model and asset, read back from the published reports. ``in_use`` flags the highest version
    of ``name_in_use``, which defaults to the store's active model name.
    """
    store = ModelStore(spark, model_path)
    reports = ModelReports(spark, report_path)
    if models is None:
        models = (
            input_status(store.versions())
            .where("status = 'ok'")
            .select(*MODEL_KEY)
            .collect()
        )
    models, active_model = sorted(set(map(tuple, models))), store.describe(
        name=name_in_use
    )
    if not models:
        raise LookupError(f"There is no model to publish in {model_path}")
    loaded_models = run_concurrently(
        spark, [partial(store.load, version, name) for name, version in models]
    )
    for model in loaded_models:
        require_inputs(model.ensemble.input_names, MODEL_INPUTS)

    day = day or latest_settled_day(spark, table_path)
    latest_rows = materialize(latest_feature_rows(recent_quotes(spark, source)))
    all_importances = materialize(feature_importance(store.versions(), store.nodes()))

    def publish_model(model: SavedModel) -> None:
        evaluate_model(
            spark, table_path, model, reports.daily(model.name, model.version), day, day
        )
        importances = all_importances.where(matches_model(model.name, model.version))
        reports.replace(
            model.name,
            model.version,
            forecasts=forecast_rows(latest_rows, model),
            importances=importances,
        )

    run_concurrently(spark, [partial(publish_model, model) for model in loaded_models])
    overview = _build_overview(reports, models, day)
    is_active = matches_model(
        active_model.model_name, active_model.model_version
    ).alias("in_use")
    return materialize(
        overview.select(*overview.columns[:3], is_active, *overview.columns[3:])
    )


def _build_overview(
    reports: ModelReports, models: Sequence[tuple[str, int]], day: date | None
) -> DataFrame:
    """Summarize the published forecast, the day's prediction metrics and the top feature per model and asset."""
    keys = [*MODEL_KEY, "asset"]
    forecasts = reports.read("forecasts", models).selectExpr(
        *keys, "ts AS forecast_ts", "y_proba_up"
    )
    metrics = (
        reports.read_days("predictions", models, [day] if day else [])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(y_pred = 1) AS n_predicted_up"),
            F.expr("avg(int(y_pred = y_true)) AS accuracy"),
        )
    )
    top_features = reports.read("importances", models).where("place = 1")
    top_features = top_features.selectExpr(
        *MODEL_KEY, "input_name AS top_feature", "gain_share AS top_share"
    )
    by_asset = forecasts.join(metrics, keys, "full").fillna(
        0, ["n_rows", "n_predicted_up"]
    )
    return by_asset.join(top_features, list(MODEL_KEY), "left")
