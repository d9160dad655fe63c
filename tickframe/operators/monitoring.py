"""Monitoring of deployed models based on their prediction log.

The log contains every prediction ever written, including reruns. ``current_predictions`` deduplicates
it by model version, asset and timestamp and adds outcomes. The reporting functions take that result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.direction import threshold_label, price_increase_label
from tickframe.functions.numbers import all_finite
from tickframe.functions.utc import utc_date, utc_hour
from tickframe.operators.dedup import keep_last
from tickframe.operators.joins import join_lookup
from tickframe.operators.metrics import CONFUSION_CELLS, confusion_counts
from tickframe.operators.series import add_row_index

PREDICTION_KEY = ("model_version", "asset", "ts")
DAY_KEY = ("model_version", "asset", "utc_date")


def with_outcomes(predictions: DataFrame) -> DataFrame:
    """Add ``y_true``, ``y_pred`` and the UTC date and hour, dropping rows with an invalid price or probability."""
    is_valid = all_finite(["price_d", "price_d1"]) & F.col("y_proba_up").between(0, 1)
    return predictions.where(is_valid).withColumns(
        {
            "utc_date": utc_date("ts"),
            "utc_hour": utc_hour("ts"),
            "y_true": price_increase_label(F.col("price_d"), F.col("price_d1")),
            "y_pred": threshold_label(F.col("y_proba_up")),
        }
    )


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the last written row per model version, asset and timestamp, even if it is invalid."""
    return keep_last(prediction_log, PREDICTION_KEY, ["prediction_id"])


def current_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest predictions with outcomes. Invalid rows are dropped with no fallback to older ones."""
    return with_outcomes(deduplicate_predictions(prediction_log))


def latest_run_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return ``current_predictions`` for each day's latest run, excluding hours scored only by earlier runs."""
    with_date = prediction_log.withColumn("utc_date", utc_date("ts"))
    latest_runs = with_date.groupBy(*DAY_KEY).agg(
        F.max("scored_at").alias("latest_run")
    )
    joined = join_lookup(with_date, latest_runs, DAY_KEY)
    return current_predictions(
        joined.where("scored_at = latest_run").drop("latest_run")
    )


def rolling_accuracy(predictions: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily accuracy per model version and asset, and rolling accuracy over ``days`` calendar days."""
    window = (
        Window.partitionBy("model_version", "asset")
        .orderBy(F.unix_date("utc_date"))
        .rangeBetween(1 - days, 0)
    )
    n_rows = F.sum("n_rows").over(window)
    n_correct = F.expr("sum(tn + tp)").over(window)
    return confusion_counts(predictions, DAY_KEY).select(
        *DAY_KEY,
        "n_rows",
        "accuracy",
        n_rows.alias(f"n_rows_{days}d"),
        (n_correct / n_rows).alias(f"accuracy_{days}d"),
    )


def compare_to_baseline(predictions: DataFrame) -> DataFrame:
    """Compare accuracy per model version and asset against a baseline that always predicts down."""
    return confusion_counts(predictions, ["model_version", "asset"]).selectExpr(
        "model_version",
        "asset",
        "n_rows",
        "accuracy",
        "(tn + fp) / n_rows AS always_down_accuracy",
        "(fp + tp) / n_rows AS predicted_up_share",
        "tp - fp AS n_gained",
        "tp > fp AS beats_baseline",
    )


def compute_calibration_bins(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean probability, observed positive rate and Brier score per model version and probability bin."""
    bin_index = F.least(F.floor(F.col("y_proba_up") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return predictions.groupBy("model_version", bin_index.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.sum("y_true").alias("n_up"),
        F.avg("y_proba_up").alias("mean_proba"),
        F.avg("y_true").alias("up_share"),
        F.expr("avg(pow(y_proba_up - y_true, 2)) AS brier"),
    )


def compare_versions_pairwise(predictions: DataFrame) -> DataFrame:
    """Compare the correctness of each pair of model versions on the assets and timestamps both have scored.

    Rows with identical per-version results are aggregated first, so version pairs are generated
    once per distinct result pattern rather than once per row.
    """
    results = F.expr(
        "sort_array(collect_list(struct(model_version, y_pred, y_pred = y_true AS is_right)))"
    )
    pattern_counts = (
        predictions.groupBy("asset", "ts")
        .agg(results.alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(verdicts) AS (place, a)"
    ).selectExpr(
        "count", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
    )
    conditions = {
        "n_shared": "true",
        "n_differ": "a.y_pred != b.y_pred",
        "n_both_right": "a.is_right AND b.is_right",
        "n_only_a_right": "a.is_right AND NOT b.is_right",
        "n_only_b_right": "NOT a.is_right AND b.is_right",
        "n_neither_right": "NOT a.is_right AND NOT b.is_right",
    }
    return pairs.groupBy(
        F.expr("a.model_version AS version_a"), F.expr("b.model_version AS version_b")
    ).agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def add_sample_index(predictions: DataFrame) -> DataFrame:
    """Add a 0-based ``sample_index`` within each model version, ordered by timestamp and then asset."""
    indexed, _ = add_row_index(predictions, ("model_version", "ts", "asset"), "place")
    offsets = indexed.groupBy("model_version").agg(F.min("place").alias("first_place"))
    with_offsets = join_lookup(indexed, offsets, ["model_version"])
    return with_offsets.withColumn("sample_index", F.expr("place - first_place")).drop(
        "place", "first_place"
    )


def latest_day_predictions(predictions: DataFrame) -> DataFrame:
    """Return each asset's predictions for its latest day and that day's newest version, with confusion counts."""
    latest_counts = keep_last(
        confusion_counts(predictions, DAY_KEY), ["asset"], ["utc_date", "model_version"]
    )
    return join_lookup(
        predictions, latest_counts.select(*DAY_KEY, *CONFUSION_CELLS), DAY_KEY
    )
