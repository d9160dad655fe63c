"""Classification metrics per group of predictions.

Each prediction has the binary labels ``y_true`` and ``y_pred`` (0 or 1) and the score ``y_proba_up``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.direction import threshold_label
from tickframe.functions.utc import utc_hour
from tickframe.operators.joins import join_lookup
from tickframe.operators.series import RunningAggregate, SeriesSpec, map_series
from tickframe.runtime import materialize

# The cells of the confusion matrix, as (y_true, y_pred).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_N_ROWS = "tn + fp + fn + tp"
_COUNT_COLUMNS = (
    f"{_N_ROWS} AS n_rows",
    *CONFUSION_CELLS,
    f"try_divide(tn + tp, {_N_ROWS}) AS accuracy",
)


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, the four confusion matrix counts and ``accuracy`` per group."""
    return (
        predictions.groupBy(*group_cols)
        .agg(*_cell_counts())
        .selectExpr(*group_cols, *_COUNT_COLUMNS)
    )


def score_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str],
    *,
    means: Mapping[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``confusion_counts``, the exact ``roc_auc`` and the mean of each column in ``means``.

    ROC AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half. It is null if only one class is present. Pairs are counted from totals per distinct
    score, first within balanced range partitions and then across them, so no group has to fit in one task.
    ``small_groups`` skips range partitioning for small groups, such as one asset on one day.
    """
    means = means or {}
    sum_cols = [*CONFUSION_CELLS, *means, "wins"]

    def merge_partials(
        partials: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        neg_below = F.coalesce(
            SeriesSpec(tuple(keys), (order_col,)).before(RunningAggregate.SUM, "falls"),
            F.lit(0),
        )
        partials = partials.withColumn("falls", F.expr("tn + fp"))
        partials = partials.withColumn(
            "wins", F.col("wins") + F.expr("double(fn + tp)") * neg_below
        )
        return partials.groupBy(*keys).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in sum_cols)
        )

    if small_groups:
        predictions = predictions.repartition(*group_cols)
    per_score = (
        predictions.groupBy(*group_cols, "y_proba_up")
        .agg(
            *_cell_counts(),
            *(F.sum(value).alias(name) for name, value in means.items()),
        )
        .withColumn("wins", F.expr("double(fn + tp) * (tn + fp) / 2"))
    )
    if small_groups:
        merged = merge_partials(per_score, group_cols, "y_proba_up")
    else:
        partitioned = per_score.repartitionByRange(
            *group_cols, "y_proba_up"
        ).withColumn("range", F.spark_partition_id())
        merged = merge_partials(
            merge_partials(partitioned, [*group_cols, "range"], "y_proba_up"),
            group_cols,
            "range",
        )
    return merged.selectExpr(
        *group_cols,
        *_COUNT_COLUMNS,
        "try_divide(wins, double(fn + tp) * (tn + fp)) AS roc_auc",
        *(f"{name} / ({_N_ROWS}) AS {name}" for name in means),
    )


def approximate_roc_auc(
    predictions: DataFrame, group_cols: Sequence[str], n_quantiles: int = 1_000
) -> DataFrame:
    """Estimate ROC AUC to within about ``1.5 / n_quantiles``, aggregating the input once without sorting it.

    The scores of each class are summarized as ``n_quantiles`` evenly spaced quantiles, and AUC is
    computed from those. Unlike with fixed bins, the error bound holds for clustered or tied scores.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    per_class = predictions.groupBy(*group_cols, "y_true").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("y_proba_up", percentiles, 4 * n_quantiles).alias("scores"),
    )
    per_class = materialize(per_class)
    quantiles = per_class.withColumn("y_proba_up", F.explode("scores"))
    quantiles = quantiles.withColumn("y_pred", threshold_label(F.col("y_proba_up")))
    auc = score_metrics(quantiles, group_cols, small_groups=True).selectExpr(
        *group_cols, "roc_auc AS approx_auc"
    )
    counts = per_class.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), F.expr("sum(n_rows * y_true) AS n_up")
    )
    return counts.join(auc, list(group_cols))


def threshold_sweep(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve, using each distinct score as an inclusive decision threshold.

    ``is_best`` flags the most accurate threshold in each group, breaking ties by the lowest threshold.
    """

    def add_cumulative_counts(score_counts: DataFrame, series: SeriesSpec) -> DataFrame:
        return score_counts.withColumns(
            {
                "tp": series.so_far(RunningAggregate.SUM, "rises"),
                "fp": series.so_far(RunningAggregate.SUM, "falls"),
            }
        )

    score_counts = predictions.groupBy(
        *group_cols, F.col("y_proba_up").alias("threshold")
    ).agg(
        F.expr("count_if(y_true = 1) AS rises"), F.expr("count_if(y_true = 0) AS falls")
    )
    curve = map_series(
        materialize(score_counts.withColumn("descent", -F.col("threshold"))),
        add_cumulative_counts,
        SeriesSpec(tuple(group_cols), ("descent",)),
        carry={"rises": RunningAggregate.SUM, "falls": RunningAggregate.SUM},
    )
    group_stats = curve.groupBy(*group_cols).agg(
        F.max("tp").alias("n_up"),
        F.max("fp").alias("n_down"),
        F.expr("max_by(threshold, struct(tp - fp, descent)) AS best"),
    )
    return join_lookup(curve, group_stats, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_up) AS tpr",
        "try_divide(fp, n_down) AS fpr",
        "(tp + n_down - fp) / (n_up + n_down) AS accuracy",
        "threshold = best AS is_best",
    )


def confusion_cells(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its fraction of the true class."""
    cells = "0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp"
    return counts.selectExpr(
        *group_cols, f"stack(4, {cells}) AS (y_true, y_pred, n_rows, n_truth)"
    ).selectExpr(
        *group_cols,
        "y_true",
        "y_pred",
        "n_rows",
        "try_divide(n_rows, n_truth) AS share_of_truth",
    )


def class_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a classification report from confusion counts.

    The report has precision, recall, F1 and support per class, plus accuracy and the macro and weighted
    averages. A class is included if it occurs as a true or predicted label, and then counts toward the
    macro average even with zero support. 0 / 0 is treated as 0.
    """

    def build_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            f"{tp} / greatest({tp} + {fp}, 1)",
            f"{tp} / greatest({tp} + {fn}, 1)",
            f"2 * {tp} / greatest(2 * {tp} + {fp} + {fn}, 1)",
        ]

    down_metrics = build_metric_exprs("tn", "fn", "fp")
    up_metrics = build_metric_exprs("tp", "fp", "fn")
    has_down, has_up = "tp < n_rows", "tn < n_rows"
    macro_avg = [
        f"({d} + {u}) / (int({has_down}) + int({has_up}))"
        for d, u in zip(down_metrics, up_metrics)
    ]
    weighted_avg = [
        f"({d} * (tn + fp) + {u} * (fn + tp)) / n_rows"
        for d, u in zip(down_metrics, up_metrics)
    ]
    report_rows = [
        (has_down, "'0'", *down_metrics, "tn + fp"),
        (has_up, "'1'", *up_metrics, "fn + tp"),
        ("true", "'accuracy'", "NULL", "NULL", "accuracy", "n_rows"),
        ("true", "'macro avg'", *macro_avg, "n_rows"),
        ("true", "'weighted avg'", *weighted_avg, "n_rows"),
    ]
    stack_expr = (
        f"stack({len(report_rows)}, {', '.join(value for row in report_rows for value in row)}) "
        "AS (is_listed, report_label, precision_score, recall_score, f1_score, support)"
    )
    return (
        counts.selectExpr(*group_cols, stack_expr).where("is_listed").drop("is_listed")
    )


def hourly_label_grid(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot each hour's latest label into ``h00``..``h23``, with a ``True`` and a ``Predicted`` row per group."""
    labels = predictions.select(
        *group_cols,
        "ts",
        utc_hour("ts").alias("hour"),
        F.expr("stack(2, 'True', y_true, 'Predicted', y_pred) AS (kind, label)"),
    )
    pivoted = (
        labels.groupBy(*group_cols, "kind")
        .pivot("hour", list(range(24)))
        .agg(F.max_by("label", "ts"))
    )
    return pivoted.toDF(*group_cols, "kind", *(f"h{hour:02d}" for hour in range(24)))


def _cell_counts() -> list[Column]:
    return [
        F.expr(f"count_if(y_true = {actual} AND y_pred = {predicted}) AS {name}")
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
