"""Logistic recalibration of predicted probabilities, for all groups at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.direction import log_loss, sigmoid
from tickframe.operators.joins import join_lookup
from tickframe.runtime import materialize

# Clip probabilities, since the log-odds are undefined at exactly 0 and 1.
_LOWEST, _HIGHEST = 0.000001, 0.999999
_MAX_STEPS = 100
# A fit has converged when a Newton step's predicted decrease in mean loss is below this value.
_TOLERANCE = 1e-13


def fit_calibration(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` on the log-odds that minimise ``log_loss`` for each group.

    All three are null if a threshold separates the classes, since no finite minimum exists.
    Each Newton iteration runs a single aggregation over the rows, regardless of the number of groups.
    """
    p = F.least(F.greatest("y_proba_up", F.lit(_LOWEST)), F.lit(_HIGHEST))
    logits_df = materialize(
        scored_df.select(*group_cols, F.log(p / (1 - p)).alias("x"), "y_true")
    )
    pos_logit = "if(y_true = 1, x, NULL)"
    neg_logit = "if(y_true = 0, x, NULL)"
    group_stats_df = logits_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg("x").alias("centre"),
        F.expr(
            f"min({pos_logit}) < max({neg_logit}) AND min({neg_logit}) < max({pos_logit}) AS is_mixed"
        ),
    )
    # The margin is fitted as ``a * (x - centre) + b``, which is well conditioned for any scores.
    initial_state = (
        "0D AS a",
        "0D AS b",
        "0D AS best_a",
        "0D AS best_b",
        "double('inf') AS best_loss",
    )
    state_df = group_stats_df.where("is_mixed").selectExpr(
        *group_cols, "centre", *initial_state
    )
    for _ in range(_MAX_STEPS):
        state_df = materialize(
            _newton_step(logits_df, state_df.drop("is_done"), group_cols)
        )
        if state_df.where("NOT is_done").isEmpty():
            break
    else:
        raise ArithmeticError(f"A calibration has not converged in {_MAX_STEPS} steps")

    coefs_df = state_df.selectExpr(
        *group_cols,
        "a AS slope",
        "b - a * centre AS intercept",
        "best_loss AS log_loss",
    )
    return group_stats_df.select(*group_cols, "n_rows").join(
        coefs_df, list(group_cols), "left"
    )


def _newton_step(
    logits_df: DataFrame, state_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Take a Newton step from ``(a, b)``, or backtrack halfway to the best point so far if the loss increased."""
    terms_df = (
        join_lookup(logits_df, state_df, group_cols)
        .withColumns(
            {"z": F.expr("x - centre"), "margin": F.expr("a * (x - centre) + b")}
        )
        .withColumns(
            {
                "q": sigmoid(F.col("margin")),
                "loss": log_loss(F.col("margin"), F.col("y_true")),
            }
        )
    )
    term_exprs = {
        "loss": "loss",
        "g_a": "(q - y_true) * z",
        "g_b": "q - y_true",
        "h_aa": "q * (1 - q) * z * z",
        "h_ab": "q * (1 - q) * z",
        "h_bb": "q * (1 - q)",
    }
    determinant = "h_aa * h_bb - h_ab * h_ab"
    return (
        terms_df.groupBy(*state_df.columns)
        .agg(*(F.expr(f"avg({term}) AS {name}") for name, term in term_exprs.items()))
        .selectExpr(
            "*",
            f"try_divide(h_bb * g_a - h_ab * g_b, {determinant}) AS step_a",
            f"try_divide(h_aa * g_b - h_ab * g_a, {determinant}) AS step_b",
            f"loss <= best_loss + {_TOLERANCE} AND {determinant} > 0 AS is_better",
        )
        .selectExpr(
            *group_cols,
            "centre",
            "if(is_better, a - step_a, (a + best_a) / 2) AS a",
            "if(is_better, b - step_b, (b + best_b) / 2) AS b",
            "if(is_better, a, best_a) AS best_a",
            "if(is_better, b, best_b) AS best_b",
            "if(is_better, loss, best_loss) AS best_loss",
            f"is_better AND step_a * g_a + step_b * g_b < {_TOLERANCE} AS is_done",
        )
    )
