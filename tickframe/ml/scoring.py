"""Apply a model to feature rows. Scoring is a map over Arrow batches and needs no shuffle."""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickframe.functions.direction import sigmoid, threshold_label
from tickframe.functions.numbers import quoted
from tickframe.ml.trees import Ensemble, input_columns
from tickframe.runtime import materialize
from tickframe.schemas import LABEL

log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Scored rows and the number of rows dropped for missing inputs."""

    rows: DataFrame
    n_masked: int


def require_inputs(input_names: Sequence[str], columns: Collection[str]) -> None:
    """Raise ``ValueError`` if ``input_names`` is empty or any input is missing from ``columns``."""
    if not input_names:
        raise ValueError(
            "The model has no input names, so its inputs can't be matched to columns"
        )
    missing = [name for name in input_names if name not in columns]
    if missing:
        raise ValueError(f"The data lacks these model inputs: {', '.join(missing)}")


def input_array(names: Sequence[str]) -> Column:
    """Assemble the named columns, in order, into an array of doubles. Non-numeric values become null."""
    return F.expr(
        f"array({', '.join(f'try_cast({quoted(name)} AS double)' for name in names)})"
    )


def margin(model: Ensemble) -> Column:
    """Return the log-odds of a price increase, matching inputs by name. Null unless all inputs are finite."""

    @F.arrow_udf("double")
    def predict_margins(inputs: pa.Array) -> pa.Array:
        columns = input_columns(inputs, len(model.input_names))
        return pa.array(model.margins(columns), mask=~np.isfinite(columns).all(axis=0))

    return predict_margins(input_array(model.input_names))


def prediction_columns(margins: Column) -> dict[str, Column]:
    """Build the ``y_proba_up`` and ``y_pred`` expressions from a margin column, for use with ``withColumns``."""
    probability = sigmoid(margins)
    return {"y_proba_up": probability, "y_pred": threshold_label(probability)}


def add_predictions(
    df: DataFrame, model: Ensemble, margin_fn: Callable[[Ensemble], Column] = margin
) -> DataFrame:
    """Add ``y_proba_up`` and ``y_pred``, which are null for rows with a missing input.

    Pass ``tickframe.ml.expressions.compiled_margin`` as ``margin_fn`` to avoid running Python on the executors.
    """
    require_inputs(model.input_names, df.columns)
    with_margin = df.withColumn("_margin", margin_fn(model))
    return with_margin.withColumns(prediction_columns(F.col("_margin"))).drop("_margin")


def filter_scored(
    predictions: DataFrame, observation: Observation | str = "scoring"
) -> DataFrame:
    """Drop rows with missing inputs. Their count is reported to ``observation`` as ``n_masked`` when an action runs."""
    observed = predictions.observe(
        observation, F.count_if(F.isnull("y_proba_up")).alias("n_masked")
    )
    return observed.where("y_proba_up IS NOT NULL")


def materialize_scored(predictions: DataFrame) -> ScoringResult:
    """Eager version of ``filter_scored``, for predictions reused by multiple jobs."""
    predictions = materialize(predictions)
    n_masked = predictions.where("y_proba_up IS NULL").count()
    log.info("Dropped %d rows for missing model inputs", n_masked)
    return ScoringResult(predictions.where("y_proba_up IS NOT NULL"), n_masked)


def loss_curve(split_df: DataFrame, model: Ensemble) -> DataFrame:
    """Compute the mean log loss per ``split_name`` after each boosting round.

    All rounds are evaluated in a single pass: each task emits one partial sum per split and tree.
    """
    require_inputs(model.input_names, split_df.columns)

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch["split_name"].dictionary_encode()
            split_ids, signs = (
                splits.indices.to_numpy(),
                1 - 2 * batch["label"].to_numpy(),
            )
            staged_margins = model.staged_margins(
                input_columns(batch["inputs"], len(model.input_names))
            )
            totals = np.array(
                [
                    np.bincount(split_ids, np.logaddexp(0, signs * margins))
                    for margins in staged_margins
                ]
            )
            yield pa.record_batch(
                {
                    "split_name": splits.dictionary,
                    "n_rows": np.bincount(split_ids),
                    "totals": totals.T.tolist(),
                }
            )

    return (
        split_df.select(
            "split_name",
            F.col(LABEL).alias("label"),
            input_array(model.input_names).alias("inputs"),
        )
        .mapInArrow(
            sum_batch_losses, "split_name string, n_rows bigint, totals array<double>"
        )
        .selectExpr("split_name", "n_rows", "posexplode(totals) AS (tree_index, total)")
        .groupBy("split_name", F.expr("tree_index + 1 AS n_trees"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(total) / sum(n_rows) AS log_loss"),
        )
    )
