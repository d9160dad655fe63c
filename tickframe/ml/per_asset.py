"""Train a separate direction model for each asset.

Most assets have a few thousand rows, so Spark groups by asset and fits thousands of models in parallel,
one per UDF call. Assets that exceed the per-task training row limit use distributed training with
shared passes over the data, which produces identical models, and are scored in shards.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickframe.functions.direction import log_loss
from tickframe.ml.boosting import BoostingParams, fit_block
from tickframe.ml.scoring import input_array, prediction_columns
from tickframe.ml.training import fit_models, training_examples
from tickframe.ml.trees import build_ensemble, input_columns
from tickframe.operators.joins import join_lookup
from tickframe.operators.metrics import score_metrics
from tickframe.operators.splits import per_asset_split_summary
from tickframe.runtime import MAX_TASK_TRAINING_ROWS, materialize, scratch_path
from tickframe.schemas import (
    DOUBLE,
    LABEL,
    MODEL_INPUTS,
    STRING,
    TREE_NODES_SCHEMA,
    build_schema,
)

ASSET_MODELS_SCHEMA = build_schema(
    asset=STRING,
    feature_names=ArrayType(STRING),
    base_margin=DOUBLE,
    nodes=ArrayType(TREE_NODES_SCHEMA),
)
_ASSET_MODELS_ARROW_SCHEMA = to_arrow_schema(ASSET_MODELS_SCHEMA)

# Training costs far more per byte than adaptive query execution assumes, so the partition count is set explicitly.
_ASSETS_PER_TASK = 100
_TASKS_PER_CORE = 3
# Models trained together keep their trees and histograms in one process's memory, at about 3 MB per model.
_MIN_FITS_AT_ONCE, _MAX_FITS_AT_ONCE = 32, 128


def train_per_asset(
    df: DataFrame, model_path: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Split the data, then train and evaluate per-asset models, saving them to the new directory ``model_path``.

    Returns one row per asset. An asset whose training set is missing a class gets no model and null metrics.
    """
    split_df = join_lookup(df, materialize(per_asset_split_summary(df)), ["asset"])
    split_df = split_df.withColumn("is_train", F.col("ts") < F.col("test_first_ts"))
    asset_stats = materialize(
        split_df.groupBy("asset", "n_train", "n_test").agg(
            F.expr(f"count_if(NOT is_train AND {LABEL} = 1) AS n_test_up"),
            F.expr(
                f"any(is_train AND {LABEL} = 0) AND any(is_train AND {LABEL} = 1) AS is_fitted"
            ),
        )
    )
    trainable_assets = asset_stats.where("is_fitted")
    split_df = join_lookup(
        split_df, trainable_assets.select("asset"), ["asset"], "left_semi"
    )
    train_df = split_df.where("is_train")
    is_small = F.col("n_train") <= MAX_TASK_TRAINING_ROWS.of(df.sparkSession)
    _fit_in_tasks(
        train_df.where(is_small), trainable_assets.count(), params
    ).write.parquet(model_path)
    if n_large := trainable_assets.where(~is_small).count():
        for models in _fit_distributed(train_df.where(~is_small), n_large, params):
            models.write.mode("append").parquet(model_path)

    models = df.sparkSession.read.schema(ASSET_MODELS_SCHEMA).parquet(model_path)
    scored = _compute_margins(
        split_df, models.join(trainable_assets, "asset")
    ).withColumns(prediction_columns(F.col("margin")))
    loss = {"log_loss": log_loss(F.col("margin"), F.col("y_true"))}
    metrics = (
        score_metrics(materialize(scored), ["asset", "is_train"], means=loss)
        .groupBy("asset")
        .agg(
            F.expr("max(if(is_train, log_loss, NULL)) AS train_log_loss"),
            F.expr("max(if(is_train, NULL, accuracy)) AS accuracy"),
            F.expr("max(if(is_train, NULL, roc_auc)) AS roc_auc"),
        )
    )
    return asset_stats.join(metrics, "asset", "left")


def _fit_in_tasks(
    train_df: DataFrame, n_assets: int, params: BoostingParams
) -> DataFrame:
    """Train models for assets whose training data fits in a single task."""

    def fit_asset_model(group: pa.Table) -> pa.Table:
        columns = input_columns(group["inputs"].combine_chunks(), len(MODEL_INPUTS))
        model = fit_block(
            MODEL_INPUTS,
            columns,
            group["label"].to_numpy(),
            group["row_hash"].to_numpy(),
            params,
        )
        return pa.Table.from_pylist(
            [{"asset": group["model"][0].as_py(), **model.as_row()}],
            _ASSET_MODELS_ARROW_SCHEMA,
        )

    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_assets, _TASKS_PER_CORE * n_cores), n_assets // _ASSETS_PER_TASK, 1
    )
    groups = (
        training_examples(train_df, F.col("asset"), MODEL_INPUTS)
        .repartition(n_tasks, "model")
        .groupBy("model")
    )
    return groups.applyInArrow(fit_asset_model, ASSET_MODELS_SCHEMA)


def _fit_distributed(
    train_df: DataFrame, n_assets: int, params: BoostingParams
) -> Iterator[DataFrame]:
    """Train large assets in batches sized by core count. Each batch shares its passes and reads its own partition."""
    spark = train_df.sparkSession
    path = scratch_path(train_df.sparkSession, "large-assets")
    batch_size = min(
        max(spark.sparkContext.defaultParallelism, _MIN_FITS_AT_ONCE), _MAX_FITS_AT_ONCE
    )
    n_batches = math.ceil(n_assets / batch_size)
    staged_df = train_df.withColumn("wave", F.pmod(F.xxhash64("asset"), n_batches))
    staged_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(path)
    staged_df = spark.read.schema(staged_df.schema).parquet(path)
    for batch_id in range(n_batches):
        models = fit_models(
            staged_df.where(F.col("wave") == batch_id), F.col("asset"), params
        )
        rows = [{"asset": asset, **model.as_row()} for asset, model in models.items()]
        yield spark.createDataFrame(
            pa.Table.from_pylist(rows, _ASSET_MODELS_ARROW_SCHEMA), ASSET_MODELS_SCHEMA
        )


def _compute_margins(split_df: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with its asset's model, replicating the model to each of the asset's shards."""

    def score_shard(shard: pa.Table, model_table: pa.Table) -> pa.Table:
        (model_row,) = model_table.to_pylist()
        model = build_ensemble(
            model_row["feature_names"], model_row["base_margin"], model_row["nodes"]
        )
        margins = model.margins(
            input_columns(shard["inputs"].combine_chunks(), len(model.input_names))
        )
        return shard.select(["asset", "is_train", "y_true"]).append_column(
            "margin", pa.array(margins)
        )

    n_shards = F.ceil(
        F.expr("n_train + n_test") / MAX_TASK_TRAINING_ROWS.of(split_df.sparkSession)
    )
    shards = split_df.select(
        "asset",
        F.pmod(F.xxhash64("ts"), n_shards).alias("shard"),
        "is_train",
        F.col(LABEL).alias("y_true"),
        input_array(MODEL_INPUTS).alias("inputs"),
    )
    model_replicas = models.select(
        *ASSET_MODELS_SCHEMA.names,
        F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("shard"),
    )
    cogrouped = shards.groupBy("asset", "shard").cogroup(
        model_replicas.groupBy("asset", "shard")
    )
    return cogrouped.applyInArrow(
        score_shard, "asset string, is_train boolean, y_true int, margin double"
    )
