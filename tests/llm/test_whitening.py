"""Tests for whitening against a NumPy SVD of the full dataset, using synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_records
from tickframe.llm import whitening
from tickframe.llm.queries import whitened_embeddings
from tickframe.llm.whitening import apply_whitening, identity_error, whiten


def table(spark, rows):
    """Create a DataFrame from ``(vec_id, embedding)`` pairs, with extra columns that collide with the operator's own."""
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    colliding_columns = (
        "vector",
        "kept",
        "block",
        "matrix",
        "whitened",
        "pos",
        "col",
        "odd.name",
    )
    vectors_df = create_df(spark, records, "vec_id bigint, embedding array<double>")
    return vectors_df.select(
        "*", *(F.lit("extra").alias(name) for name in colliding_columns)
    )


def generate_correlated_vectors(n_rows: int, n_dims: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims))


def collect_whitened_matrix(whitened_df) -> np.ndarray:
    return np.array([row["whitened"] for row in collect_records(whitened_df, "vec_id")])


def assert_is_whitened(actual: np.ndarray, vectors: np.ndarray) -> None:
    expected = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)[0][
        :, : actual.shape[1]
    ]
    expected *= np.sign((expected * actual).sum(axis=0)) * math.sqrt(len(vectors))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["one panel", "many panels and tasks"]
)
def test_whitening_matches_svd_for_vectors_with_large_mean(
    spark, monkeypatch, is_large
):
    if is_large:
        for name, value in {
            "BLOCK_ROWS": 50,
            "_PANEL_BLOCKS": 20,
            "_TASK_BYTES": 20_000,
        }.items():
            monkeypatch.setattr(whitening, name, value)
    vectors = generate_correlated_vectors(2500, 10)
    model, whitened_df = whiten(
        table(spark, enumerate((vectors + 1e7).tolist())).repartition(9), n_components=6
    )
    actual = collect_whitened_matrix(whitened_df)
    assert actual.shape == (2500, 6) and model.n_rows == 2500
    assert_is_whitened(actual, vectors)
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    np.testing.assert_allclose(
        model.explained, variances[:6] / variances.sum(), rtol=1e-8
    )
    assert identity_error(whitened_df, 6) < 1e-9
    # MLlib keeps block indices cached until garbage collection, but the blocks themselves must be unpersisted.
    assert (
        sum(
            rdd_info.memSize()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        )
        < vectors.nbytes / 4
    )


def test_task_count_scales_with_block_count_for_both_matrix_products(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 10)
    monkeypatch.setattr(whitening, "_TASK_BYTES", 10 * 4 * 8 * 4)
    spark.sparkContext.setJobGroup("products", "")
    try:
        whiten(table(spark, enumerate(generate_correlated_vectors(1000, 4).tolist())))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("products")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # 100+ blocks at four per task need 25+ tasks for the partial scatter matrices and for each of the two projection stages.
    assert (
        sum(
            stage.numCompletedTasks >= 25
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        )
        >= 3
    )


def test_drops_invalid_vectors_and_counts_duplicate_rows(spark):
    vectors = generate_correlated_vectors(40, 3)
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0, 2.0],
        [0.5] * 5000,
    ]
    rows = [
        *enumerate(vectors.tolist()),
        (39, vectors[39].tolist()),
        (None, vectors[0].tolist()),
    ]
    model, whitened_df = whiten(
        table(spark, rows + list(enumerate(invalid_vectors, 100))),
        keep=("vec_id", "odd.name"),
    )
    assert (model.n_rows, whitened_df.columns) == (
        42,
        ["vec_id", "odd.name", "whitened"],
    )
    assert_is_whitened(
        collect_whitened_matrix(whitened_df.fillna(99, "vec_id")),
        vectors[[*range(40), 39, 0]],
    )


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[0.1, 7.0]], 0),
        ([[0.1, 1e6 + 0.7]] * 7, 0),
        ([[x, 3 * x + 1e6, 0.1] for x in (0.1, 0.5, 0.7)], 1),
    ],
    ids=["no rows", "one row", "equal rows", "on a line"],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    model, whitened_df = whiten(table(spark, enumerate(vectors)), n_components=2)
    assert [len(row["whitened"]) for row in collect_records(whitened_df)] == [
        n_components
    ] * len(vectors)
    assert (
        len(model.explained) == n_components
        and identity_error(whitened_df, n_components) < 1e-6
    )


def test_equal_variances_yield_identity_covariance_and_error_measures_deviation(spark):
    _, whitened_df = whiten(
        table(spark, enumerate([[2.0, 0.0], [-2.0, 0.0], [0.0, 2.0], [0.0, -2.0]]))
    )
    np.testing.assert_allclose(
        np.cov(collect_whitened_matrix(whitened_df).T, bias=True), np.eye(2), atol=1e-12
    )
    assert identity_error(
        whitened_df.selectExpr("transform(whitened, x -> 2 * x + 5) AS whitened"), 2
    ) == pytest.approx(3)


def test_fitted_model_projects_unseen_rows(spark):
    vectors = generate_correlated_vectors(300, 5)
    model, _ = whiten(table(spark, enumerate(vectors[:200].tolist())), n_components=3)
    whitened_df = apply_whitening(
        table(spark, [*enumerate(vectors[200:].tolist()), (999, [1.0])]), model
    )
    np.testing.assert_allclose(
        collect_whitened_matrix(whitened_df),
        (vectors[200:] - vectors[:200].mean(axis=0)) @ model.matrix,
    )


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="5000 dimensions"):
        whiten(table(spark, [(1, [0.5] * 5000)]))


def test_whitens_sample_embeddings(spark, data_dir):
    vectors = (
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = collect_whitened_matrix(whitened_embeddings(spark, data_dir))
    assert actual.shape == (len(vectors), 32)
    assert_is_whitened(actual, np.array(vectors))
