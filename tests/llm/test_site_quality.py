"""Tests for the quality classifier on held-out texts and for site priors against a reference implementation."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_records
from tests.llm.builders import create_docs_df, generate_text
from tickframe.llm.quality_model import text_features
from tickframe.llm.queries import document_site_columns
from tickframe.llm.scratch import Scratch
from tickframe.llm.site_quality import (
    QualityParams,
    drop_low_quality,
    estimate_shrinkage,
    score_quality,
    with_site_priors,
)
from tickframe.llm.urls import url_host, url_section
from tickframe.queries.inputs import read_table


def path_totals(spark, scores_by_site):
    rows = (
        {
            "host": host,
            "path": path,
            "n": len(scores),
            "total": sum(scores),
            "squares": sum(x * x for x in scores),
        }
        for (host, path), scores in scores_by_site.items()
    )
    return create_df(
        spark, rows, "host string, path string, n double, total double, squares double"
    )


def nested_values(n_hosts, host_std, path_std, residual_std):
    rng, scores_by_site = random.Random(1), {}
    for host in range(n_hosts):
        host_mean = rng.gauss(0.6, host_std)
        for path in range(rng.randint(1, 6)):
            path_mean = rng.gauss(host_mean, path_std)
            scores_by_site[str(host), str(path)] = [
                rng.gauss(path_mean, residual_std)
                for _ in range(rng.choice([1, 2, 5, 30]))
            ]
    return scores_by_site


def expected_priors(scores_by_site, shrinkage, host, path, held_out_score):
    scores_by_path = {
        site[1]: [x for x in scores if x != held_out_score]
        for site, scores in scores_by_site.items()
        if site[0] == host
    }
    weights = {
        name: len(scores) / (len(scores) + shrinkage.path_strength)
        for name, scores in scores_by_path.items()
    }
    means = defaultdict(
        float,
        {
            name: sum(scores) / len(scores)
            for name, scores in scores_by_path.items()
            if scores
        },
    )
    corpus_weight = shrinkage.host_strength / shrinkage.path_strength
    host_prior = (
        sum(weights[name] * means[name] for name in scores_by_path)
        + corpus_weight * shrinkage.mean
    )
    host_prior /= sum(weights.values()) + corpus_weight
    return host_prior, weights[path] * means[path] + (1 - weights[path]) * host_prior


def log_odds_by_gradient_descent(texts, labels):
    """Fit ridge logistic regression on the first ``len(labels)`` texts and return log-odds for all texts."""
    features = np.column_stack(list(text_features(pa.array(texts)).values()))
    train_features = features[: len(labels)]
    scaled = (features - train_features.mean(axis=0)) / np.maximum(
        train_features.std(axis=0), 0.05
    )
    design_matrix = np.column_stack([np.ones(len(texts)), scaled])
    train_features = design_matrix[: len(labels)]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20_000):
        weights -= 0.002 * (
            train_features.T @ (1 / (1 + np.exp(-train_features @ weights)) - labels)
            + weights
        )
    return (design_matrix @ weights).tolist()


def url_site_columns():
    return url_host(F.col("url")), url_section(F.col("url"))


def create_labels_df(spark, pairs):
    return create_df(
        spark,
        ({"doc_id": doc_id, "quality": label} for doc_id, label in pairs),
        "doc_id bigint, quality int",
    )


def test_estimate_shrinkage_recovers_prior_strengths(spark):
    shrinkage = estimate_shrinkage(
        path_totals(spark, nested_values(3000, 0.1, 0.05, 0.2))
    )
    assert (
        shrinkage.mean,
        shrinkage.host_strength,
        shrinkage.path_strength,
    ) == pytest.approx((0.6, 4, 16), rel=0.1)
    homogeneous_shrinkage = estimate_shrinkage(
        path_totals(spark, nested_values(3000, 0, 0, 0.2))
    )
    assert (
        min(homogeneous_shrinkage.host_strength, homogeneous_shrinkage.path_strength)
        > 200
    )


def test_site_priors_match_leave_one_out_reference(spark):
    scores_by_site = nested_values(12, 0.1, 0.08, 0.2)
    shrinkage = estimate_shrinkage(path_totals(spark, scores_by_site))
    expected = {}
    for (host, path), score in (
        (site, score) for site, scores in scores_by_site.items() for score in scores
    ):
        expected[score] = pytest.approx(
            expected_priors(scores_by_site, shrinkage, host, path, score)
        )

    rows = (
        {"host": host, "path": path, "text_quality": x}
        for (host, path), scores in scores_by_site.items()
        for x in scores
    )
    with Scratch(spark, "test") as scratch:
        actual = collect_records(
            with_site_priors(
                create_df(spark, rows, "host string, path string, text_quality double"),
                scratch,
            )
        )
    assert {
        row["text_quality"]: (row["host_prior"], row["path_prior"]) for row in actual
    } == expected


def test_posteriors_match_reference_fit_with_bayes_rule(spark):
    rng, rows, labels = random.Random(2), [], []
    for doc_id in range(160):
        host, path = rng.randrange(5), rng.randrange(3)
        # Corrupt the texts at a rate that increases with the host and path indices.
        corruption_rate = rng.uniform(0, 0.3) + 0.1 * host + 0.05 * path
        text = " ".join(
            word + "#" * (rng.random() < corruption_rate)
            for word in generate_text(60 + doc_id, doc_id).split()
        )
        rows.append((doc_id, text, str(host), str(path)))
        labels.append(int(rng.gauss(corruption_rate, 0.1) < 0.45))
    labels = labels[:80]
    scores_by_site = defaultdict(list)
    odds = list(
        map(math.exp, log_odds_by_gradient_descent([row[1] for row in rows], labels))
    )
    for row, doc_odds in zip(rows, odds):
        scores_by_site[row[2:]].append(doc_odds / (1 + doc_odds))

    shrinkage = estimate_shrinkage(path_totals(spark, scores_by_site))
    expected = []
    for row, doc_odds in zip(rows, odds):
        _, prior = expected_priors(
            scores_by_site, shrinkage, *row[2:], doc_odds / (1 + doc_odds)
        )
        likelihood_ratio = doc_odds * labels.count(0) / labels.count(1)
        expected.append(
            prior * likelihood_ratio / (prior * likelihood_ratio + 1 - prior)
        )
    assert any(
        (quality >= 0.5) != (doc_odds >= 1) for quality, doc_odds in zip(expected, odds)
    )

    docs = create_docs_df(spark, rows, "host string, path string")
    scores = score_quality(
        docs, create_labels_df(spark, enumerate(labels)), F.col("host"), F.col("path")
    )
    actual = collect_records(
        scores.select("document.doc_id", "quality", "kept"), "doc_id"
    )
    assert [row["quality"] for row in actual] == pytest.approx(expected, abs=1e-6)
    assert [row["kept"] for row in actual] == [quality >= 0.5 for quality in expected]


def test_scoring_uses_site_prior_for_borderline_text_and_handles_edge_cases(spark):
    # Generate low-quality examples by corrupting clean texts.
    def generate_corrupted_text(seed, every=1):
        return " ".join(
            word + "###" * (position % every == 0)
            for position, word in enumerate(generate_text(120, seed).split())
        )

    rows = [
        (i, generate_text(120, i), f"http://good{i % 3}.test/news/{i}")
        for i in range(150)
    ]
    rows += [
        (i, generate_corrupted_text(i), f"http://spam{i % 2}.test/buy/{i}")
        for i in range(150, 250)
    ]
    rows += [
        (i, generate_corrupted_text(i), f"http://good0.test/forum/{i}")
        for i in range(250, 300)
    ]
    sites = ["good0.test/news/", "good0.test/forum/", "spam0.test/buy/", "new.test/"]
    rows += [
        (300 + i, generate_corrupted_text(7, every=2), f"http://{site}x")
        for i, site in enumerate(sites)
    ]
    rows += [
        (310, None, None),
        (311, " \n", ""),
        (None, generate_corrupted_text(1), None),
        *[(312, generate_text(20_000, 1), None)] * 2,
    ]
    docs = create_docs_df(spark, rows, "url string")
    labels = create_labels_df(
        spark,
        [
            *((i, int(i < 150)) for i in range(0, 300, 2)),
            (0, 1),
            (1, None),
            (3, 7),
            (None, 0),
        ],
    )

    scores = collect_records(score_quality(docs, labels, *url_site_columns()))
    by_id = {row["document"]["doc_id"]: row for row in scores}
    assert len(scores) == len(rows) and all(
        by_id[i]["kept"] == (i < 150) for i in range(300)
    )
    assert len({by_id[i]["text_quality"] for i in range(300, 304)}) == 1
    assert [by_id[i]["kept"] for i in (300, 301, 302)] == [True, False, False]
    assert by_id[303]["path_prior"] == pytest.approx(0.5, abs=0.03)
    assert [(by_id[i]["kept"], by_id[i]["quality"]) for i in (310, 311)] == [
        (False, None)
    ] * 2
    assert by_id[312]["kept"] and not by_id[None]["kept"]

    filtered_df = drop_low_quality(docs, labels, *url_site_columns())
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row["kept"] for row in scores
    )


@pytest.mark.parametrize("n_docs", [0, 1, 5])
def test_keeps_all_texts_when_a_label_class_is_missing(spark, n_docs):
    docs = create_docs_df(
        spark,
        [(i, generate_text(30, i), f"http://h{i % 2}.test/") for i in range(n_docs)],
        "url string",
    )
    scores = score_quality(docs, create_labels_df(spark, [(1, 0)]), *url_site_columns())
    assert [(row["quality"], row["kept"]) for row in collect_records(scores)] == [
        (0.5, True)
    ] * n_docs


def test_predicts_held_out_sample_labels_with_capped_training_set(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs,
        labels.where("doc_id % 2 = 0"),
        *document_site_columns(),
        QualityParams(max_examples=150),
    )
    predictions = {
        row["document"]["doc_id"]: row["kept"] for row in collect_records(scores)
    }
    held_out = collect_records(labels.where("doc_id % 2 = 1"))
    for label in (0, 1):
        is_correct = [
            predictions[row["doc_id"]] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert (
            len(is_correct) > 20
            and sum(is_correct) / len(is_correct) > (0.9, 0.99)[label]
        )
